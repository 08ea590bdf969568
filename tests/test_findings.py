"""Hand-worked and brute-force answers for findings on trades, numbers and names. All rows are made up."""

import datetime as dt
import random
from itertools import combinations

from tests.ledger_builder import ledger, money
from vatledger.operators import findings

DAY = dt.date(2022, 2, 26)


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


def head(name, date, company="Alpha", **more):
    return {"name": name, "docstatus": 1, "is_return": 0, "company": company, "posting_date": date} | more


def test_last_cost_is_that_of_the_latest_earlier_day(spark):
    rng = random.Random(3)
    days = {f"{kind}{i}": rng.randrange(12) for kind in "SP" for i in range(25)}
    heads = {kind: [head(n, day(d), rng.choice(["Alpha", "Beta"]), is_return=int(rng.random() < 0.1)) for n, d in days.items() if n[0] == kind]
             for kind in "SP"}
    lines = {kind: [{"name": f"{h['name']}-{k}", "parent": h["name"], "item_code": rng.choice(["TEA", "OIL", kind]), "qty": rng.choice([-1.0, 1.0, 2.5]),
                     "rate": money(rng.randrange(1, 9)), "net_amount": money(rng.randrange(1, 20))} for h in heads[kind] for k in range(2)]
             for kind in "SP"}
    data = ledger(spark, sales_invoice=heads["S"], purchase_invoice=heads["P"],
                  sales_invoice_item=lines["S"] + lines["S"][:9], purchase_invoice_item=lines["P"])
    expected = {}
    by_name = {h["name"]: h for kind in "SP" for h in heads[kind] if not h["is_return"]}
    for line in lines["S"]:
        sale = by_name.get(line["parent"])
        bought = [(by_name[p["parent"]]["posting_date"], -p["rate"]) for p in lines["P"] if p["qty"] > 0 and p["parent"] in by_name and sale
                  and p["item_code"] == line["item_code"] and by_name[p["parent"]]["company"] == sale["company"]
                  and by_name[p["parent"]]["posting_date"] < sale["posting_date"]]
        if line["qty"] > 0 and bought:
            date, rate = max(bought)
            short = money(line["qty"]) * -rate - line["net_amount"]
            if short > 0:
                expected[line["name"]] = (date, -rate, short)
    got = {r.line_name: (r.cost_date, r.last_cost, r.shortfall) for r in findings.sales_below_last_cost(data).collect()}
    assert got == expected and len(expected) > 3


def test_gaps_in_numbers_also_where_slices_meet(spark, monkeypatch):
    monkeypatch.setattr(findings, "NUMBERS_PER_SLICE", 10)
    names = ["A-0003", "A-4", "A-09", "A-10", "A-12", "A-47", "B", "C-1234567890123456789", "12", "15", "A-6x\n"]
    rows = [{"name": n} for n in names] + [{"name": "A-11", "amended_from": "A-10"}]
    got = sorted(tuple(r) for r in findings.missing_invoice_numbers(ledger(spark, sales_invoice=rows)).collect())
    assert got == [("", 13, 14, 2), ("A-", 5, 8, 4), ("A-", 11, 11, 1), ("A-", 13, 46, 34)]


def test_purchases_split_over_the_end_of_a_period(spark):
    def bill(name, supplier, on, total, **more):
        return head(name, day(on), supplier=supplier, grand_total=money(total), total_taxes_and_charges=money(1)) | more
    rows = [bill("P1", "Acme", 0, 3000), bill("P2", " ACME", 3, 1500), bill("P3", "acme", 6, 501), bill("P4", "Acme", 10, 4999),
            bill("P5", "Acme", 5, 5001), bill("P6", "Acme", 9, 900, is_return=1), bill("P7", "Solo", 0, 5000),
            bill("P8", "Pair", 0, 2500), bill("P9", "Pair", 0, 2500)]
    got = findings.split_purchases(ledger(spark, purchase_invoice=rows)).collect()
    assert [tuple(r) for r in got] == [("Alpha", "acme", day(0), day(6), 3, money(5001), money(3))]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_all_names_up_to_two_edits_apart(spark):
    rng = random.Random(8)
    names = {"", "a", "bc", "é", "Éa", "straße", "strase"} | {"".join(rng.choices("abé ", k=rng.randint(1, 7))) for _ in range(60)}
    rows = [{"name": f"S{i}", "customer": n} for i, n in enumerate(sorted(names) + [" BC ", None])]
    got = {(r.name_a, r.name_b): (r.edits, r.invoices_a, r.invoices_b) for r in findings.party_name_typos(ledger(spark, sales_invoice=rows)).collect()}
    counts = {}
    for n in [*names, "bc"]:
        folded = " ".join(n.casefold().split())
        counts[folded] = counts.get(folded, 0) + 1
    expected = {(a, b): (edits(a, b), counts[a], counts[b]) for a, b in combinations(sorted(counts), 2) if edits(a, b) <= 2}
    assert got == expected

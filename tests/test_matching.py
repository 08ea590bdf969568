"""Credit notes and the invoices proposed for them, against going through all pairs. All rows are made up."""

import datetime as dt
import random

import pytest

from tests.ledger_builder import ledger, money
from vatledger.operators import matching


def by_all_pairs(rows):
    """The answer from all fitting pairs of a side in order."""
    notes = [r for r in rows if r["is_return"] and not r["return_against"]]
    pairs = sorted(
        (o["grand_total"] + n["grand_total"], (n["posting_date"] - o["posting_date"]).days, n["name"], o["name"])
        for n in notes for o in rows
        if not o["is_return"] and n["customer"] is not None and (n["company"], n["customer"]) == (o["company"], o["customer"])
        and o["posting_date"] <= n["posting_date"] and o["grand_total"] + n["grand_total"] >= 0)
    matched, used = {n["name"]: (None, None, None) for n in notes}, set()
    for remaining, days, note, original in pairs:
        if matched[note][0] is None and original not in used:
            matched[note] = (original, remaining, days)
            used.add(original)
    return matched


@pytest.mark.parametrize("rows_per_slice,joined,most", [(100_000, 8, 9), (20, 2, 9), (20, 2, 400), (7, 3, 40)])
def test_pairs_are_those_of_all_pairs_in_order(spark, monkeypatch, rows_per_slice, joined, most):
    monkeypatch.setattr(matching, "ROWS_PER_SLICE", rows_per_slice)
    monkeypatch.setattr(matching, "SLICES_JOINED", joined)
    rng = random.Random(most)
    rows = []
    for i in range(240):
        note = rng.random() < 0.4
        amount = rng.randint(1, most)
        rows.append({"name": f"S{rng.random()}", "docstatus": 1, "is_return": int(note), "company": rng.choice(["Alpha", "Alpha", "Beta"]),
                     "customer": rng.choice(["Cash", "Cash", "Cash", "cash", None]), "posting_date": dt.date(2022, 2, 20) + dt.timedelta(days=rng.randrange(15)),
                     "grand_total": money(-amount if note else amount), "return_against": rng.choice([None, "", "", "S1"]) if note else None})
    ignored = [rows[0] | {"name": f"X{i}", "docstatus": status, "is_return": note} for i, (status, note) in enumerate([(0, 0), (2, 0), (0, 1), (2, 1)])]
    found = matching.unlinked_credit_notes(ledger(spark, sales_invoice=rows + ignored)).collect()
    got = {r.voucher_no: (r.matched_to, r.remaining, r.days_apart) for r in found}
    assert len(found) == len(got) and got == by_all_pairs(rows)


def test_only_large_invoices_for_many_small_notes(spark, monkeypatch):
    monkeypatch.setattr(matching, "ROWS_PER_SLICE", 10)
    monkeypatch.setattr(matching, "SLICES_JOINED", 2)
    base = {"docstatus": 1, "company": "Alpha", "customer": "Cash", "posting_date": dt.date(2022, 3, 1), "return_against": None}
    rows = [base | {"name": f"N{i}", "is_return": 1, "grand_total": money(-1 - i % 5)} for i in range(30)]
    rows += [base | {"name": f"O{i}", "is_return": 0, "grand_total": money(100 + i)} for i in range(45)]
    got = {r.voucher_no: (r.matched_to, r.remaining, r.days_apart)
           for r in matching.unlinked_credit_notes(ledger(spark, sales_invoice=rows)).collect()}
    assert got == by_all_pairs(rows)


def test_a_ledger_without_credit_notes(spark):
    assert matching.unlinked_credit_notes(ledger(spark)).count() == 0

"""Hand-worked answers for the checks on how invoices were entered and filed. All rows are made up."""

import datetime as dt

from tests.ledger_builder import golden_ledger, ledger, money
from vatledger.functions.columns import fold_name
from vatledger.operators.history import amendment_chains
from vatledger.operators.maintenance import backfilled_overseas
from vatledger.operators.quality import duplicate_supplier_bills, undercharged_output_tax
from vatledger.operators.sections import audit_row_intake, tag_row_kinds
from vatledger.plans.filings import audit_vs_ledger_box_totals

DAY = dt.date(2022, 7, 1)


def test_names_fold_case_in_full(spark):
    rows = spark.createDataFrame([(" GROSSE Strasse ",), ("große straße",), ("ΟΔΟΣ",), ("οδος",)], "n string")
    a, b, c, d = [r[0] for r in rows.select(fold_name("n")).collect()]
    assert a == b == "grosse strasse"
    assert c == d


def test_bills_entered_twice(spark):
    def bill(name, supplier, number, tax, **more):
        return {"name": name, "docstatus": 1, "is_return": 0, "company": "Alpha Ltd", "posting_date": DAY,
                "supplier": supplier, "bill_no": number, "total_taxes_and_charges": money(tax),
                "grand_total": money(100 + tax)} | more
    found = duplicate_supplier_bills(ledger(spark, purchase_invoice=[
        bill("P1", "Acme", "INV 7", 15), bill("P2", "ACME ", " inv  7", 15), bill("P3", "acme", "inv 7", 10),
        bill("P4", "Acme", "INV 7", 15, is_return=1), bill("P5", "Acme", "INV 7", 15, docstatus=2),
        bill("P6", "Acme", " \t", 15), bill("P7", "Acme", " \t", 15), bill("P8", "Acme", None, 15),
        bill("P9", "Acme", "INV 8", 15), bill("P10", "Acme", "INV 7", 15, company="Beta Ltd")])).collect()
    assert [tuple(r) for r in found] == [("Alpha Ltd", "acme", "inv 7", 3, ["P1", "P2", "P3"], DAY, DAY, 2, money(40), money(25))]


def test_items_below_their_usual_rate(spark):
    heads = [{"name": n, "docstatus": 1, "company": "Alpha Ltd", "is_overseas_cf": o} for n, o in (("S1", 0), ("S2", None), ("S3", 1))]
    rows = [("a", "S1", "TEA", 100, 15), ("b", "S1", "TEA", 10, 15), ("c", "S2", "TEA", 3.3, 0), ("c", "S2", "TEA", 3.3, 0),
            ("d", "S2", "TEA", -1.1, None), ("e", "S3", "TEA", 999, 0), ("f", "S1", "OIL", 10, 0), ("g", "S2", "OIL", 20, 15),
            ("h", "S1", "RICE", 5, 0)]
    lines = [{"name": n, "parent": p, "item_code": i, "net_amount": money(x), "tax_rate": None if r is None else money(r)}
             for n, p, i, x, r in rows]
    found = undercharged_output_tax(ledger(spark, sales_invoice=heads, sales_invoice_item=lines)).orderBy("item_code").collect()
    # TEA: 3.30 at 15 percent is 0.495, so 0.50; -1.10 gives -0.165, so -0.17. OIL: the higher rate wins the tie.
    assert [tuple(r) for r in found] == [("Alpha Ltd", "OIL", money(15), 2, 1, money(10), money("1.50")),
                                         ("Alpha Ltd", "TEA", money(15), 4, 2, money("2.20"), money("0.33"))]


def test_missing_overseas_flags_come_from_the_template(spark):
    heads = [{"name": n, "taxes_and_charges": t, "is_overseas_cf": o} for n, t, o in (
        ("S1", "Export", None), ("S2", "Export", 0), ("S3", "Old", None), ("S4", None, None), ("S5", "export", None))]
    templates = [{"name": n, "side": s, "is_overseas_cf": o} for n, s, o in (
        ("Export", "Sales", 1), ("Export", "Purchase", 0), ("Old", "Sales", None))]
    data = ledger(spark, sales_invoice=heads, tax_template=templates)
    filled = backfilled_overseas(data.sales_invoice, data.tax_template, "Sales").drop("_was_missing")
    assert {r.name: r.is_overseas_cf for r in filled.collect()} == {"S1": 1, "S2": 0, "S3": None, "S4": None, "S5": None}
    again = backfilled_overseas(filled, data.tax_template, "Sales").drop("_was_missing")
    assert sorted(map(str, again.collect())) == sorted(map(str, filled.collect()))


def test_a_late_invoice_shows_between_filed_and_ledger_figures(spark):
    data = golden_ledger(spark)
    # The current run lists S01 alone, of all the invoices that the ledger holds by now.
    detail = ("2022-07-01", "Debtors", "Sales Invoice", "S01", "Customer", "C", None, money(300), money(45), money(345))
    rows = spark.createDataFrame([("R1", 1, *detail), ("R1-R2", 1, *detail)], data.vat_audit_row.schema)
    run = ("Alpha Ltd", DAY, dt.date(2022, 8, 31), dt.datetime(2022, 9, 20))
    runs = spark.createDataFrame([("R1", *run, None), ("R1-R2", *run, "R1")], data.vat_audit_run.schema)
    both = audit_vs_ledger_box_totals(data.with_tables(vat_audit_row=rows, vat_audit_run=runs))
    july = {r.band: r for r in both.where((both.company == "Alpha Ltd") & (both.period_start == DAY)).collect()}
    assert len(july) == 10
    assert (july["1"].filed_rows, july["1"].filed_net, july["1"].filed_tax) == (1, money(300), money(45))
    # S09, S10, S15 (no known item, so no flags) and S16 are missing from the run: -40 + 20 + 10 + 70 net.
    assert (july["1"].ledger_rows, july["1"].net_diff, july["1"].tax_diff) == (5, money(60), money(9))
    beta = both.where(both.company == "Beta Ltd").collect()
    assert len(beta) == 10 and all(r.filed_rows == 0 for r in beta)


def test_amendments_of_any_length_and_cycles(spark):
    amended = {"A": None, "A-1": "A", "A-2": "A-1", "A-3": "A-2", "A-4": "A-3", "B": "gone", "X": "Y", "Y": "X", "Z": "X", "W": "W"}
    found = amendment_chains(ledger(spark, sales_invoice=[{"name": n, "amended_from": a} for n, a in amended.items()])).collect()
    assert sorted((r.voucher_no, r.root_no, r.depth, r.is_latest) for r in found) == [
        ("A", "A", 0, False), ("A-1", "A", 1, False), ("A-2", "A", 2, False), ("A-3", "A", 3, False),
        ("A-4", "A", 4, True), ("B", "B", 0, True)]


def test_an_empty_printed_total_counts_as_nothing(spark):
    rows = [{"report_id": "R", "row_seq": 0, "posting_date": "2022-07-01", "account": "Debtors", "voucher_type": "Sales Invoice",
             "voucher_no": "S1", "net_amount": money(10), "gross_amount": money(10)},
            {"report_id": "R", "row_seq": 1, "posting_date": "Total", "net_amount": money(10), "gross_amount": money(10)}]
    assert audit_row_intake(tag_row_kinds(ledger(spark, vat_audit_row=rows).vat_audit_row)).first().n_bad_total == 0

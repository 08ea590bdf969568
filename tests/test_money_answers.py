"""Hand-worked answers of the jobs that state amounts of money. All rows are made up."""

import datetime as dt

from tests.ledger_builder import frame, golden_ledger, ledger, money
from vatledger.operators.analytics import capital_goods_register, credit_note_balances, vat_by_party_period
from vatledger.operators.audit import audit_ledger
from vatledger.operators.flags import invoice_flags
from vatledger.operators.history import bad_debt_relief_by_invoice
from vatledger.operators.maintenance import bad_debt_restatement
from vatledger.operators.quality import header_line_mismatch
from vatledger.plans.reconcile import audit_ledger_reconciliation
from vatledger.plans.returns import template_band_totals

JULY = dt.date(2022, 7, 1)


def test_credit_notes_may_exceed_their_invoice(spark):
    def head(name, net, against=None, status=1):
        return {"name": name, "docstatus": status, "net_total": money(net), "is_return": int(against is not None), "return_against": against}
    data = ledger(spark, sales_invoice=[head("S1", 100), head("R1", -60, "S1"), head("R2", -50, "S1"), head("R3", -9, "S1", 0), head("S2", 5)],
                  purchase_invoice=[head("S1", 70), head("R4", -20, "S1")])
    got = sorted(tuple(r) for r in credit_note_balances(data).collect())
    assert got == [("Purchase Invoice", "S1", money(70), 1, money(-20), money(50), False),
                   ("Sales Invoice", "S1", money(100), 2, money(-110), money(-10), True)]


def test_capital_goods_are_told_from_the_rest_of_an_invoice(spark):
    data = golden_ledger(spark)
    got = {r.voucher_no: (r.asset_net, r.other_net) for r in capital_goods_register(data, invoice_flags(data)).collect()}
    assert got == {"S02": (1000, 100), "S05": (2000, 0), "S07": (500, 0), "P01": (3000, 0), "P02": (4000, 0)}


def test_reported_vouchers_against_the_ledger(spark):
    def row(report, seq, kind, name, net, tax):
        return {"report_id": report, "row_seq": seq, "voucher_type": kind, "voucher_no": name, "net_amount": money(net), "tax_amount": money(tax)}
    rows = [row("A", 1, "Sales Invoice", "S01", 300, 45), row("A", 2, "Sales Invoice", "S10", 20, 3), row("A", 3, "Sales Invoice", "S10", 30, 0),
            row("A", 4, "Sales Invoice", "S03", 51, 0), row("B", 1, "Sales Invoice", "S03", 50, 0), row("B", 2, "Journal Entry", "J1", 7, 1)]
    data = golden_ledger(spark)
    data = data.with_tables(vat_audit_row=frame(spark, "vat_audit_row", rows))
    got = {r.voucher_no: tuple(r)[2:] for r in audit_ledger_reconciliation(data).collect()}
    assert got["S01"] == ("ok", money(300), money(45), 1, 0)
    assert got["S10"] == ("ok", money(50), money(3), 1, 0)
    assert got["S03"] == ("mismatch", money(50), money(0), 2, 1)
    assert got["J1"] == ("unknown", None, None, 1, 0)
    assert got["P01"] == ("missing", money(3000), money(450), 0, 0)
    assert "S11" not in got   # a draft


def test_vat_of_a_party(spark):
    got = {r.party: tuple(r) for r in vat_by_party_period(audit_ledger(golden_ledger(spark))).collect()}
    # 20.00 at 15 percent and 30.00 at 0
    assert got["Customer of S10"] == ("Sales Invoice", "Alpha Ltd", JULY, "Customer of S10", 1, money(50), money(3), money(53))
    assert got["Supplier of P01"][4:] == (1, money(3000), money(450), money(3450))


def test_tax_charged_on_the_total_rather_than_per_line(spark):
    heads = [{"name": n, "docstatus": 1, "net_total": money("0.66"), "total_taxes_and_charges": money(tax), "grand_total": money(0.66) + money(tax)}
             for n, tax in (("S1", "0.10"), ("S2", "0.09"))]
    lines = [{"name": f"{n}{i}", "parent": n, "net_amount": money("0.22"), "tax_rate": money(15)} for n in ("S1", "S2") for i in range(3)]
    got = header_line_mismatch(ledger(spark, sales_invoice=heads, sales_invoice_item=lines + lines[:2])).collect()
    # Each line's 0.033 becomes 0.03, so 0.09 in all; 0.66 at 15 percent is 0.099, so 0.10.
    assert [(r.voucher_no, r.line_net, r.line_tax, r.tax_diff) for r in got] == [("S1", money("0.66"), money("0.09"), money("0.01"))]


def test_boxes_by_template(spark):
    got = {r.band_ord: tuple(r)[4:] for r in template_band_totals(golden_ledger(spark)).collect()
           if (r.company, r.period_start) == ("Alpha Ltd", JULY)}
    # S01, S09 and S10: 300 - 40 + 50 net, 45 - 6 + 3 tax. S02 has a capital item, S06 is a bad debt.
    assert got[1] == (3, money(310), money(42), money(352))
    assert got[2] == (1, money(1100), money(165), money(1265))
    assert got[9] == (1, money(80), money(12), money(92))
    # No rule fits a capital item at 0 percent (S07), a taxed export (S08) or a purchase at 0 percent (P05).
    assert got[10] == (3, money(650), money(9), money(659))


def test_bad_debts_with_their_vat(spark):
    data = golden_ledger(spark)
    when = dt.datetime(2022, 9, 5, 8)
    changes = frame(spark, "bad_debt_change", [
        {"change_seq": 1, "name": "S01", "is_bad_debt_cf": 1, "changed_at": when, "changed_by": "x"},
        {"change_seq": 2, "name": "S06", "is_bad_debt_cf": 0, "changed_at": when, "changed_by": "x"}])
    got = bad_debt_relief_by_invoice(audit_ledger(data), bad_debt_restatement(data.sales_invoice, changes)).collect()
    assert sorted((r.voucher_no, r.flagged_at, r.flag_period_start, r.net_amount, r.tax_amount) for r in got) == [
        ("S01", when, dt.date(2022, 9, 1), money(300), money(45)), ("S15", None, None, money(10), money("1.50"))]

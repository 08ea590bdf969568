"""Audit report runs with awkward shapes: row kinds, sections and returns by hand."""

import datetime as dt
from decimal import Decimal

from tests.ledger_builder import golden_ledger, frame
from vatledger.operators.sections import fill_sections, running_subtotals, tag_row_kinds
from vatledger.plans import returns
from vatledger.plans.sections import section_report


def run(report_id, *rows):
    """Audit rows of one invented report run: (posting_date, voucher_no, net, tax, account)."""
    out = []
    for seq, (date, voucher, net, tax, account) in enumerate(rows):
        out.append({"report_id": report_id, "row_seq": seq, "posting_date": date, "account": account,
                    "voucher_type": "Sales Invoice" if voucher else None, "voucher_no": voucher,
                    "net_amount": None if net is None else Decimal(net),
                    "tax_amount": None if tax is None else Decimal(tax),
                    "gross_amount": None if net is None else Decimal(net) + Decimal(tax or 0)})
    return out


ODD_RUN = run(
    "R1",
    ("2022-07-01", "S01", "300", "45", "Debtors"),        # detail before any header
    ("Sales at 15.00%", None, None, None, None),
    ("2022-07-02", "S02", "1100", "165", "Debtors"),
    ("2022-07-03", "S03", "0", "0", None),                 # zero net and no account: still a detail
    ("Total", None, "1100", "165", None),
    (None, None, None, None, None),
    ("Sales at 0.00%", None, None, None, None),
    ("2022-07-04", "S04", "400", "0", "Debtors"),
    ("Totals carried", None, "400", "0", None),            # a total whose caption is not 'Total'
    ("Sales at 15.00%", None, None, None, None),           # a repeated caption
    ("2022-07-09", "S09", "-40", "-6", "Debtors"),
    ("Total", None, "-40", "-6", None),
)


def test_row_kinds_and_sections(spark):
    tagged = tag_row_kinds(frame(spark, "vat_audit_row", ODD_RUN))
    kinds = [r.row_kind for r in tagged.orderBy("row_seq").collect()]
    assert kinds == ["detail", "header", "detail", "detail", "total", "spacer", "header", "detail",
                     "total", "header", "detail", "total"]
    sections = {r.voucher_no: r.section for r in fill_sections(tagged, block=2).collect()}
    assert sections == {"S01": "", "S02": "Sales at 15.00%", "S03": "Sales at 15.00%",
                        "S04": "Sales at 0.00%", "S09": "Sales at 15.00%"}
    totals = {r.row_seq: (r.rows_summed, r.net_sum) for r in running_subtotals(tagged, block=3).collect()}
    assert totals == {4: (3, Decimal("1400.00")), 8: (1, Decimal("400.00")), 11: (1, Decimal("-40.00"))}


def test_section_report_regroups_repeated_caption(spark):
    ledger = golden_ledger(spark).with_tables(vat_audit_row=frame(spark, "vat_audit_row", ODD_RUN))
    rows = section_report(ledger).collect()
    headers = sorted((r.group_ord, r.label) for r in rows if r.row_kind == "header")
    # ranks by first detail: "" (S01), "Sales at 15.00%" (S02, S03, S09), "Sales at 0.00%" (S04);
    # within a section, sub-sections in code-point order
    assert headers == [(1, ""), (2, "Capital Goods Sales at 15.00%"), (3, "Sales at 15.00%"),
                       (4, "Export Zero Sales at 0.00%")]
    totals = {r.label: r.net_amount for r in rows if r.row_kind == "total"}
    assert totals["Total Sales at 15.00%"] == Decimal("-40.00")  # S03 (zero net) and S09
    assert totals["Total Capital Goods Sales at 15.00%"] == Decimal("1100.00")


def test_reports_without_details_still_get_their_layout(spark):
    spacer_only = run("EMPTY", ("Sales at 15.00%", None, None, None, None), (None, None, None, None, None))
    ledger = golden_ledger(spark).with_tables(vat_audit_row=frame(spark, "vat_audit_row", spacer_only))
    rows = returns.vat_return(ledger).collect()
    assert len(rows) == 27 and {r.report_id for r in rows} == {"EMPTY"}
    assert all(r.net_amount == Decimal("0.00") for r in rows if r.row_kind == "total")
    none = golden_ledger(spark).with_tables(vat_audit_row=frame(spark, "vat_audit_row", []))
    assert returns.vat_return(none).count() == 0
    assert section_report(ledger).count() == 0


def test_sale_and_purchase_sharing_a_name_keep_their_own_flags(spark):
    base = golden_ledger(spark)
    # a made-up purchase invoice that shares its name with sale S02
    purchase = frame(spark, "purchase_invoice", [
        {"name": "S02", "docstatus": 1, "company": "Alpha Ltd", "posting_date": dt.date(2022, 7, 2),
         "supplier": "Made-up Supplier", "credit_to": "Creditors", "is_overseas_cf": 1,
         "net_total": Decimal("10.00"), "total_taxes_and_charges": Decimal("1.50"),
         "grand_total": Decimal("11.50"), "write_off_amount": Decimal("0.00"), "is_return": 0}])
    lines = frame(spark, "purchase_invoice_item", [
        {"name": "PS02-L0", "parent": "S02", "idx": 1, "item_code": "GOODS", "description": "x",
         "qty": 1.0, "rate": Decimal("10.00"), "net_amount": Decimal("10.00"), "tax_rate": Decimal("15.00")}])
    ledger = base.with_tables(purchase_invoice=base.purchase_invoice.unionByName(purchase),
                              purchase_invoice_item=base.purchase_invoice_item.unionByName(lines))
    audit = run("R", ("2022-07-02", "S02", "1100", "165", "Debtors"))
    audit.append({**audit[0], "row_seq": 1, "voucher_type": "Purchase Invoice", "net_amount": Decimal("10"),
                  "tax_amount": Decimal("1.5"), "gross_amount": Decimal("11.5")})
    rows = returns.vat_return(ledger.with_tables(vat_audit_row=frame(spark, "vat_audit_row", audit))).collect()
    bands = {(r.voucher_type, r.row_seq): r.band for r in rows if r.row_kind == "detail"}
    assert bands == {("Sales Invoice", 0): "1A", ("Purchase Invoice", 1): "15A"}

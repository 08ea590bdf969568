"""The hand-made ledger gives the box figures worked out by hand for every variant."""

from decimal import Decimal

from pyspark.sql import functions as F

from tests.ledger_builder import golden_ledger
from vatledger.operators.scope import Scope
from vatledger.plans import box_totals, periods, returns

SCOPE = Scope("Alpha Ltd", "2022-07-01", "2022-08-31")

# box code: (rows, net, tax); None is the unboxed remainder
LIVE = {"1": (5, 360, 54), "1A": (1, 1100, 165), "2": (2, 80, 0), "2A": (2, 2400, 0),
        "14": (1, 3000, 450), "14A": (1, 4000, 600), "15": (1, 600, 90), "15A": (1, 700, 105),
        "17": (1, 80, 12), None: (3, 650, 9)}
TEMPLATE_INVOICE = {"1": (3, 310, 42), "1A": (1, 1100, 165), "2": (1, 50, 0), "2A": (2, 2400, 0),
                    "14": (1, 3000, 450), "14A": (1, 4000, 600), "15": (1, 600, 90),
                    "15A": (1, 700, 105), "17": (1, 80, 12)}
TEMPLATE_LINE = dict(TEMPLATE_INVOICE, **{"1": (6, 1760, 255)})
CODE = {"SALES RATE TOTAL (1)": "1", "CAPITAL GOODS SOLD TOTAL (1A)": "1A",
        "ZERO RATED EXCLUDING GOODS EXPORTED TOTAL (2)": "2",
        "ZERO RATED ONLY EXPORT GOODS TOTAL (2A)": "2A",
        "CAPITAL GOODS AND SERVICES PURCHASED TOTAL (14)": "14",
        "CAPITAL GOODS IMPORTED TOTAL (14A)": "14A",
        "OTHER GOODS OR SERVICES PURCHASED TOTAL (15)": "15",
        "OTHER GOODS IMPORTED NOT CAPITAL GOODS TOTAL (15A)": "15A", "BAD DEBTS SALES TOTAL (17)": "17"}


def as_figures(expected):
    return {k: (n, Decimal(net).quantize(Decimal("0.01")), Decimal(tax).quantize(Decimal("0.01")))
            for k, (n, net, tax) in expected.items()}


def test_live_box_totals(spark):
    rows = box_totals.vat_box_totals(golden_ledger(spark), SCOPE).collect()
    got = {r.band: (r.rows, r.net_amount, r.tax_amount) for r in rows}
    assert got == as_figures(LIVE)
    assert all(r.gross_amount == r.net_amount + r.tax_amount for r in rows)


def test_live_return_layout(spark):
    ret = returns.vat_return_from_ledger(golden_ledger(spark), SCOPE)
    rows = ret.collect()
    assert len(rows) == 45
    assert sum(1 for r in rows if r.row_kind == "detail") == 18
    details = sorted((r.row_seq, r.voucher_no, r.tax_rate) for r in rows if r.row_kind == "detail")
    assert [d[0] for d in details] == list(range(1, 19))
    first, last = details[0], details[-1]
    assert first[1] == "S01" and last[1] == "S10"
    totals = {r.group_ord: r for r in rows if r.row_kind == "total"}
    assert totals[1].label == "SALES RATE TOTAL (1)" and totals[1].bold
    headers = {r.group_ord: r.label for r in rows if r.row_kind == "header"}
    assert headers[1] == "SALES RATE (1)"
    assert totals[1].net_amount == Decimal("360.00")


def _template_figures(df):
    totals = df.where(F.col("row_kind") == "total").collect()
    counts = {r.group_ord: 0 for r in totals}
    for r in df.where(F.col("row_kind") == "detail").collect():
        counts[r.group_ord] += 1
    return {CODE[r.label]: (counts[r.group_ord], r.net_total, r.total_taxes_and_charges)
            for r in totals if counts[r.group_ord]}


def test_template_return_invoice_grain(spark):
    got = _template_figures(returns.template_return(golden_ledger(spark), SCOPE))
    assert got == as_figures(TEMPLATE_INVOICE)


def test_template_return_line_grain(spark):
    got = _template_figures(returns.template_return_line_grain(golden_ledger(spark), SCOPE))
    assert got == as_figures(TEMPLATE_LINE)


def test_empty_scope_gives_empty_return_with_same_schema(spark):
    ledger = golden_ledger(spark)
    empty = returns.vat_return_from_ledger(ledger, Scope("Nobody Ltd", "2022-07-01", "2022-08-31"))
    full = returns.vat_return_from_ledger(ledger, SCOPE)
    assert empty.count() == 0
    assert empty.schema == full.schema


def test_audit_report_fed_back_as_audit_rows_gives_the_same_boxes(spark):
    """The ledger's own audit report, printed as raw audit rows, boxes like the ledger does."""
    from pyspark.sql import Window

    from vatledger.plans.sections import audit_report
    from vatledger.sources import schemas

    ledger = golden_ledger(spark)
    report = audit_report(ledger).where(
        (F.col("company") == "Alpha Ltd") & (F.col("period_start") == F.lit("2022-07-01").cast("date")))
    order = Window.partitionBy("company").orderBy("group_ord", "kind_ord", "row_seq")
    raw = report.select(
        F.lit("ALPHA-2022-07").alias("report_id"),
        (F.row_number().over(order) - 1).cast("bigint").alias("row_seq"),
        F.when(F.col("kind_ord") == 1, F.date_format("posting_date", "yyyy-MM-dd"))
        .otherwise(F.col("label")).alias("posting_date"),
        "account", "voucher_type", "voucher_no", "party_type", "party", "remarks",
        *[F.col(c).cast("decimal(18,2)").alias(c) for c in ("net_amount", "tax_amount", "gross_amount")])
    audit_rows = spark.createDataFrame(raw.rdd, schemas.VAT_AUDIT_ROW)
    rows = returns.vat_return(ledger.with_tables(vat_audit_row=audit_rows)).collect()
    assert len(rows) == 45
    details = [r for r in rows if r.row_kind == "detail"]
    counts = {}
    for r in details:
        counts[r.band] = counts.get(r.band, 0) + 1
    got = {CODE[t.label]: (counts.get(CODE[t.label], 0), t.net_amount, t.tax_amount)
           for t in rows if t.row_kind == "total"}
    unboxed = [r for r in details if r.group_ord == 10]
    got[None] = (len(unboxed), sum(r.net_amount for r in unboxed), sum(r.tax_amount for r in unboxed))
    assert got == as_figures(LIVE)


def test_vat_payable_gives_a_bad_debts_tax_back_once(spark):
    row = periods.vat_payable(golden_ledger(spark)).where(
        "company = 'Alpha Ltd' and period_start = date '2022-07-01'").first()
    assert (row.output_tax, row.input_tax, row.bad_debt_relief) == (Decimal("231.00"), Decimal("1245.00"), Decimal("12.00"))
    assert (row.vat_payable, row.position) == (Decimal("-1026.00"), "refundable")

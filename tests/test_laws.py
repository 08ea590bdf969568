"""Laws of the box figures: totals are conserved, periods add up, partitioning does not matter."""

from pyspark.sql import functions as F

from tests.compare import rows_of
from vatledger import jobs
from vatledger.operators.audit import audit_ledger
from vatledger.operators.scope import Scope
from vatledger.plans.box_totals import vat_box_totals
from vatledger.sources.ledger import Ledger

COMPANY = "Verdigris Tool Supply (Pty) Ltd"


def sums(df, *cols):
    return df.agg(*[F.sum(c).alias(c) for c in cols]).first()


def test_ten_boxes_sum_to_the_audit_ledger(spark, sf001):
    ledger = Ledger.load(spark, sf001)
    scope = Scope(COMPANY, "2022-03-01", "2024-02-29")
    boxes = vat_box_totals(ledger, scope)
    rows = audit_ledger(ledger, scope)
    assert boxes.count() == 10
    b = sums(boxes, "rows", "net_amount", "tax_amount")
    a = sums(rows.withColumn("rows", F.lit(1)), "rows", "net_amount", "tax_amount")
    assert (b.rows, b.net_amount, b.tax_amount) == (a.rows, a.net_amount, a.tax_amount)


def test_adjacent_periods_add_up(spark, sf001):
    ledger = Ledger.load(spark, sf001)
    both = vat_box_totals(ledger, Scope(COMPANY, "2023-01-01", "2023-04-30")).collect()
    first = vat_box_totals(ledger, Scope(COMPANY, "2023-01-01", "2023-02-28")).collect()
    second = vat_box_totals(ledger, Scope(COMPANY, "2023-03-01", "2023-04-30")).collect()
    f = {r.band_ord: r for r in first}
    s = {r.band_ord: r for r in second}
    for r in both:
        assert r.rows == f[r.band_ord].rows + s[r.band_ord].rows
        assert r.tax_amount == f[r.band_ord].tax_amount + s[r.band_ord].tax_amount


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = rows_of(jobs.vat_return_from_ledger(spark, sf001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        many = rows_of(jobs.vat_return_from_ledger(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_restatement_moves_rows_without_changing_period_totals(spark, sf001):
    restated = jobs.vat_box_totals_restated(spark, sf001)
    original = jobs.vat_box_totals_by_period(spark, sf001)
    keys = ["company", "period_start"]
    r = {tuple(x[:2]): tuple(x[2:]) for x in restated.groupBy(*keys).agg(
        F.sum("rows"), F.sum("net_amount"), F.sum("tax_amount")).collect()}
    o = {tuple(x[:2]): tuple(x[2:]) for x in original.groupBy(*keys).agg(
        F.sum("rows"), F.sum("net_amount"), F.sum("tax_amount")).collect()}
    assert r == o
    assert restated.where(F.col("moved_rows") > 0).count() > 0

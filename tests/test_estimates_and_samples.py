"""Approximate answers stay within their bounds; the audit sample is exact in size."""

import math

from pyspark.sql import functions as F

from tests.compare import duck
from vatledger import jobs
from vatledger.plans.box_totals import classified_ledger, with_period
from vatledger.sources.ledger import Ledger


def test_party_count_estimates_within_five_percent(spark, sf001):
    exact = {(r.company, r.period_start, r.band_ord): (r.rows, r.parties)
             for r in jobs.box_party_counts(spark, sf001).collect()}
    approx = jobs.box_party_counts_approx(spark, sf001).collect()
    assert len(approx) == len(exact)
    for r in approx:
        rows, parties = exact[(r.company, r.period_start, r.band_ord)]
        assert r.rows == rows
        assert abs(r.parties_est - parties) <= 0.05 * parties
    again = jobs.box_party_counts_approx(spark, sf001).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, approx))


def test_gross_quantiles_within_five_percent_of_nearest_rank(spark, sf001):
    con = duck(sf001)
    values = {}
    for side, table in (("Sales Invoice", "sales_invoice"), ("Purchase Invoice", "purchase_invoice")):
        for company, total in con.execute(
                f"SELECT company, CAST(grand_total AS DOUBLE) FROM {table} WHERE docstatus = 1").fetchall():
            values.setdefault((company, side), []).append(total)
    for r in jobs.invoice_gross_quantiles_approx(spark, sf001).collect():
        vals = sorted(values[(r.company, r.voucher_type)])
        assert r.invoices == len(vals)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = vals[max(1, math.ceil(q * len(vals))) - 1]
            assert abs(est - exact) <= 0.05 * abs(exact) + 1e-9, (r, q, exact)


def test_audit_sample_takes_ceiling_share_of_every_stratum(spark, sf001):
    sample = jobs.audit_sample(spark, sf001)
    keys = ["company", "period_start", "band_ord"]
    population = (with_period(classified_ledger(Ledger.load(spark, sf001)))
                  .withColumn("band_ord", F.coalesce("band_ord", F.lit(10))))
    sizes = {tuple(r[:3]): r[3] for r in population.groupBy(*keys).count().collect()}
    drawn = {tuple(r[:3]): r[3] for r in sample.groupBy(*keys).count().collect()}
    assert drawn == {k: math.ceil(0.01 * n) for k, n in sizes.items()}
    key = ["voucher_type", "voucher_no", "tax_rate"]
    assert sample.select(*key).distinct().count() == sample.count()
    assert sample.join(population, [*keys, *key, "net_amount", "tax_amount"], "left_anti").count() == 0
    again = jobs.audit_sample(spark, sf001)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, sample.collect()))
    other = jobs.audit_sample(spark, sf001, seed=7)
    assert sorted(map(tuple, other.collect())) != sorted(map(tuple, sample.collect()))

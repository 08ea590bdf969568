"""Every combination of side and flags lands in the box the rules table gives."""

import itertools
from decimal import Decimal

from pyspark.sql import types as T

from vatledger.operators.bands import classify_bands


def expected_box(side, asset, taxed, overseas, bad):
    """The box table written out as plain Python conditions (missing flags are false)."""
    a, t, o, b = (bool(x) for x in (asset, taxed, overseas, bad))
    if side == "Sales Invoice":
        if b:
            return "17"
        if not o and t:
            return "1A" if a else "1"
        if not o and not t:
            return None if a else "2"
        if o and not t:
            return "2A"
        return None
    if side == "Purchase Invoice" and t and not b:
        return {(True, False): "14", (True, True): "14A", (False, False): "15", (False, True): "15A"}[(a, o)]
    return None


SCHEMA = T.StructType([
    T.StructField("voucher_type", T.StringType()),
    T.StructField("is_fixed_asset", T.IntegerType()),
    T.StructField("is_overseas", T.IntegerType()),
    T.StructField("is_bad_debt_cf", T.IntegerType()),
    T.StructField("tax_amount", T.DecimalType(18, 2)),
])


def test_truth_table_with_nulls_and_negative_tax(spark):
    rows = []
    for side, a, t, o, b in itertools.product(["Sales Invoice", "Purchase Invoice", "Journal Entry", None],
                                              [0, 1, None], [0, 1, -1, None], [0, 1, None], [0, 1, None]):
        tax = None if t is None else Decimal(t * 15)
        rows.append((side, a, o, b, tax))
    got = classify_bands(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    for r in got:
        want = expected_box(r.voucher_type, r.is_fixed_asset, r.tax_amount, r.is_overseas, r.is_bad_debt_cf)
        assert r.band == want, r
        assert (r.band_ord is None) == (want is None)

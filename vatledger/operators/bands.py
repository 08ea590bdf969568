"""Putting audit rows into the boxes of the return and totalling each box."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatledger.functions.bands import (
    UNBANDED_ORD, audit_row_rules, band_code_of, band_label_of, first_match,
)
from vatledger.sources.schemas import MONEY_SUM


def classify_bands(rows: DataFrame, rules=None) -> DataFrame:
    """Add ``band_ord``, ``band`` and ``band_label`` from the box rules; null when none holds.

    The rules (by default the nine boxes) are folded into one CASE expression, so the
    classification is a projection inside the same code-generated stage as its input.
    With custom overlapping rules the first that holds wins.
    """
    rules = rules or audit_row_rules()
    boxed = rows.withColumn("band_ord", first_match(rules, "ord"))
    return boxed.withColumns({
        "band": band_code_of("band_ord"),
        "band_label": F.when(F.col("band_ord").isNotNull(), band_label_of("band_ord")),
    })


def unbanded_rows(classified: DataFrame) -> DataFrame:
    """Rows that fit no box, for review."""
    return classified.where(F.col("band_ord").isNull())


def band_totals(classified: DataFrame, by: list[str], groups: DataFrame | None = None,
                amounts: tuple[str, ...] = ("net_amount", "tax_amount", "gross_amount"),
                count_name: str = "rows") -> DataFrame:
    """Ten rows per group: rows and amount sums of each box, and of the unboxed rest.

    Rows are summed per group and box with partial aggregation, so a hot group is
    reduced map-side. A group's sums, ten at most, are then gathered in a map, from which
    each of its ten boxes is filled, so empty boxes show 0 and the rows are read once.
    ``groups`` lists the groups to report (by default those with rows).
    """
    ord_col = F.coalesce(F.col("band_ord"), F.lit(UNBANDED_ORD))
    sums = (
        classified.select(*by, ord_col.alias("band_ord"), *amounts)
        .groupBy(*by, "band_ord")
        .agg(F.count(F.lit(1)).alias(count_name),
             *[F.sum(a).cast(MONEY_SUM).alias(a) for a in amounts])
    )
    boxes = sums.groupBy(*by).agg(F.map_from_entries(F.collect_list(
        F.struct("band_ord", F.struct(count_name, *amounts)))).alias("_boxes"))
    if groups is not None:
        boxes = groups.select(*by).join(boxes, by, "left")
    box = F.col("_boxes")[F.col("band_ord")]
    return (
        boxes.withColumn("band_ord", F.explode(F.sequence(F.lit(1), F.lit(UNBANDED_ORD))))
        .select(*by, "band_ord",
                band_code_of("band_ord").alias("band"),
                band_label_of("band_ord").alias("band_label"),
                F.coalesce(box[count_name], F.lit(0)).cast("bigint").alias(count_name),
                *[F.coalesce(box[a], F.lit(0)).cast(MONEY_SUM).alias(a) for a in amounts])
    )

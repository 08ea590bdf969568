"""Report layout: numbering detail rows and framing groups with header, total and spacer rows.

A report is one DataFrame whose rows carry their own position as columns
(``group_ord``, ``kind_ord``, ``row_seq``), so it can be computed, stored and compared
without relying on row order, and sorted by those columns when printed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vatledger.functions.bands import UNBANDED_ORD
from vatledger.operators.bands import band_totals
from vatledger.session import materialize
from vatledger.sources.schemas import MONEY_SUM

ROW_KINDS = ("header", "detail", "total", "spacer")
HEADER, DETAIL, TOTAL, SPACER = range(4)


def row_kind(kind_ord: str | Column = "kind_ord") -> Column:
    c = F.col(kind_ord) if isinstance(kind_ord, str) else kind_ord
    expr = None
    for i, name in enumerate(ROW_KINDS):
        expr = F.when(c == i, F.lit(name)) if expr is None else expr.when(c == i, F.lit(name))
    return expr


def number_rows(df: DataFrame, group_cols: list[str], coarse: str, order: list[Column],
                out: str = "row_seq", parts: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... within each group by (``coarse``, then ``order``).

    A window over a whole group would put a large return (one company's period) into
    one task. Instead the rows are range-partitioned on the full sort key, sorted there and
    stored with their place. A small table of per-(group, slice) counts tells how far the
    places of a slice are from the group's row numbers. Rows are shuffled once, and no task
    ever holds more than one slice, however hot a group or a day is. ``order`` must make
    rows totally ordered. Without ``parts``, adaptive execution settles the number of
    slices by the size of the data.

    Slice boundaries come from sampling, which may differ between two evaluations, so both
    the counts and the numbering read the one stored copy.
    """
    sort_key = [*[F.col(c) for c in group_cols], F.col(coarse), *order]
    sliced = df.repartitionByRange(parts, *sort_key) if parts else df.repartitionByRange(*sort_key)
    placed = materialize(sliced.sortWithinPartitions(*sort_key).withColumn("_place", F.monotonically_increasing_id()))
    # The upper bits of such an id are the partition's number, the lower 33 count its rows.
    placed = placed.withColumn("_slice", F.shiftright("_place", 33))
    counts = placed.groupBy(*group_cols, "_slice").agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select(*group_cols, "_slice", (
        F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return (
        placed.join(shifts, [*group_cols, "_slice"], "inner")
        .withColumn(out, F.col("_place") + F.col("_shift"))
        .drop("_place", "_slice", "_shift")
    )


def _nulls_like(df: DataFrame, columns: list[str], keep: dict[str, Column]) -> list[Column]:
    types = {f.name: f.dataType for f in df.schema.fields}
    return [keep[c].alias(c) if c in keep else F.lit(None).cast(types[c]).alias(c) for c in columns]


def frame_rows(groups: DataFrame, keys: list[str], header_label: Column, total_label: Column,
               amounts: list[str], columns: list[str], template: DataFrame) -> DataFrame:
    """Header, total and spacer rows for every row of ``groups`` (one row per group).

    ``groups`` carries the group keys, the summed ``amounts`` and whatever the labels
    use. Layout rows get ``row_seq`` 0; data columns are null except the totals'
    amounts. ``template`` supplies column types.
    """
    framed = groups.select("*", F.explode(F.array(F.lit(HEADER), F.lit(TOTAL), F.lit(SPACER))).alias("kind_ord"))
    kind = F.col("kind_ord")
    keep: dict[str, Column] = {k: F.col(k) for k in keys}
    keep.update({
        "kind_ord": kind,
        "row_kind": row_kind(kind),
        "row_seq": F.lit(0).cast("bigint"),
        "label": F.when(kind == HEADER, header_label).when(kind == TOTAL, total_label),
        "bold": kind == TOTAL,
    })
    for a in amounts:
        keep[a] = F.when(kind == TOTAL, F.coalesce(F.col(a), F.lit(0)).cast(MONEY_SUM))
    return framed.select(*_nulls_like(template, columns, keep))


def band_layout(details: DataFrame, by: list[str], columns: list[str],
                groups: DataFrame | None = None,
                amounts: tuple[str, ...] = ("net_amount", "tax_amount", "gross_amount"),
                bands: int = 9) -> DataFrame:
    """A banded return per group of ``by``: nine framed boxes, then unboxed details.

    ``details`` must carry ``band_ord`` (null when unboxed), ``row_seq`` and the data
    columns. Box totals are summed with partial aggregation; every group listed in
    ``groups`` (default: those with details) gets all 27 layout rows.
    """
    totals = band_totals(details, by, groups, amounts).where(F.col("band_ord") <= bands)
    header = F.replace(F.col("band_label"), F.lit(" TOTAL "), F.lit(" "))
    layout = frame_rows(
        totals.withColumnRenamed("band_ord", "group_ord"), [*by, "group_ord"], header,
        F.col("band_label"),
        list(amounts), columns, details)
    rows = details.select(
        *[
            (F.coalesce(F.col("band_ord"), F.lit(UNBANDED_ORD)).alias("group_ord") if c == "group_ord"
             else F.lit(DETAIL).alias("kind_ord") if c == "kind_ord"
             else F.lit(ROW_KINDS[DETAIL]).alias("row_kind") if c == "row_kind"
             else F.lit(None).cast("string").alias("label") if c == "label"
             else F.lit(False).alias("bold") if c == "bold"
             else F.col(c).cast(MONEY_SUM).alias(c) if c in amounts
             else F.col(c))
            for c in columns
        ])
    return rows.unionByName(layout)

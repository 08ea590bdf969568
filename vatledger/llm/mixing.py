"""Mixing of sources to target weights by Pareto order sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vatledger.llm.text_columns import n_words
from vatledger.session import materialize

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
SEED = 20240229
RANK_BINS = 1 << 12
TOLERANCE = 0.01   # the share of a source's target that may be missing


def source_targets(sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Adds ``target`` to ``sizes(source, source_size)``, one row per source.

    The sources, in code point order with null last, have the ``weights``, repeating. The
    targets share the total size by weight, but none exceeds ``max_repeats`` times its
    source's size; what is cut off is shared again by weight among the others. The
    cut-off sources are those with the least size per weight, so one pass over the
    sources in that order finds the final share.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.array(*map(F.lit, weights))[((F.row_number().over(by_name) - 1) % len(weights)).cast("int")]
    limited = sizes.withColumn("weight", weight).withColumn("limit", F.lit(float(max_repeats)) * F.col("source_size"))
    by_need = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    share = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    level = F.max(F.when(F.col("share") * F.col("weight") <= F.col("limit"), F.col("share"))).over(everything)
    return (
        limited.withColumn("share", share)
        .withColumn("target", F.coalesce(F.least("limit", level * F.col("weight")), F.col("limit")))
        .select(*sizes.columns, "target")
    )


def _draw(seed: int) -> Column:
    """A document's uniform number between 0 and 1, the same in every run."""
    number = F.xxhash64(F.lit(seed), "doc_id", "text").bitwiseAND((1 << 52) - 1)
    return (number + F.lit(0.5)) / float(1 << 52)


def _rank() -> Column:
    """The odds of the draw u divided by the odds of the document's inclusion probability.

    These are the odds of its source's p times its size over the source's mean size. The
    ratio r is given as r / (1 + r), which lies between 0 and 1.
    """
    drawn = F.col("u") * (1 - F.col("p"))
    included = (1 - F.col("u")) * F.col("p") * F.col("size") / F.col("mean_size")
    return F.when((F.col("p") > 0) & (F.col("size") > 0), drawn / (drawn + included)).otherwise(1.0)


def _next_cut(ranked: DataFrame) -> DataFrame:
    """Per source of ``ranked(_source, wanted, size, rank)``: the rank ``end`` before which all are taken, and their words.

    Sizes are summed over bins of rank, and only the bin in which ``wanted`` is met is put in
    order. A source whose documents don't reach what is wanted has the end 2, beyond all ranks.
    """
    ranked = ranked.withColumn("bin", F.least(F.floor(F.col("rank") * RANK_BINS), F.lit(RANK_BINS - 1)).cast("int"))
    in_order = Window.partitionBy("_source").orderBy("bin")
    last_bins = materialize(
        ranked.groupBy("_source", "wanted", "bin").agg(F.sum("size").alias("bin_size"))
        .withColumn("upto", F.sum("bin_size").over(in_order)).groupBy(F.col("_source").alias("_bin_source"))
        .agg(F.min(F.when(F.col("upto") > F.col("wanted"), F.col("bin"))).alias("last_bin"),
             F.max(F.when(F.col("upto") <= F.col("wanted"), F.col("upto"))).alias("filled"))
        .withColumn("filled", F.coalesce("filled", F.lit(0))))
    one_by_one = Window.partitionBy("_source").orderBy("rank").rangeBetween(Window.unboundedPreceding, 0)
    upto = F.col("filled") + F.sum("size").over(one_by_one)
    ends = (
        ranked.join(last_bins, F.col("_source").eqNullSafe(F.col("_bin_source")) & (F.col("bin") == F.col("last_bin")))
        .withColumn("beyond", F.min(F.when(upto > F.col("wanted"), F.col("rank"))).over(Window.partitionBy("_source")))
        .withColumn("end", F.coalesce("beyond", (F.col("last_bin") + 1) / F.lit(float(RANK_BINS))))
        .groupBy(F.col("_source").alias("_end_source")).agg(
            F.first("end").alias("end"), F.sum(F.when(F.col("rank") < F.col("end"), F.col("size")).otherwise(0)).alias("more")))
    return last_bins.join(ends, F.col("_bin_source").eqNullSafe(F.col("_end_source")), "left").select(
        "_bin_source", F.coalesce("end", F.lit(2.0)).alias("end"), (F.col("filled") + F.coalesce("more", F.lit(0))).alias("taken"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, max_repeats: int = MAX_REPEATS,
                seed: int = SEED, tolerance: float = TOLERANCE) -> DataFrame:
    """``docs(doc_id, text, source, ...)`` with how often each document enters the mix.

    Adds ``size, source_size, target`` in words and ``copies``, in place of any columns of
    these names; the mix takes ``copies * size`` words of a document.

    A source whose target is 2.3 times its size takes two whole copies of each document
    for certain. The remaining 0.3 is met by a Pareto order sample in which the odds of a
    document's inclusion are in proportion to its size: each draws a uniform number u from a
    hash of its id, text and ``seed``, documents rank by the odds of u divided by the odds of
    their inclusion, and the first in rank get one more copy until the next would exceed the
    target. If more than ``tolerance`` of the target is still missing then, the search goes
    on down the ranks for documents that are short enough, until it is met or none is left.

    Ranks are not sorted per source, as one source may hold a third of all documents: only
    one of 4,096 bins of rank is put in order. A small table of sources, with an end of rank
    and a greatest size for each search, then decides each document where it is read, so texts
    are never shuffled. Rows that repeat a document share its draw. Null texts have size 0,
    null is a source like any other, and an empty table gives an empty mix.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    others = [c for c in docs.columns if c not in ("doc_id", "text", "source")]
    sized = docs.select("doc_id", "text", "source", *([F.struct(*others).alias("_others")] if others else []),
                        n_words(F.col("text")).alias("size"), _draw(seed).alias("u"))
    drawn = materialize(sized.select("source", "size", "u"))
    sizes = source_targets(drawn.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.avg("size").alias("mean_size")), weights, max_repeats)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = materialize(
        sizes.withColumns({"whole": F.floor(ratio), "p": ratio - F.floor(ratio)})
        .withColumn("wanted", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("cuts", F.array().cast("array<struct<start:double,end:double,longest:double>>"))
        .withColumnRenamed("source", "_source"))

    same_source = F.col("source").eqNullSafe(F.col("_source"))
    start, longest = F.lit(0.0), F.col("wanted")
    missing = F.col("wanted") >= 1
    while not sources.where(missing).isEmpty():
        ranked = drawn.join(sources.where(missing).withColumns({"_start": start, "_longest": longest}), same_source).withColumn(
            "rank", _rank()).where("size > 0 and rank >= _start and size <= _longest")
        cut = F.struct(start.alias("start"), F.coalesce("end", F.lit(2.0)).alias("end"), longest.cast("double").alias("longest"))
        found = sources.join(_next_cut(ranked), F.col("_source").eqNullSafe(F.col("_bin_source")), "left")
        sources = materialize(found.select(
            *[c for c in sources.columns if c not in ("wanted", "cuts")],
            F.when(missing, F.col("wanted") - F.coalesce("taken", F.lit(0))).otherwise(F.col("wanted")).alias("wanted"),
            F.when(missing, F.concat("cuts", F.array(cut))).otherwise(F.col("cuts")).alias("cuts")))
        start = F.element_at("cuts", -1)["end"]
        missing = (F.col("wanted") >= F.greatest(F.lit(1.0), tolerance * F.col("target"))) & (F.size("cuts") > 0) & (start < 2)
    taken = F.exists("cuts", lambda cut: (_rank() >= cut["start"]) & (_rank() < cut["end"]) & (F.col("size") <= cut["longest"]))
    return (sized.join(sources, same_source).withColumn("copies", (F.col("whole") + (taken & (F.col("size") > 0)).cast("int")).cast("int"))
            .select(*[F.col(f"_others.{c}") if c in others else F.col(c) for c in docs.columns], "size", "source_size", "target", "copies"))

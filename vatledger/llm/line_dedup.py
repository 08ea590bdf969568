"""Removal of lines that many documents share, such as menus, notices and licences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vatledger.llm.text_columns import ascii_lower
from vatledger.session import materialize

MIN_DOCUMENTS = 10
WORD_BITS = 63


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def frequent_keys(hashed: DataFrame, min_documents: int) -> DataFrame:
    """The keys of ``hashed(key, check, doc_id, text_hash, pos)`` that ``min_documents`` documents have."""
    parts = int(hashed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_document = ["key", "check", "doc_id", "text_hash"]
    occurrence = F.row_number().over(Window.partitionBy(*in_document).orderBy("pos"))
    first = hashed.repartitionByRange(parts, *in_document).withColumn("occurrence", occurrence).where("occurrence = 1")
    return first.groupBy("key", "check").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents)


def dropped_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Which lines of ``docs(doc_id, text)`` to drop, as sparse bitmaps: ``doc_id, text_hash, drop``.

    A line's key is the line without ASCII white space at its ends and with A-Z in lower
    case. A key that is not empty and occurs in ``min_documents`` documents or more loses
    all its lines. ``drop`` maps a block of 63 line numbers to a number whose set bits are
    the dropped lines of the block; blocks and documents that lose nothing are absent, so
    the result is small next to the texts.

    Only hashes of lines are shuffled. They are range-partitioned by hash and document and
    sorted by these and the position, so a document's first line with a key is read off in order:
    a line that a third of all documents share is spread over many tasks, each of which
    sends on one count per key. A document is known by its id and its text, so rows that
    repeat a document count once, and rows without ``doc_id`` still count by their text.
    """
    line = F.btrim(F.col("line"), F.lit(" \t\n\x0b\x0c\r"))
    hashed = materialize(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
        .select("doc_id", "text_hash", "pos", ascii_lower(line).alias("key")).where("key <> ''")
        .select(F.xxhash64("key").alias("key"), F.hash("key").alias("check"), "doc_id", "text_hash", "pos"))
    # Stored first, so that the join can split the lines of a very frequent key.
    frequent = materialize(frequent_keys(hashed, min_documents))
    block = F.floor(F.col("pos") / WORD_BITS).cast("int")
    return (
        hashed.join(frequent, ["key", "check"], "left_semi")
        .groupBy("doc_id", "text_hash", block.alias("block"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, pos % {WORD_BITS})")).alias("bits"))
        .groupBy("doc_id", "text_hash")
        .agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("drop"))
    )


def drop_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` without the lines that ``min_documents`` documents share.

    All columns stay, ``text`` being what is left, its lines joined by a line feed; adds
    ``n_lines`` (before dropping) and ``n_dropped``, in place of any columns of these
    names. A null or empty text is one empty line, which is kept, so null becomes empty.
    An empty table gives an empty result.
    """
    drops = dropped_lines(docs, min_documents).select(
        F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"), F.col("drop").alias("_drop"))
    lines = _lines(F.col("text"))
    kept = F.filter(lines, lambda line, i: F.coalesce(F.getbit(
        F.col("_drop")[F.floor(i / WORD_BITS).cast("int")], i % WORD_BITS), F.lit(0)) == 0)
    n_dropped = F.when(F.col("_drop").isNull(), 0).otherwise(
        F.aggregate(F.map_values("_drop"), F.lit(0), lambda n, bits: n + F.bit_count(bits)))
    return (
        docs.join(drops, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_hash")), "left")
        .withColumns({"n_lines": F.size(lines).cast("bigint"), "n_dropped": n_dropped.cast("bigint")})
        .withColumn("text", F.when(F.col("_drop").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(kept, "\n")))
        .drop("_doc_id", "_text_hash", "_drop")
    )

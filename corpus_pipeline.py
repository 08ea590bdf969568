"""From raw documents to packed training sequences, one stored table per stage."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatledger.llm.line_dedup import drop_common_lines
from vatledger.llm.mixing import mix_sources
from vatledger.llm.near_duplicates import near_duplicates
from vatledger.llm.packing import pack_documents
from vatledger.llm.quality_rules import quality_rules
from vatledger.session import materialize, work_root


def _apart(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with all columns but the ``used`` ones in one, so that their names can't clash with a stage's own."""
    return docs.select(*used, F.struct(*[c for c in docs.columns if c not in used]).alias("_others"))


def _together(result: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from what a stage made of :func:`_apart`."""
    apart = result.schema["_others"].dataType.names
    return result.select(*[f"_others.{c}" if c in apart else c for c in docs.columns])


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    return _together(quality_rules(_apart(docs, "text", "lang")).where("kept"), docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without the lines that ten or more of them share; ``n_chars`` follows the text."""
    return _together(drop_common_lines(_apart(docs, "doc_id", "text")), docs).withColumn("n_chars", F.length("text").cast("bigint"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of one document of each group of near duplicates."""
    judged = materialize(
        near_duplicates(docs).groupBy(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"))
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows")).where("not kept or n_rows > 1"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_hash"))
    repeated = docs.join(judged.where("kept"), same, "left_semi").withColumn("_text_hash", F.xxhash64("text"))
    return docs.join(judged, same, "left_anti").unionByName(
        repeated.dropDuplicates(["doc_id", "_text_hash"]).select(*docs.columns))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    mixed = mix_sources(_apart(docs, "doc_id", "text", "source")).where("copies > 0")
    return _together(mixed.withColumn("_copy", F.explode(F.expr("sequence(1, copies)"))), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of a document in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mix", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the documents table, each to what the one before it stored.

    The tables of a run stay below the session's shared folder, in a folder of its own.
    """
    folder = os.path.join(work_root(spark), "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for number, (_, stage) in enumerate(STAGES, 1):
        path = os.path.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

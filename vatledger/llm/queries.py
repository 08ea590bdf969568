"""Packaged corpus jobs: each reads the tables under ``path`` and returns one result."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatledger.llm.credentials import credential_report
from vatledger.llm.filter_audit import document_failures, filter_interactions
from vatledger.llm.html_text import extract_text
from vatledger.llm.language_model import model_scores
from vatledger.llm.line_dedup import drop_common_lines
from vatledger.llm.mixing import mix_sources
from vatledger.llm.near_duplicates import near_duplicates
from vatledger.llm.packing import pack_documents
from vatledger.llm.quality_rules import quality_rules as judge_quality
from vatledger.llm.substring_dedup import remove_repeats
from vatledger.llm.token_counts import token_counts
from vatledger.llm.vector_codes import vector_codes
from vatledger.session import materialize


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(path, f"{name}.parquet"))


def line_dedup(spark: SparkSession, path: str) -> DataFrame:
    """Per document: its lines, how many of them other documents share, and the digest of the rest."""
    return drop_common_lines(_table(spark, path, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, path: str) -> DataFrame:
    """Per document: its group of near duplicates, whether it gives the group its id, and whether to retain this row."""
    return near_duplicates(_table(spark, path, "documents")).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), F.col("kept").alias("retained"))


def source_mix(spark: SparkSession, path: str) -> DataFrame:
    """Per document: how many words the mix takes of it, beside its source's size and target."""
    return mix_sources(_table(spark, path, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def quality_rules(spark: SparkSession, path: str) -> DataFrame:
    """Per document: its counts and whether the quality rules keep it."""
    return judge_quality(_table(spark, path, "documents").select("doc_id", "text", "lang")).drop("text", "lang")


def packed_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per piece of a document: the training sequence it goes to and its place there."""
    return pack_documents(_table(spark, path, "documents"))


def repeated_passages(spark: SparkSession, path: str) -> DataFrame:
    """Per document: how many words lie in passages that stand earlier too, and the digest of the rest."""
    return remove_repeats(_table(spark, path, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def credentials(spark: SparkSession, path: str) -> DataFrame:
    """Per document: the credentials in its text, with their places."""
    return credential_report(_table(spark, path, "documents"))


def page_texts(spark: SparkSession, path: str) -> DataFrame:
    """Per web page: the text of its article."""
    return extract_text(_table(spark, path, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def document_tokens(spark: SparkSession, path: str, vocabulary: str | None = None) -> DataFrame:
    """Per document: its number of tokens under ``vocabulary``, by default the multilingual one of TOKENIZER_DIR."""
    vocabulary = vocabulary or "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return token_counts(_table(spark, path, "documents").select("doc_id", "text"), vocabulary).drop("text")


def filter_audit(spark: SparkSession, path: str) -> DataFrame:
    """Per language, order of five filters and step: what the step removes, and what other filters remove too."""
    failures = document_failures(_table(spark, path, "documents"), _table(spark, path, "labels"))
    return filter_interactions(failures, "ABCDE", ["good", "toxic"])


def compressed_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Per vector: its code, the error of its code, and that of all vectors with its label."""
    codes, codebooks = vector_codes(_table(spark, path, "embeddings"))
    codes = materialize(codes)
    of_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(of_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error",
        F.lit(hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()).alias("codebooks_sha256"))


def text_probabilities(spark: SparkSession, path: str) -> DataFrame:
    """Per document: its log10 probability under a model of four fifths of the documents, chosen by a hash of the id."""
    fifth = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5))
    return model_scores(_table(spark, path, "documents"), held_out=fifth == 1).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")

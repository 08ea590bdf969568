"""Packing of documents into training sequences of a fixed length."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatledger.llm.text_columns import n_words
from vatledger.session import materialize

SEQUENCE_WORDS = 2048
PIECES_PER_TASK = 40_000


def best_fit(lengths: np.ndarray, sources: np.ndarray, clusters: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item, longest first, each in the fullest bin that it fits and may join.

    ``sources`` and ``clusters`` are small numbers; two items with equal ones may not share
    a bin. Every bin carries the sources and clusters it holds as bitmaps. Bins are kept by
    the room they have left, and the search goes up from the item's length until a bin's
    bitmaps allow the item. Equal items, such as a group of copies, go on with the search
    where the last one ended, as each bin that was refused or filled stays closed to them.
    """
    repeats = Counter(clusters.tolist())
    bit_of = {c: 1 << i for i, c in enumerate(c for c, n in repeats.items() if n > 1)}
    bins = np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0                                     # bitmap of the lists that are not empty
    held_sources: list[int] = []
    held_clusters: list[int] = []
    last, room, k = None, 0, 0
    for i in np.lexsort((sources, clusters, -lengths)).tolist():
        length, source, cluster = int(lengths[i]), 1 << int(sources[i]), bit_of.get(int(clusters[i]), 0)
        if (length, source, cluster) != last or not cluster:
            room, k = length, 0
        last = (length, source, cluster)
        chosen = -1
        while chosen < 0 and rooms >> room:
            candidates = with_room[room]
            while k < len(candidates):
                b = candidates[k]
                if not (held_sources[b] & source or held_clusters[b] & cluster):
                    chosen = b
                    candidates[k] = candidates[-1]
                    candidates.pop()
                    if not candidates:
                        rooms &= ~(1 << room)
                    break
                k += 1
            else:
                above = rooms >> (room + 1)
                room, k = (room + (above & -above).bit_length(), 0) if above else (capacity + 1, 0)
        if chosen < 0:
            chosen, left = len(held_sources), capacity - length
            held_sources.append(0)
            held_clusters.append(0)
        else:
            left = room - length
        held_sources[chosen] |= source
        held_clusters[chosen] |= cluster
        with_room[left].append(chosen)
        rooms |= 1 << left
        bins[i] = chosen
    return bins


def _source_slots(sources: pd.Series, lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Numbers that let a sequence hold several documents of a source, in line with its share.

    A source gets as many numbers as four times its expected documents in a sequence, one
    at least, and its documents take them in turn.
    """
    codes, names = pd.factorize(sources, use_na_sentinel=False)
    counts = np.bincount(codes, minlength=len(names))
    total = 4 * capacity / max(1.0, float(lengths.mean()))
    slots = np.maximum(1, np.ceil(total * counts / len(codes))).astype(np.int64)
    turn = pd.Series(codes).groupby(codes).cumcount().to_numpy()
    return np.concatenate([[0], np.cumsum(slots)[:-1]])[codes] + turn % slots[codes]


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_WORDS) -> DataFrame:
    """Where each piece of ``docs(doc_id, text, source)`` goes, in sequences of ``capacity`` words.

    Returns ``doc_id, piece, first_word, n_words, sequence_id``. A document longer than a
    sequence is cut into full sequences and a rest, so no word is lost or repeated. A
    sequence never holds two copies of one text, and of each source at most about four
    times the documents that its share suggests.

    The pieces, numbers without texts, are dealt by hash to tasks of about 40,000, each of
    which packs its own by best fit. A group of copies or a hot source is spread over all
    tasks. A document without words gets one row without a sequence. Rows that repeat a
    document are packed like other copies; null ids and sources are values like any other.
    """
    text_hash = F.xxhash64("text")
    size = n_words(F.col("text"))
    pieces = materialize(
        docs.select("doc_id", "source", text_hash.alias("cluster"), size.alias("size"))
        .withColumn("piece", F.explode(F.expr(f"sequence(0, greatest(0, cast(ceil(size / {capacity}) as int) - 1))")))
        .withColumn("first_word", F.col("piece").cast("bigint") * capacity)
        .withColumn("n_words", F.least(F.col("size") - F.col("first_word"), F.lit(capacity))).drop("size"))
    tasks = pieces.count() // PIECES_PER_TASK + 1

    def pack(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["doc_id", "cluster", "piece"], ignore_index=True)
        lengths = part["n_words"].to_numpy()
        clusters = pd.factorize(part["cluster"] * 31 + part["piece"])[0]
        bins = best_fit(lengths, _source_slots(part["source"], lengths, capacity), clusters, capacity)
        part["sequence_id"] = bins + (int(key[0]) << 32)
        return part[["doc_id", "piece", "first_word", "n_words", "sequence_id"]]

    schema = "doc_id bigint, piece int, first_word bigint, n_words bigint, sequence_id bigint"
    packed = pieces.where("n_words > 0").withColumn(
        "task", F.pmod(F.xxhash64("doc_id", "cluster", "piece"), F.lit(tasks))).groupBy("task").applyInPandas(pack, schema)
    empty = pieces.where("n_words = 0").select("doc_id", "piece", "first_word", "n_words", F.lit(None).cast("bigint").alias("sequence_id"))
    return packed.unionByName(empty)

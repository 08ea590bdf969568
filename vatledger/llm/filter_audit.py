"""What each of several document filters removes, in every order in which they may run."""

from __future__ import annotations

import heapq
from bisect import bisect_left
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vatledger.llm.id_ranges import id_range
from vatledger.llm.text_columns import let, words
from vatledger.session import materialize

DOCUMENTS_PER_RANGE = 20_000


def gallop(ids: list[int], target: int, start: int) -> int:
    """The first place from ``start`` on whose id is ``target`` or more, looked for in doubling steps."""
    step = 1
    while start + step < len(ids) and ids[start + step] < target:
        start += step
        step *= 2
    return bisect_left(ids, target, start, min(start + step, len(ids)))


def union(lists: list[list[int]]) -> list[int]:
    """The sorted union of sorted lists of distinct ids.

    The list with the least next id gives all its ids below the next id of every other
    list at once, so long runs cost a few comparisons.
    """
    heads = [(ids[0], k, 0) for k, ids in enumerate(lists) if ids]
    heapq.heapify(heads)
    merged: list[int] = []
    while len(heads) > 1:
        _, k, at = heads[0]
        ids, other = lists[k], min(heads[1:3])[0]
        end = gallop(ids, other, at)
        merged += ids[at:end]
        if end < len(ids) and ids[end] == other:  # the other list gives this id
            end += 1
        if end < len(ids):
            heapq.heapreplace(heads, (ids[end], k, end))
        else:
            heapq.heappop(heads)
    for _, k, at in heads:
        merged += lists[k][at:]
    return merged


def union_sizes(postings: list[list[int]]) -> list[int]:
    """The size of the union of every subset of ``postings``; bit i of a subset's number stands for list i."""
    return [len(union([ids for i, ids in enumerate(postings) if subset >> i & 1])) for subset in range(1 << len(postings))]


def filter_interactions(docs: DataFrame, filters: str, marks: list[str]) -> DataFrame:
    """What each filter removes after those before it, for every part and order of the filters.

    ``docs`` has ``part``, ``doc_id``, ``fails`` (an int whose bit i tells that the document
    fails filter i) and a boolean for each of ``marks``; ``filters`` names each filter by one
    letter. Per part, order and step the result has ``part, filter_order, step`` and counts
    of documents: ``kept`` after the step, ``removed`` by it, ``redundant`` ones that fail
    its filter but were removed before, ``unique_fails`` that fail no other filter, one
    ``<mark>_lost`` per mark of removed documents that bear it, and ``shapley``, what the
    filter removes summed over all orders.

    The documents of a part are dealt to ranges of ids. Each range keeps a sorted posting
    list of failing documents per filter and merges them once for every set of filters. Only
    the sizes of these unions leave the task; they add up over ranges, and every count above
    is a difference of two of them. Repeated rows count as separate documents. A null mark
    counts as false. An empty table gives an empty result.
    """
    docs = docs.select("part", F.col("doc_id").cast("bigint").alias("doc_id"), "fails", *marks)
    docs = docs.withColumn("range", id_range(docs, docs.count() // DOCUMENTS_PER_RANGE + 1, F.xxhash64("part", "fails")))

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        # Places in the range stand for the documents, so null and repeated ids don't matter.
        fails = table.sort_by("doc_id").select(["fails", *marks]).to_pydict()
        found = {"failing": union_sizes([[i for i, f in enumerate(fails["fails"]) if f >> k & 1] for k in range(len(filters))])}
        for mark in marks:
            found[mark] = union_sizes([[i for i, f in enumerate(fails["fails"]) if f >> k & 1 and fails[mark][i]]
                                       for k in range(len(filters))])
        sets = 1 << len(filters)
        return pa.table({"part": pa.array([key[0].as_py()] * sets, pa.string()), "filters": pa.array(range(sets), pa.int32()),
                         "documents": pa.array([table.num_rows] * sets, pa.int64()),
                         **{name: pa.array(sizes, pa.int64()) for name, sizes in found.items()}})

    counted = ["documents", "failing", *marks]
    sizes = docs.groupBy("part", "range").applyInArrow(
        merge, "part string, filters int, " + ", ".join(f"{c} bigint" for c in counted))
    sizes = sizes.groupBy("part", "filters").agg(*[F.sum(c).alias(c) for c in counted])
    sizes = sizes.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("filters", *counted))).alias("sizes"))

    def of(filter_set: Column, count: str) -> Column:
        return F.get("sizes", filter_set)[count]

    orders = F.array(*[F.lit("".join(p)) for p in permutations(filters)])
    bits = F.transform(F.split("filter_order", ""), lambda f: F.pow(F.lit(2), F.instr(F.lit(filters), f) - 1).cast("int"))
    steps = (
        sizes.withColumn("filter_order", F.explode(orders)).withColumn("bits", bits)
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
        .withColumn("bit", F.get("bits", F.col("step") - 1))
        .withColumn("before", F.aggregate(F.slice("bits", F.lit(1), F.col("step") - 1), F.lit(0), lambda a, b: a + b)))
    after, everything = F.col("before") + F.col("bit"), F.lit((1 << len(filters)) - 1)
    removed = of(after, "failing") - of(F.col("before"), "failing")
    return steps.select(
        "part", "filter_order", "step", "bit", (of(after, "documents") - of(after, "failing")).alias("kept"),
        removed.alias("removed"), (of(F.col("bit"), "failing") - removed).alias("redundant"),
        (of(everything, "failing") - of(everything - F.col("bit"), "failing")).alias("unique_fails"),
        *[(of(after, m) - of(F.col("before"), m)).alias(f"{m}_lost") for m in marks],
    ).withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "bit"))).drop("bit")


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Which of five filters each document fails, beside its part and its labels.

    The filters, from the lowest bit of ``fails`` up:

    - A: fewer than 200 words
    - B: fewer than half of the words distinct
    - C: more than 3 percent of the characters in A-Z
    - D: any of ``#$%&*|`` in the text
    - E: equal to the text of a document with a smaller id

    ``part`` is the document's ``lang``, empty for null. A null text is an empty one.
    Without an id, a document is no copy and has no labels. ``good`` and ``toxic`` come
    from ``labels(doc_id, quality, toxic)``; if an id has several rows there, any may set them.
    """
    text = F.coalesce("text", F.lit(""))
    rules = [
        let(words(text), lambda w: (F.size(w) < 200).cast("int") + 2 * (100 * F.size(F.array_distinct(w)) < 50 * F.size(w)).cast("int")),
        4 * (100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 3 * F.length(text)).cast("int"),
        8 * text.rlike(r"[#$%&*|]").cast("int"),
    ]
    judged = materialize(docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"),
        sum(rules[1:], rules[0]).alias("fails"), F.unhex(F.sha2(text, 256)).alias("digest")))
    # Stored first, so that the join can split the rows of a text with very many copies.
    first = materialize(judged.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    marks = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    copy = F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False)).cast("int")
    return judged.join(first, "digest", "left").join(marks, "doc_id", "left").select(
        "doc_id", "part", (F.col("fails") + 16 * copy).alias("fails"), "good", "toxic")

from collections import defaultdict

import pytest

from tests.llm.corpus import SCHEMA, ascii_lower, documents, rows
from vatledger.llm.line_dedup import drop_common_lines, frequent_keys


def expected(table, least):
    holders = defaultdict(set)
    key = lambda line: ascii_lower(line.strip(" \t\n\x0b\x0c\r"))
    for doc_id, text, *_ in table:
        for line in (text or "").split("\n"):
            holders[key(line)].add((doc_id, text))
    out = {}
    for doc_id, text, *_ in table:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or len(holders[key(line)]) < least]
        out[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


@pytest.mark.parametrize("least", [2, 10])
def test_matches_plain_python(spark, least):
    got = drop_common_lines(documents(spark), least).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got} == expected(rows(), least)


def test_long_documents_use_several_bitmap_blocks(spark):
    table = [(i, "\n".join(f"line {k}" if k % 3 else f"own {i} {k}" for k in range(200)), "en", "s", 0) for i in range(3)]
    got = drop_common_lines(spark.createDataFrame(table, SCHEMA), 3).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got} == expected(table, 3)


def test_repeated_rows_count_once_and_clashing_columns_are_replaced(spark):
    docs = spark.createDataFrame([(1, "same line", 7), (1, "same line", 7), (None, "same line", 7)], "doc_id bigint, text string, n_lines int")
    assert [r.text for r in drop_common_lines(docs, 3).collect()] == ["same line"] * 3
    assert [r.text for r in drop_common_lines(docs, 2).collect()] == [""] * 3
    assert drop_common_lines(docs, 2).columns == ["doc_id", "text", "n_lines", "n_dropped"]


def test_empty_table(spark):
    assert drop_common_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_first_occurrences_are_read_off_the_sorted_range_partitions(spark):
    lines = spark.createDataFrame([], "key bigint, check int, doc_id bigint, text_hash bigint, pos int")
    plan = frequent_keys(lines, 10)._jdf.queryExecution().executedPlan().toString()
    after_ranges = plan[:plan.index("rangepartitioning")]
    assert "row_number" in after_ranges and after_ranges[after_ranges.index("row_number"):].count("Exchange") == 1

import os

import corpus_pipeline
from tests.llm.corpus import SCHEMA, documents, prose, rows


def test_runs_all_stages_and_each_takes_effect(spark, work_dir):
    more = [(1000 + i, prose(5000 + i, 90), "en", f"s{i % 3}", 0) for i in range(40)]
    more += [(2000 + i, prose(5000 + i, 90) + " end", "en", "s1", 0) for i in range(5)]
    documents(spark, more).write.parquet(os.path.join(work_dir, "documents.parquet"))
    docs, kept = spark.read.parquet(os.path.join(work_dir, "documents.parquet")), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = os.path.join(work_dir, name.replace(" ", "_"))
        stage(spark, docs, work_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns
        kept.append({r.doc_id for r in docs.collect()})
    assert {r[0] for r in rows() if not r[1]}.isdisjoint(kept[0])
    assert kept[1] == kept[0] and set(range(1000, 1040)) <= kept[2]
    assert not kept[2] & set(range(2000, 2005))
    packed = corpus_pipeline.run(spark, work_dir)
    assert {r.doc_id for r in packed.collect()} == kept[3]


def test_columns_pass_every_stage_whatever_their_names(spark):
    names = ["p", "u", "size", "kept", "n_words", "n_lines", "n_dropped", "copies", "key", "rank"]
    docs = documents(spark).selectExpr("*", *[f"doc_id as {n}" for n in names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, "")
        assert got.columns == docs.columns
        assert all(r[n] == r.doc_id for r in got.collect() for n in names)


def test_near_duplicates_with_repeated_missing_and_reused_ids(spark):
    a, b, c = prose(1, 60), prose(2, 60), prose(3, 60)
    table = [(1, a), (1, a), (None, a), (7, a + " end"), (7, b), (7, c), (8, c + " end"), (None, None), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in table], SCHEMA)
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in got) == sorted([(1, a), (7, b), (7, c), (0, "")])


def test_empty_table(spark, work_dir):
    documents(spark).where("false").write.parquet(os.path.join(work_dir, "documents.parquet"))
    assert corpus_pipeline.run(spark, work_dir).count() == 0

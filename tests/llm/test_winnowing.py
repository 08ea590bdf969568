from pyspark.sql import functions as F

from tests.llm.corpus import SCHEMA, documents, prose, rows
from vatledger.llm.winnowing import GRAM_WORDS, WINDOW_GRAMS, as_text, fingerprint, likeness


def parts(fingerprint_text):
    return [(h, int(p)) for h, p in (x.split("@") for x in fingerprint_text.split())]


def test_guarantee_window_density_and_equal_texts(spark):
    shared = prose(77, GRAM_WORDS + WINDOW_GRAMS - 1)
    docs = documents(spark, [(900, prose(8, 50) + " " + shared + " " + prose(9, 12), "en", "s", 0),
                             (901, shared + " " + prose(10, 90), "en", "s", 0)])
    got = {r.doc_id: parts(r.f) for r in docs.select("doc_id", as_text(fingerprint(F.col("text"))).alias("f")).collect()}
    assert {h for h, _ in got[900]} & {h for h, _ in got[901]}
    text = {r[0]: r[1] for r in rows()}
    for a in text:
        for b in text:
            if text[a] == text[b]:
                assert got[a] == got[b]
    for doc_id, chosen in got.items():
        places = [p for _, p in chosen]
        assert places == sorted(places)
        assert all(b - a <= WINDOW_GRAMS for a, b in zip(places, places[1:])), doc_id
    assert got[3] == got[6] == [] and len(got[12]) == 1


def test_rightmost_of_equal_hashes_is_chosen(spark):
    docs = spark.createDataFrame([("a " * 30,)], "text string")
    places = [p for _, p in parts(docs.select(as_text(fingerprint(F.col("text")))).first()[0])]
    assert places == list(range(WINDOW_GRAMS - 1, 30 - GRAM_WORDS + 1))


def test_likeness(spark):
    base = prose(5, 300)
    changed = " ".join(base.split()[:200] + prose(6, 100).split())
    pairs = spark.createDataFrame([(base, base), (base, changed), (base, prose(7, 300)), ("", None), ("", base)], "a string, b string")
    same, near, far, empty, one = (r[0] for r in pairs.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect())
    assert same == 1 and 0.35 < near < 0.65 and far < 0.05 and empty == 1 and one == 0


def test_empty_table(spark):
    assert spark.createDataFrame([], SCHEMA).select(fingerprint(F.col("text"))).count() == 0

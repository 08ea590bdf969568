import pytest

from tests.llm.corpus import SCHEMA, WORD, documents, prose, rows, words
from vatledger.llm.quality_rules import common_words, quality_rules


def expected(text):
    text = text or ""
    w = words(text)
    windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
    again = {x for x in windows if windows.count(x) > 1} if len(w) < 5000 else set()
    covered = {i + k for i, x in enumerate(windows) if x in again for k in range(3)}
    lines = text.split("\n")
    repeated = sum(bool(WORD.search(x)) and x in lines[:i] for i, x in enumerate(lines))
    failed = len(w) < 50 or 100 * len(covered) > 50 * len(w)
    return len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>"), repeated, len(covered), failed


def test_counts_match_plain_python(spark):
    extra = [(900, "a b c\na b c\n\n\n a b c\n# | <é> 5% #", "en", "s", 0)]
    got = {r.doc_id: tuple(r[5:11]) for r in quality_rules(documents(spark, extra)).collect()}
    for doc_id, text, *_ in rows() + extra:
        if len(text or "") < 50_000:
            assert got[doc_id] == expected(text), doc_id


def test_keeps_prose_and_rejects_texts_unlike_their_language(spark):
    good = [(i, prose(i, 60 + i), "en", "s", 0) for i in range(60)]
    bad = [(100 + i, " ".join(w + "$%&" for w in prose(i, 80).split()), "en", "s", 0) for i in range(6)]
    bad += [(200 + i, prose(i, 80).upper(), None, "s", 0) for i in range(6)]
    other = [(300, " ".join(w + "$%&" for w in prose(7, 80).split()), "xx", "s", 0)]
    kept = {r.doc_id for r in quality_rules(spark.createDataFrame(good + bad + other, SCHEMA)).where("kept").collect()}
    assert kept == set(range(60)) | {300}


def test_learns_the_common_words_of_any_language(spark):
    made_up = dict(zip("the of and a in".split(), "ta so mi né Ku".split()))
    good = [(i, " ".join(made_up.get(w, w) for w in prose(i, 90).split()), "qq", "s", 0) for i in range(40)]
    good += [(100 + i, prose(i, 90), "en", "s", 0) for i in range(40)]
    bad = [(200 + i, " ".join(w for w in prose(i, 300).split() if w not in made_up), "qq", "s", 0) for i in range(4)]
    docs = spark.createDataFrame(good + bad, SCHEMA)
    learned = common_words(docs)
    assert set(learned["qq"][:5]) == {"ta", "so", "mi", "né", "ku"} and set(learned["en"][:5]) == set(made_up)
    assert {r.doc_id for r in quality_rules(docs).where("kept").collect()} == {r[0] for r in good}


def test_repeated_rows_clashing_columns_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "x y", None, 5)] * 2, "doc_id bigint, text string, lang string, kept int")
    got = quality_rules(docs).collect()
    assert [r.kept for r in got] == [False, False] and got[0].n_words == 2
    assert quality_rules(spark.createDataFrame([], SCHEMA)).count() == 0

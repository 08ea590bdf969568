"""Quality rules: plain counts, and how far a text's make-up is from its language's."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vatledger.llm.words import WHITESPACE, WHITESPACE_PATTERN, chunks, inside, mix, window_hashes, word_hashes

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Jensen-Shannon distances (0 to 1) to the nearest language above which a text is rejected.
# Few words give a rough histogram, so the distance of common words may be larger by
# NOISE / sqrt(words).
MAX_CHARACTER_DISTANCE = 0.3
MAX_WORD_DISTANCE, NOISE = 0.25, 1.0

# A language's common words are those that stand in most of its documents. Languages are
# learned if they have one document in LANGUAGE_SHARE or more, so there are no more than that.
WORDS_PER_LANGUAGE = 20
LANGUAGE_SHARE = 200
# Common words make up a good part of any language's texts. Labels where they don't stand for no language.
MIN_COMMON_SHARE = 0.1

SYMBOLS = b"#*$%&|<>"
# Kinds of bytes: white space, later bytes of a character, and the character classes.
_SPACE, _LATER, _LOWER, _UPPER, _DIGIT, _BEYOND_ASCII, _PUNCTUATION, _SYMBOL, _OTHER = range(9)
_CLASSES = _OTHER + 1
_KIND = np.full(256, _OTHER)
_KIND[list(b".,;:!?'\"()-")] = _PUNCTUATION
_KIND[list(SYMBOLS)] = _SYMBOL
_KIND[ord("a"):ord("z") + 1] = _LOWER
_KIND[ord("A"):ord("Z") + 1] = _UPPER
_KIND[ord("0"):ord("9") + 1] = _DIGIT
_KIND[0x80:0xC0] = _LATER
_KIND[0xC0:] = _BEYOND_ASCII
_KIND[list(WHITESPACE)] = _SPACE


def common_words(docs: DataFrame) -> dict[str, list[str]]:
    """The words, all letters, that stand in most documents of each language of ``docs(text, lang)``.

    Each document counts a word once, with A-Z as a-z, so no long or repetitive text decides.
    """
    languages = docs.where("lang is not null").groupBy("lang").agg(F.count("*").alias("n"))
    known = [r.lang for r in languages.where(F.col("n") * LANGUAGE_SHARE >= docs.count()).collect()]
    folded = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.array_distinct(F.split(folded, WHITESPACE_PATTERN + "+"))
    counts = docs.where(F.col("lang").isin(known)).select("lang", F.explode(words).alias("word")).where(F.col("word").rlike(r"^\p{L}+$")).groupBy(
        "lang", "word").agg(F.count("*").alias("n"))
    first = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    top = counts.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= WORDS_PER_LANGUAGE)
    found = {lang: [] for lang in sorted(known)}
    for row in top.orderBy("lang", "rank").collect():
        found[row.lang].append(row.word)
    return found


class WordTable:
    """The common words of all languages, found by hash, also as written at a sentence's start."""

    def __init__(self, languages: dict[str, list[str]]):
        words = list(dict.fromkeys(w for listed in languages.values() for w in listed))
        self.size = len(words)
        forms = dict(zip(word_hashes([w.capitalize().encode() for w in words])[0].tolist(), range(self.size)))
        forms |= zip(word_hashes([w.encode() for w in words])[0].tolist(), range(self.size))
        self.hashes = np.array(sorted(forms), np.uint64)
        self.numbers = np.array([forms[h] for h in sorted(forms)], np.int64)

    def numbers_of(self, words: np.ndarray) -> np.ndarray:
        """The number of each common word, ``size`` for all others."""
        if not self.size:
            return np.zeros(len(words), np.int64)
        place = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[place] == words, self.numbers[place], self.size)


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line of the text."""
    lines = text.split(b"\n")
    if len(set(lines)) == len(lines):
        return 0
    filled = [line for line in lines if line.strip(WHITESPACE)]
    return len(filled) - len(set(filled))


def measure(texts: list[bytes], common: WordTable) -> dict[str, np.ndarray]:
    """Counts of every text, and its histograms of character classes and common words."""
    n = len(texts)
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    owner = np.repeat(np.arange(n), [len(t) + 1 for t in texts])
    kinds = np.bincount(owner * _CLASSES + _KIND[data], minlength=n * _CLASSES).reshape(n, _CLASSES)

    words, offsets = word_hashes(texts)
    owner = np.repeat(np.arange(n), np.diff(offsets))
    width = common.size + 1
    use = np.bincount(owner * width + common.numbers_of(words), minlength=n * width).reshape(n, width)

    at = np.flatnonzero(inside(offsets, 3))
    windows = mix(window_hashes(words, 3)[at] + owner[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(windows)
    same = np.diff(windows[order]) == 0
    again = order[np.append(same, False) | np.insert(same, 0, False)] if len(order) else order
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[at[again] + k] = True

    return {
        "n_words": np.diff(offsets), "word_chars": kinds[:, _LOWER:].sum(1), "n_symbols": kinds[:, _SYMBOL],
        "n_dup_lines": np.array([repeated_lines(t) for t in texts], np.int64),
        "n_repeat_words": np.bincount(owner[covered], minlength=n), "characters": kinds[:, _LOWER:], "common_words": use,
    }


def base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Texts that are too short, or mostly made of three-word sequences that recur in them."""
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words)


def _shares(histograms: np.ndarray) -> np.ndarray:
    return histograms / np.maximum(histograms.sum(-1, keepdims=True), 1)


def jensen_shannon(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The Jensen-Shannon distance, 0 to 1, between shares along the last axis."""
    middle = (left + right) / 2

    def against(x):
        return np.where(x > 0, x * np.log2(np.where(x > 0, x, 1) / np.where(middle > 0, middle, 1)), 0).sum(-1)

    return np.sqrt(np.maximum((against(left) + against(right)) / 2, 0))


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    column = batch.column(batch.schema.get_field_index("text"))
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def language_references(docs: DataFrame, languages: list[str], common: WordTable) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Per language, the mean shares of character classes and of common words.

    All documents of ``docs(text, lang)`` that pass the plain rules count equally. Each
    task sends one row of sums per language, and one row per language reaches the driver.
    """
    width = _CLASSES - _LOWER + common.size + 1

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {lang: np.zeros(width + 1) for lang in languages}
        for batch in batches:
            texts, langs = _texts(batch), np.array(batch.column(0).to_pylist(), object)
            for part in chunks(map(len, texts)):
                counts = measure(texts[part], common)
                shares = np.hstack([np.ones((len(texts[part]), 1)), _shares(counts["characters"]), _shares(counts["common_words"])])
                for lang in languages:
                    total[lang] += shares[(langs[part] == lang) & ~base_failed(counts)].sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(list(total)), pa.array(list(total.values()))], names=["lang", "sums"])

    by_task = docs.select("lang", "text").mapInArrow(sums, "lang string, sums array<double>")
    rows = by_task.select("lang", F.posexplode("sums")).groupBy("lang", "pos").agg(F.sum("col").alias("sum")).orderBy("lang", "pos").collect()
    totals = {lang: [r.sum for r in rows if r.lang == lang] for lang in languages}
    means = {lang: np.array(sums[1:]) / sums[0] for lang, sums in totals.items() if sums and sums[0]}
    split = _CLASSES - _LOWER
    return {lang: (mean[:split], mean[split:]) for lang, mean in sorted(means.items()) if mean[split:-1].sum() >= MIN_COMMON_SHARE}


def quality_rules(docs: DataFrame) -> DataFrame:
    """``docs(text, lang, ...)`` with its counts and verdict added.

    Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept``
    in place of any columns of these names. ``base_failed`` holds for texts of fewer than 50
    words and for texts more than half of whose words lie in three-word sequences that
    recur in the text. Of the others, ``kept`` is false where the shares of character
    classes or of common words are too far, by Jensen-Shannon distance, from those of
    every language of ``docs``. The languages' common words and shares are learned from all
    of ``docs`` in two passes; the last pass judges each row where it is read, without a shuffle.

    A null text is an empty one. ``lang`` may be null or wrong, since a text is compared
    with all languages. Texts in a stated language of fewer than one document in 200, or whose
    common words make up less than a tenth of its texts, only face the plain rules, and so does
    every text if no document can serve as a reference. Repeated rows get
    equal verdicts, an empty table an empty result.
    """
    languages = common_words(docs)
    common = WordTable(languages)
    references = language_references(docs, list(languages), common)
    longs = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    docs = docs.drop(*longs, "base_failed", "kept")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _texts(batch)
            langs = np.array(batch.column(batch.schema.get_field_index("lang")).to_pylist(), object)
            for part in chunks(map(len, texts)):
                counts = measure(texts[part], common)
                failed, far = base_failed(counts), np.zeros(len(texts[part]), bool)
                if references:
                    characters, words = (np.min([jensen_shannon(_shares(counts[name]), reference[k])
                                                  for reference in references.values()], axis=0)
                                          for k, name in enumerate(["characters", "common_words"]))
                    allowed = MAX_WORD_DISTANCE + NOISE / np.sqrt(np.maximum(counts["n_words"], 1))
                    known = np.array([lang is None or lang in references for lang in langs[part]], bool)
                    far = known & ((characters > MAX_CHARACTER_DISTANCE) | (words > allowed))
                rows = batch.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays(
                    rows.columns + [pa.array(counts[c], pa.int64()) for c in longs] + [pa.array(failed), pa.array(~failed & ~far)],
                    names=batch.schema.names + longs + ["base_failed", "kept"])

    added = "".join(f", {c} bigint" for c in longs) + ", base_failed boolean, kept boolean"
    schema = docs.limit(0).selectExpr("*", *[f"cast(null as {f.split()[1]}) as {f.split()[0]}" for f in added[2:].split(", ")]).schema
    return docs.mapInArrow(judge, schema)

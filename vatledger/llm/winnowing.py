"""Document fingerprints by winnowing, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vatledger.llm.text_columns import let, words

GRAM_WORDS = 4
WINDOW_GRAMS = 6


def fingerprint(text: Column, gram: int = GRAM_WORDS, window: int = WINDOW_GRAMS) -> Column:
    """The winnowed hashes of ``text``, each with its position, as an array of numbers.

    Every ``gram`` consecutive words are hashed, and of every ``window`` consecutive hashes
    the least is chosen, the rightmost of equal ones. Any passage of ``gram + window - 1``
    words that two texts share therefore leaves a common hash in both fingerprints. A chosen
    number holds 31 bits of the hash above 32 bits that fall as the position rises, so the
    minimum settles ties by itself.

    Texts of fewer than ``gram`` words have one hash of all their words; null, empty and
    blank texts have an empty fingerprint. The work grows with the length of the text.
    """
    last = (1 << 32) - 1

    def number(value: Column, position: Column) -> Column:
        return F.shiftleft(value.bitwiseAND((1 << 31) - 1), 32).bitwiseOR(F.lit(last) - position.cast("bigint"))

    def grams(hashes: Column) -> Column:
        at = F.sequence(F.lit(0), F.greatest(F.size(hashes) - gram, F.lit(0)))
        full = F.transform(at, lambda i: number(F.xxhash64(*[hashes[i + k] for k in range(gram)]), i))
        return F.when(F.size(hashes) >= gram, full).when(
            F.size(hashes) > 0, F.array(number(F.xxhash64(hashes), F.lit(0)))).otherwise(F.array().cast("array<bigint>"))

    def least(numbers: Column) -> Column:
        at = F.sequence(F.lit(1), F.greatest(F.size(numbers) - window + 1, F.lit(1)))
        chosen = F.array_distinct(F.transform(at, lambda i: F.array_min(F.slice(numbers, i, window))))
        return F.when(F.size(numbers) > 0, chosen).otherwise(numbers)

    hashed = F.transform(words(text), lambda w: F.xxhash64(w))
    return let(hashed, lambda hashes: let(grams(hashes), least))


def as_text(chosen: Column) -> Column:
    """A fingerprint as ``hash@position`` in the text's order, separated by blanks."""
    return F.array_join(F.transform(chosen, lambda x: F.concat(
        F.lower(F.hex(F.shiftright(x, 32))), F.lit("@"),
        (F.lit((1 << 32) - 1) - x.bitwiseAND((1 << 32) - 1)).cast("string"))), " ")


def likeness(left: Column, right: Column) -> Column:
    """The share, 0 to 1, of two fingerprints' hashes that both have; 1 if both are empty."""
    hashes = lambda chosen: F.array_distinct(F.transform(chosen, lambda x: F.shiftright(x, 32)))
    pair = F.struct(hashes(left).alias("left"), hashes(right).alias("right"))

    def share(p: Column) -> Column:
        common = F.size(F.array_intersect(p["left"], p["right"]))
        every = F.size(p["left"]) + F.size(p["right"]) - common
        return F.when(every > 0, common / every).otherwise(1.0)

    return let(pair, share)

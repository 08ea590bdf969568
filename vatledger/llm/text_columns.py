"""Column expressions on texts that several corpus operators share."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from vatledger.llm.words import WHITESPACE_PATTERN


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column) -> Column:
    """The words of ``text``: its runs of characters that are not ASCII white space."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITESPACE_PATTERN + "+"), lambda w: w != "")


def n_words(text: Column) -> Column:
    """How many words ``text`` has; 0 for null."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, WHITESPACE_PATTERN + "+"))).otherwise(0).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]

"""Search for credentials in texts, single ones and those that are split into parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatledger.llm.text_columns import let
from vatledger.session import materialize

# Parts belong together if they start within so many characters of each other.
SCOPE = 300
PIECE = 128   # matches whose lengths are added up together

# Patterns that count wherever they stand, with the group whose length is tested and the
# least length.
STRONG = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
# Cheap tests that a text must pass to hold a match that is long enough.
_HINTS = {"assign": r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]", "access": "AKIA", "hex": "[0-9a-f]{24}"}

# Patterns that are common in harmless text and count only beside their complements.
WEAK = {
    "part_secret": r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{32,}={0,2}",
    "part_user": r"""(?i)\b(?:user(?:_?name)?|login|client_?id|account_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""",
    "part_endpoint": r"""\b[a-z][a-z0-9]{1,9}://[^\x00-\x20"'<>]+""",
}
_NUMBER = {kind: i for i, kind in enumerate([*STRONG, *WEAK])}
_SPAN = "struct<start:int,number:int,end:int,kind:string>"
# What each kind serves as in a set of parts, and what must be near a weak one.
_ROLE = {"assign": "secret", "hex": "secret", "part_secret": "secret", "access": "user", "part_user": "user", "part_endpoint": "endpoint"}
_NEEDS = {"part_secret": ["user"], "part_user": ["secret", "endpoint"], "part_endpoint": ["secret", "user"]}


def _spans(text: Column, kind: str, pattern: str, group: int = 0, least: int = 1, hint: str | None = None) -> Column:
    """The matches of ``pattern``, from left to right, of which ``group`` has ``least`` characters.

    Each match starts after the texts between the matches so far and these matches. These
    lengths are added up by pieces of the list of matches first, so that the work for a text
    full of matches doesn't grow with the square of their number.
    """
    regex = F.lit(pattern)
    found = F.arrays_zip(
        F.transform(F.split(text, pattern), lambda gap: F.length(gap)).alias("gap"),
        F.transform(F.regexp_extract_all(text, regex, F.lit(0)), lambda m: F.length(m)).alias("size"),
        F.transform(F.regexp_extract_all(text, regex, F.lit(group)), lambda m: F.length(m)).alias("tested"))

    def length(matches: Column) -> Column:
        return F.aggregate(matches, F.lit(0), lambda total, m: total + m["gap"] + F.coalesce(m["size"], F.lit(0)))

    def span(match: Column, before: Column) -> Column:
        start = before + match["gap"]
        return F.when(match["tested"] >= least, F.struct(
            start.alias("start"), F.lit(_NUMBER[kind]).alias("number"), (start + match["size"]).alias("end"), F.lit(kind).alias("kind")))

    def spans(pieces: Column, lengths: Column) -> Column:
        return F.flatten(F.transform(pieces, lambda piece, k: let(
            F.aggregate(F.slice(lengths, F.lit(1), k), F.lit(0), lambda a, b: a + b),
            lambda before: F.transform(piece, lambda m, i: span(m, before + length(F.slice(piece, F.lit(1), i)))))))

    pieces = let(found, lambda every: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(every) - 1) / PIECE).cast("int")), lambda k: F.slice(every, k * PIECE + 1, F.lit(PIECE))))
    placed = let(pieces, lambda p: let(F.transform(p, length), lambda lengths: F.array_compact(spans(p, lengths))))
    return F.when(text.rlike(hint or pattern), placed).otherwise(F.array()).cast(f"array<{_SPAN}>")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def linked_parts(found: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak parts of ``found(document, base, weak)`` that stand near all their complements.

    Parts are joined by document and interval: each document is divided into intervals as
    long as the scope, and of every interval only the first and last start of each role is
    kept. A weak part meets its own interval and both neighbours, at most three rows,
    however many parts a document has.
    """
    parts = found.where("size(weak) > 0").select("document", F.explode(F.concat("base", "weak")).alias("span")).distinct()
    roles = F.create_map(*[F.lit(x) for pair in _ROLE.items() for x in pair])
    parts = parts.select("document", "span", roles[F.col("span.kind")].alias("role"), F.col("span.start").alias("start"),
                         F.floor(F.col("span.start") / scope).alias("interval"))
    ends = [f(F.when(F.col("role") == role, F.col("start"))).alias(f"{name}_{role}")
            for role in ("secret", "user", "endpoint") for name, f in (("first", F.min), ("last", F.max))]
    intervals = parts.groupBy("document", "interval").agg(*ends)
    weak = parts.where(F.col("span.kind").isin(*WEAK)).withColumn(
        "interval", F.explode(F.array(F.col("interval") - 1, F.col("interval"), F.col("interval") + 1)))
    near = lambda role: F.max(F.coalesce(
        (F.abs(F.col(f"first_{role}") - F.col("start")) <= scope) | (F.abs(F.col(f"last_{role}") - F.col("start")) <= scope),
        F.lit(False))).alias(role)
    met = weak.join(intervals, ["document", "interval"]).groupBy("document", "span").agg(*map(near, ("secret", "user", "endpoint")))
    enough = F.lit(False)
    for kind, needs in _NEEDS.items():
        complete = F.col("span.kind") == kind
        for role in needs:
            complete = complete & F.col(role)
        enough = enough | complete
    return met.where(enough).groupBy("document").agg(F.collect_list("span").alias("linked"))


def find_credentials(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``doc_id, base, spans``, arrays of the credentials' spans.

    A span has ``start`` and ``end`` in characters, the end exclusive, and its ``kind``. ``base``
    lists assignments to names such as ``password``, access key identifiers and long hex
    numbers. ``spans`` adds the parts of split credentials: a random-looking string beside a
    user or an access key, or a user, a secret and an address near each other. Both are in
    order of start.

    Matches are found in one pass over the texts, and only spans are shuffled. Null, empty
    and clean texts have empty arrays; repeated rows get equal results.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    strong = F.concat(*[_spans(text, kind, *rule, _HINTS[kind]) for kind, rule in STRONG.items()])
    weak = F.concat(*[_spans(text, kind, pattern) for kind, pattern in WEAK.items()])
    found = materialize(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("document"),
                                    F.array_sort(strong).alias("base"), weak.alias("weak")))
    return found.join(linked_parts(found, scope), "document", "left").select(
        "doc_id", "base", F.array_sort(F.concat("base", F.coalesce("linked", F.array().cast(f"array<{_SPAN}>")))).alias("spans"))


def credential_report(docs: DataFrame) -> DataFrame:
    """Counts, digest and list of the credentials of every row of ``docs(doc_id, text)``."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return find_credentials(docs).select(
        "doc_id", *map(count, STRONG), F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))

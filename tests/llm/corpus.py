"""Small corpora for the tests. All texts are made up for them."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
NOTICE = "This page uses cookies to work."


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "of", "and", "a", "in"]) if rng.random() < 0.4
                    else "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(n))


def rows() -> list[tuple]:
    """Ordinary documents beside null, empty, blank, very long, repeated and nearly equal ones."""
    base = prose(1, 80)
    near = base.split(" ")
    near[40] = "changed"
    texts = [
        prose(2, 60) + "\n" + NOTICE, None, "", "  \n\t ", "one", "One", "four words\x0bin one", base, base.upper(),
        " ".join(near), base, NOTICE + "\r\n" + prose(3, 70), prose(4, 30_000), "é ü \U0001F600 ß\nÉ Ü \U0001F600 ß",
        "\n\n", "a a a a a a a a a a a a a a a a a a a a a a a a a a a", prose(5, 10) + " " + base,
    ] + [f"{prose(100 + i, 40)}\n  {NOTICE.swapcase() if i % 2 else NOTICE}\t\n{prose(200 + i, 20)}" for i in range(12)]
    out = [(i * 3, t, "en", f"s{i % 4}" if i % 7 else None, None if t is None else len(t)) for i, t in enumerate(texts)]
    return out


def documents(spark, extra_rows: list[tuple] = ()):
    return spark.createDataFrame(rows() + list(extra_rows), SCHEMA)


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)

"""Small documents made up for the tests: odd white space, letters of several scripts, repeats, long and empty texts."""

from __future__ import annotations

import random

WORDS = ["the", "The", "of", "and", "Éclair", "éclair", "straße", "#tag", "a|b", "naïve", "x", "日本", "end.", "ROW", "row"]
GAPS = [" ", " ", " ", " ", "  ", "\n", "\n", "\t", "\r\n", "\x0b", "\u00a0", " \n ", "\n\n"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def texts(count: int, seed: int = 1, longest: int = 120) -> list[str | None]:
    draw = random.Random(seed)
    made: list[str | None] = [None, "", " ", "\n", "\n\n \n", "word", " word ", "the of and " * 400]
    while len(made) < count:
        made.append("".join(draw.choice(WORDS) + draw.choice(GAPS) for _ in range(draw.randint(0, longest))))
    return made


def documents(spark, rows: list[str | None], first_id: int = 0):
    return spark.createDataFrame([(first_id + i, t, [None, "en", "fr"][i % 3], "s", None) for i, t in enumerate(rows)],
                                 SCHEMA)


def twins(length: int = 1024) -> tuple[str, str]:
    """The Thue-Morse text over a and b, and its complement: sums over powers of one base can't tell them apart."""
    bits = [bin(i).count("1") % 2 for i in range(length)]
    return "".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)

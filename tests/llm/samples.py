"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

SYLLABLES = "ka lo mi ra te su no vi pe da".split()


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


def odd_texts() -> list[str | None]:
    """Nulls, blanks, short and long texts, copies, near copies and unusual characters."""
    rng = random.Random(7)
    base = sentence(rng, 120)
    near = base.split()
    near[60] = "Changed"
    return [
        None, "", "   \n\t ", "one", "one two three four", "One TWO three four", base, base, " ".join(near), base.upper(),
        sentence(rng, 6000), "É é É é  x  y\r\nz 🙂 <|endoftext|> it's", "x " * 300, "line one here\nline one here\n\nother",
        *[sentence(rng, rng.randint(3, 200)) for _ in range(30)],
    ]


def documents(spark, texts=None):
    rows = list(enumerate(odd_texts() if texts is None else texts))
    return spark.createDataFrame(rows, "doc_id long, text string")

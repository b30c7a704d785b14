"""Small document tables made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, label string, score string, copy int"


def sentence(rng: random.Random, n: int, words: str = "w") -> str:
    return " ".join(f"{words}{rng.randrange(5000)}" for _ in range(n))


def documents(spark, texts, sources=("a", "b", None)):
    """One row per text; the last columns clash with names that operators use."""
    rows = [(i, t, "en", sources[i % len(sources)], len(t or ""), "x", "x", "x", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """Null and empty texts, a null id, a repeated row, equal ids with other texts, and a very long text."""
    rng = random.Random(3)
    long_text = sentence(rng, 60_000)
    rows = [(1, None), (2, ""), (3, " \n\t "), (None, "one two three"), (4, "x"), (4, "x"), (5, "first text"), (5, "other text"), (6, long_text), (7, long_text), (8, "ÄÖ ß 漢字 \x00 🙂")]
    return spark.createDataFrame([(i, t, None, None, None, "x", "x", "x", 7) for i, t in rows], SCHEMA)

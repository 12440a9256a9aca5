"""Small document tables for the tests of the text operators."""

import random

DOCS = "doc_id long, text string, source string, keep_id long, digest string"


def words(seed, n, vocabulary=400):
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(n)]


def table(spark, texts, start=0):
    """Documents with the given texts and two columns whose names operators use themselves."""
    rows = [(start + i, text, f"s{i % 3}" if i % 7 else None, -1, "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)

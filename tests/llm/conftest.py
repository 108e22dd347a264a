import random

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_documents(spark):
    """Documents from texts; ids count from 1, sources alternate and end with null."""

    def make(texts, sources=("a", "b", None)):
        rows = [(k, text, "en", sources[k % len(sources)], len(text or "")) for k, text in enumerate(texts, 1)]
        return spark.createDataFrame(rows, DOCUMENT)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Invented texts: null, empty, blank, repeated, very long, and random pieces that touch each other."""
    draw = random.Random(7)
    pieces = ["a", "B", "é", "😀", "12", ".", "-", " ", "  ", "\n", "\t", "@", "+1 ", "b.co", "4539578763621486", "(", ")", "\x1c"]
    return [None, "", " \n ", "one two three", "one two three", "x" * 200_000, "word " * 30_000,
            *("".join(draw.choices(pieces, k=50)) for _ in range(300))]

"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from keyflow.llm import spelling

LETTERS = "abcdefghijklmnopqrstuvwxyzéÉßÿ"


def edits(word):
    """Every string one letter away from ``word``."""
    cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + x + b for a, b in cuts for x in LETTERS}
            | {a + x + b[1:] for a, b in cuts if b for x in LETTERS}) - {word}


def one_apart(a, b):
    """Whether what is left between the common start and the common end is one edit."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    short = min(len(a), len(b))
    head = next((k for k in range(short) if a[k] != b[k]), short)
    tail = next((k for k in range(short - head) if a[-1 - k] != b[-1 - k]), short - head)
    return max(len(a), len(b)) - head - tail == 1


def expected(texts):
    runs = [re.sub("[A-Z]", lambda m: m[0].lower(), run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")]
    counts = {word: n for word, n in Counter(runs).items() if len(word) >= 6 and n >= 5}
    near = {word: [x for x in counts if one_apart(word, x)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return rows


def invented_texts(seed):
    """Made-up words of two very alike letters and misspellings of them, some very frequent."""
    draw, words = random.Random(seed), []
    for _ in range(150):
        word = "".join(draw.choices("ab", k=draw.randint(6, 9)))
        words += [word] * draw.choice([1, 5, 6, 30, 160])
        words += [draw.choice(sorted(edits(word)))] * draw.choice([0, 5, 40])
    draw.shuffle(words)
    words = [w.upper() if w.isascii() and draw.random() < 0.1 else w for w in words]
    return [None, "", "42 -- 7", "q" * 5000 + " ", *["x" * 70_000] * 5,
            *(draw.choice([" ", "-", "1", "\n"]).join(words[k:k + 40]) for k in range(0, len(words), 40))]


@pytest.mark.parametrize("leaf_words", [8, 4096])
def test_variants_equal_all_pairs(spark, make_documents, leaf_words):
    texts = invented_texts(leaf_words)
    found = spelling.spelling_variants(make_documents(texts), leaf_words=leaf_words).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == expected(texts)


def test_no_words(spark, make_documents):
    assert spelling.spelling_variants(make_documents([None, "a b"])).count() == 0

"""The back-off model against a plain version that holds everything in dictionaries."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from keyflow.llm import katz

END = "\n"


def slow_scores(texts, held_out):
    """``(tokens, known, base score, score)`` of each text; checks that probabilities sum to one."""
    lower = lambda x: re.sub("[A-Z]", lambda m: m[0].lower(), x or "")
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", lower(x)), END] for x in texts]
    training = [x for x, out in zip(tokens, held_out, strict=True) if not out]
    words = Counter(w for x in training for w in x)
    pairs = Counter(p for x in training for p in zip([END, *x], x, strict=False))
    total = sum(words.values())

    def reduced(counts):
        times = np.array([sum(n == r for n in counts.values()) for r in range(1, katz.RELIABLE + 2)], float)
        factors = katz.Counts(0, 0, times).discounts()
        return {k: n * (factors[n] if n <= katz.RELIABLE else 1) for k, n in counts.items()}

    single = {w: n / (total + katz.RESERVE) for w, n in reduced(words).items()}
    unknown = 1 - sum(single.values())
    after = defaultdict(dict)
    for (first, second), n in reduced(pairs).items():
        after[first][second] = n / (words[first] + katz.RESERVE)
    weight = {h: (1 - sum(x.values())) / (1 - sum(single[w] for w in x)) for h, x in after.items()}
    for h, x in after.items():
        assert sum(x.get(w, weight[h] * single[w]) for w in words) + weight[h] * unknown == pytest.approx(1)

    def chance(h, w):
        return after[h][w] if w in after.get(h, ()) else weight.get(h, 1) * single.get(w, unknown)

    base = lambda w: math.log10((words[w] + 0.5) / (total + 0.5 * (len(words) + 1)))
    return [(len(x), sum(w in words for w in x), sum(map(base, x)),
             sum(math.log10(chance(h, w)) for h, w in zip([END, *x], x, strict=False))) for x in tokens]


def test_scores_match_the_plain_model(spark, monkeypatch):
    monkeypatch.setattr(katz, "SLICE_BYTES", 2000)
    draw = random.Random(5)
    # Phrases, so that a word tells something about the next one.
    phrases = ["The river runs", "a é town", "old town of", "x1 runs to the river", *(f"rare{k}" for k in range(300))]
    weights = [300, 200, 90, 50, *([1] * 300)]
    texts = [None, "", *(" ".join(draw.choices(phrases, weights, k=draw.randrange(1, 30))) for _ in range(200))]
    held_out = [k % 5 == 1 for k in range(len(texts))]
    rows = spark.createDataFrame(list(zip(range(len(texts)), texts, held_out, strict=True)), "doc_id long, text string, held_out boolean")
    found = sorted(katz.text_scores(rows).collect())
    for r, expected in zip(found, slow_scores(texts, held_out), strict=True):
        assert (r.n_tokens, r.n_known) == expected[:2]
        assert (r.base_score, r.score) == pytest.approx(expected[2:])
    own = [r for r in found if r.held_out]
    assert sum(r.score for r in own) > sum(r.base_score for r in own)


def test_without_texts_or_training(spark):
    schema = "doc_id long, text string, held_out boolean"
    assert katz.text_scores(spark.createDataFrame([], schema)).collect() == []
    row = katz.text_scores(spark.createDataFrame([(1, "a b", True)], schema)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.score) == (3, 0, 0, 0)

"""Near duplicates of texts and vectors against brute force over all pairs."""

import re

import numpy as np
import pytest
import xxhash

from keyflow.llm import simhash, vector_dedup
from keyflow.llm.components import local_roots
from keyflow.operators.components import components


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(names, linked):
    roots = dict(zip(names, names, strict=True))
    for _ in names:
        for a in names:
            for b in names:
                if linked(a, b):
                    roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def test_documents_match_brute_force(make_documents):
    base = " ".join(f"word{k}" for k in range(60))
    texts = [base, base.upper(), base + " end", base.replace("word7 ", ""), "other " * 9, None, "", "two words", "Two Words",
             " ".join(f"term{k}" for k in range(40))]
    prints = {k: slow_fingerprint(x) for k, x in enumerate(texts, 1)}
    expected = smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    rows = simhash.near_duplicates(make_documents(texts)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        k: (f"{prints[k]:016x}", expected[k]) for k in prints}
    kept = simhash.distinct_documents(make_documents(texts))
    assert kept.columns == make_documents(texts).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_no_documents(make_documents):
    assert simhash.near_duplicates(make_documents([]).where("false")).collect() == []


def test_repeated_rows_count_as_one_document(make_documents):
    documents = make_documents(["a b c d", "e f g h"])
    assert sorted(r.doc_id for r in simhash.distinct_documents(documents.unionAll(documents)).collect()) == [1, 2]


def test_different_texts_without_an_id_or_with_the_same_one_all_stay(spark):
    rows = [(None, "a b c d"), (None, "e f g h"), (None, "e f g h"), (3, "i j k l"), (3, "m n o p"), (4, "a b c d"), (5, "q r s t"), (3, "q r s t")]
    kept = simhash.distinct_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(4, "a b c d"), *rows[2:5], rows[7]], key=str)


@pytest.mark.parametrize("leaf_size", [1, 20, 5000])
def test_trie_finds_the_same_groups_however_it_is_cut(spark, leaf_size):
    random = np.random.default_rng(3)
    centres = random.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.uint64(1) << random.integers(0, 64, (40, 8), dtype=np.uint64)
    values = np.unique(np.concatenate([centres, (centres[:, None] ^ flips).ravel(), np.array([0, 2**64 - 1], np.uint64)]))
    near = np.argwhere(np.bitwise_count(values[:, None] ^ values) <= 2)
    expected = local_roots(len(values), near[:, 0], near[:, 1])
    rows = spark.createDataFrame([(int(x),) for x in values.view(np.int64)], "print long")
    place = {int(x): k for k, x in enumerate(values.view(np.int64))}
    links = np.array([(place[r.a], place[r.b]) for r in simhash.near_links(rows, 2, leaf_size).collect()])
    assert np.array_equal(local_roots(len(values), links[:, 0], links[:, 1]), expected)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    star = [(5, k) for k in range(200, 260)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (None, 3), (101, 100)], "x long, y long")
    found = {r.node: r.root for r in components(links).collect()}
    assert found == {k: 100 for k in range(101, 161)} | {k: 5 for k in range(200, 260)}


def test_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "PART", 16)
    random = np.random.default_rng(1)
    centres = random.standard_normal((6, 32))
    near = np.repeat(centres, 20, axis=0) + 0.1 * random.standard_normal((120, 32))
    vectors = [*near.astype(np.float32).tolist(), *[near[0].astype(np.float32).tolist()] * 5]
    rows = [(k, x, k % 2) for k, x in enumerate(vectors)]
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None, *[1.0] * 31], [float("inf"), *[1.0] * 31], []]
    rows += [(1000 + k, x, 0) for k, x in enumerate(odd)] + [(2000, vectors[0], None), (2001, vectors[0], None)]
    found = {r.vec_id: r for r in vector_dedup.linked_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert len(found) == len(rows)
    whole = np.array(vectors)
    whole /= np.linalg.norm(whole, axis=1, keepdims=True)
    label = np.arange(len(vectors)) % 2
    linked = (whole @ whole.T >= 0.98) & (label[:, None] == label) & ~np.eye(len(vectors), dtype=bool)
    roots = local_roots(len(vectors), *np.nonzero(linked))
    assert linked.sum() > 200
    assert [found[k].n_links for k in range(len(vectors))] == linked.sum(axis=1).tolist()
    assert [found[k].component_id for k in range(len(vectors))] == roots.tolist()
    assert all(found[k].n_links == 0 and found[k].kept for k in found if k >= 1000)


def test_no_vectors(spark):
    assert vector_dedup.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []

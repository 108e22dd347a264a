"""The manifest against a plain computation of the same trees."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from keyflow.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, row string, tree int, hash string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*["-" if x is None else f"{len(str(x).encode())}:{x}" for x in row])


def climb(level):
    """The root over ``level`` and each leaf's ``(before, after)`` steps."""
    paths, groups = [[] for _ in level], [[k] for k in range(len(level))]
    while len(level) > 1:
        above, joined = [], []
        for at in range(0, len(level), 2):
            pair = level[at:at + 2]
            for side, members in enumerate(groups[at:at + 2]):
                for k in members:
                    paths[k].append(("".join(pair[:side]), "".join(pair[side + 1:])))
            above.append(sha(*pair))
            joined.append(sum(groups[at:at + 2], []))
        level, groups = above, joined
    return level[0], paths


def expected(rows):
    by_lang = {}
    for row in rows:
        by_lang.setdefault(row[2], []).append(row)
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: climb([leaf(r) for r in sorted(by_lang[x], key=lambda r: r[0])]) for x in langs}
    root, upper = climb([trees[x][0] for x in langs])
    found = {}
    for lang, above in zip(langs, upper, strict=True):
        for row, path in zip(sorted(by_lang[lang], key=lambda r: r[0]), trees[lang][1], strict=True):
            node = leaf((*row[:3], row[3] + 1, row[4])) if row[3] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0 else leaf(row)
            for before, after in path + above:
                node = sha(before, node, after)
            found[row[0]] = (leaf(row), trees[lang][0], root, sha(*[a + b for a, b in path + above]), node, node == root)
    return found


def documents(seed, count):
    """Invented rows with nulls, several languages of very different size, and texts of many scripts."""
    draw = random.Random(seed)
    return [(k * 3 - 20, draw.choice(["a", None, "ü"]), draw.choices([None, "en", "de", "é", "zz"], [1, 40, 5, 3, 0.1])[0],
             draw.choice([None, 5, 0]), draw.choice([None, "", "x", "日本 text", "a:b" * 50])) for k in range(count)]


@pytest.mark.parametrize(("seed", "count"), [(1, 1), (4, 300)])
def test_manifest_equals_plain_trees(spark, seed, count):
    rows = documents(seed, count)
    table = spark.createDataFrame([(*r, "clash", 1, "clash") for r in rows], SCHEMA)
    counted = F.expr("n_chars + if(crc32(cast(cast(doc_id AS string) AS binary)) % 7 = 0, 1, 0)")
    found = {r[0]: tuple(r[1:]) for r in merkle.verified_manifest(table, {"n_chars": counted}).collect()}
    assert found == expected(rows)


def test_small_blocks_give_the_same_proofs(spark):
    rows = spark.range(77).selectExpr("id % 2 AS tree", "sha2(string(id), 256) AS hash", "struct(id) AS row", "id AS place")
    results = [sorted((r.row.id, r.subroot, r.root, tuple(r.path)) for r in merkle.proofs(rows, ["place"], digits).collect())
               for digits in (2, 5)]
    assert len(results[0]) == 77 and results[0] == results[1]


def test_repeated_rows_missing_ids_and_no_rows(spark):
    rows = [(None, "s", "en", 1, "t")] * 3 + [(5, "s", "en", 1, "t")] * 2
    documents = spark.createDataFrame([(*r, None, None, None) for r in rows], SCHEMA)
    found = merkle.manifest(documents).collect()
    assert len(found) == 5 and len({r.root for r in found}) == 1
    assert merkle.manifest(documents.where("false")).count() == 0

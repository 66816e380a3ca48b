"""Spelling variants and manifests against brute force, on made-up rows."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from larder.llm import manifest, variants


def near(a, b):
    """One inserted, deleted or replaced letter apart."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


@pytest.mark.parametrize("filter_bytes", [variants.FILTER_BYTES, 1024])
def test_variants_equal_all_pairs(spark, filter_bytes):
    rng = random.Random(1)
    words = {"".join(rng.choices("abü😀", k=rng.randint(1, 7))): rng.choice([1, 2, 3, 20, 45, 500]) for _ in range(400)}
    words["long" * 1500] = 90
    words["long" * 1500 + "e"] = 1
    rows = [*words.items(), (None, 5), ("", 7)]
    got = {r.word: r for r in variants.variant_groups(spark.createDataFrame(rows, "word string, n int").repartition(3), filter_bytes=filter_bytes).collect()}
    form, beside = {}, {}
    for a, n in words.items():
        beside[a] = [b for b in words if near(a, b)]
        best = min(beside[a], key=lambda b: (-words[b], b), default=None)
        form[a] = best if best and words[best] >= 10 * n else None
    assert got.keys() == words.keys()
    for a, n in words.items():
        root = a
        while form[root]:
            root = form[root]
        assert tuple(got[a]) == (a, form[a], root, n, len(beside[a]), form[a] and words[form[a]])


def test_variants_of_nothing_and_word_runs(spark):
    assert variants.variant_groups(spark.createDataFrame([], "word string, n long")).count() == 0
    texts = spark.createDataFrame([("The É×Test, o'clock_x 12",), (None,), ("",)], "text string")
    assert [r[0] for r in texts.select(variants.word_runs(F.col("text"), 2)).collect()] == [["the", "É×test", "clock"], [], []]


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves, arity):
    """Root and, for every leaf, the siblings left and right of it on each level."""
    proofs, level, above = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(level) > 1:
        for k, at in enumerate(above):
            first = at - at % arity
            proofs[k].append(("".join(level[first:at]), "".join(level[at + 1 : first + arity])))
        level = [H(*level[k : k + arity]) for k in range(0, len(level), arity)]
        above = [at // arity for at in above]
    return level[0], proofs


@pytest.mark.parametrize("arity", [2, 3])
def test_manifest_equals_a_tree_built_row_by_row(spark, arity):
    rng = random.Random(2)
    rows = [(n, rng.choice(["é", "b", "b", "b", "b", "", None]), rng.choice(["x\ny", "", None, "ü"]), 1) for n in rng.sample(range(1000), 90)]
    rows += [(1001, "alone", "x", 1), (1002, "b", "same", 2), (1002, "b", "same", 2), (None, "b", "x", 3)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string, part int").repartition(5)
    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    parts = {}
    for row in rows:
        parts.setdefault(row[1], []).append(row)
    names = sorted(parts, key=lambda name: (name is not None, (name or "").encode()))
    expected, trees = Counter(), {}
    for name in names:
        ordered = sorted(parts[name], key=lambda r: (r[0] is not None, r[0] or 0))
        leaves = [H(*map(written, (r[0], r[1], r[2]))) for r in ordered]
        trees[name] = ([r[0] for r in ordered], leaves, *tree(leaves, arity))
    root, upper = tree([trees[name][2] for name in names], arity)
    for name, above in zip(names, upper):
        for doc_id, leaf, proof in zip(trees[name][0], trees[name][1], trees[name][3]):
            expected[doc_id, leaf, trees[name][2], root, tuple(proof + above)] += 1
    found = manifest.manifest(documents, "source", "doc_id", ["doc_id", "source", "text"], arity, damaged=manifest.digest(F.col("doc_id"), F.col("source"), F.lit("y")))
    got = found.withColumn("again", manifest.fold(F.col("leaf"), F.col("proof"))).withColumn("other", manifest.fold(F.col("damaged"), F.col("proof"))).collect()
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in got) == expected
    assert all(r.again == root != r.other for r in got)


def test_manifest_of_nothing_and_of_one_row(spark):
    one = spark.createDataFrame([(5, None)], "doc_id long, source string")
    assert manifest.manifest(one.limit(0), "source", "doc_id", ["doc_id"]).count() == 0
    (row,) = manifest.manifest(one, "source", "doc_id", ["doc_id"]).collect()
    assert row.leaf == row.subroot == row.root == H("1:5") and row.proof == []

"""Similar documents against a comparison of all pairs, on texts made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from forumlens.llm import similar
from forumlens.llm.spots import spots


def components(sets, least):
    """The smallest id reachable from every id, by comparing every two sets."""
    root = {i: i for i in sets}
    changed = True
    linked = [(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def made_up_texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]

    def text(n):
        return [w for _ in range(n) for w in ("the", rng.choice(words), rng.choice(words))]

    def changed(base, share):
        return [rng.choice(words) if w != "the" and rng.random() < share else w for w in base]

    family, passage = text(40), text(12)
    texts = [changed(family, rng.choice((0.02, 0.05, 0.08))) for _ in range(150)]
    texts += [text(rng.randint(1, 60)) + passage for _ in range(60)]
    texts += [t[: -3 * rng.randint(1, 12)] for t in texts[:40]]
    texts += texts[:10] + [[], [], ["one"], ["one"], text(4000)]
    rng.shuffle(texts)
    return [" ".join(t) for t in texts]


@pytest.mark.parametrize("block", [8, 64])
def test_same_groups_as_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(similar, "BLOCK_MEMBERS", block)
    rows = [(i, t, i) for i, t in enumerate(made_up_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, root long")
    sets = {r["doc_id"]: set(r["s"]) for r in docs.select("doc_id", spots(F.col("text")).alias("s")).collect()}
    got = {r["doc_id"]: r["component_id"] for r in similar.similar_documents(docs).collect()}
    want = components(sets, similar.LEAST)
    assert got == want
    assert 20 < len(set(want.values())) < len(want) - 40


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert similar.similar_documents(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, None), (2, ""), (3, "the end of it"), (3, "the end of it"), (None, "the end of it"), (None, "alone here")]
    got = similar.similar_documents(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, 1), (2, 1), (3, 3), (3, 3), (None, 3), (None, None)], key=str)


def test_parity_never_overstates_the_difference(spark):
    rng = random.Random(2)
    pairs = [([rng.randint(-(2**31), 2**31 - 1) for _ in range(n)], n) for n in (1, 20, 90)]
    rows = [(sorted(set(a)), sorted(set(a[k:]))) for a, n in pairs for k in (0, n // 2, n - 1)]
    df = spark.createDataFrame(rows, "a array<int>, b array<int>").withColumns({"x": similar.parity(F.col("a")), "y": similar.parity(F.col("b"))})
    for row in df.collect():
        bits = sum(bin((p ^ q) & (2**64 - 1)).count("1") for p, q in zip(row["x"], row["y"]))
        assert bits <= len(set(row["a"]) ^ set(row["b"])) and (bits > 0) == (row["a"] != row["b"])

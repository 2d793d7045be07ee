"""Merkle proofs against a plain recursive tree, and changes that must be noticed."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from forumlens.llm import manifest


def joined(*digests):
    return sha256("".join(digests).encode()).hexdigest()


def tree(nodes):
    """Root and, per leaf, the digests beside its way up."""
    beside, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    beside[leaf] += [nodes[j] for j in run if j != i]
        under = [[leaf for i in run for leaf in under[i]] for run in runs]
        nodes = [joined(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], ["".join(b) for b in beside]


def leaves_of(spark, sizes):
    rows = [(i, lang, joined(str(i), str(lang))) for lang, n in sizes.items() for i in range(n)]
    return rows, spark.createDataFrame(rows, "doc_id long, lang string, leaf string")


@pytest.mark.parametrize("block_levels", [1, 4])
def test_proofs_match_a_plain_tree(spark, monkeypatch, block_levels):
    # Small blocks bring several rounds between blocks, with short last groups.
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", block_levels)
    monkeypatch.setattr(manifest, "BLOCK", 8**block_levels)
    sizes = {None: 1, "de": 8, "en": 777, "es": 9, "fr": 64, "it": 65, "nl": 513, "pl": 2, "sv": 1, "tr": 3}
    rows, leaves = leaves_of(spark, sizes)
    found = {(r["lang"], r["doc_id"]): r for r in manifest.merkle_proofs(leaves).withColumn("folded", manifest.folded_root(F.col("leaf"))).collect()}
    trees = {lang: tree([leaf for _, of, leaf in rows if of == lang]) for lang in sizes}
    root, above = tree([subroot for subroot, _ in trees.values()])
    assert len(found) == len(rows)
    for lang, top in zip(sizes, above):
        for i, beside in enumerate(trees[lang][1]):
            row = found[lang, i]
            assert (row["subroot"], row["root"], row["proof"], row["folded"]) == (trees[lang][0], root, beside + top, root)


def test_changed_rows_do_not_lead_to_the_root(spark):
    _, leaves = leaves_of(spark, {"en": 20, "fr": 3})
    leaves = leaves.withColumn("seen", F.when(F.col("doc_id") == 2, F.sha2(F.lit("changed"), 256)).otherwise(F.col("leaf")))
    checked = manifest.merkle_proofs(leaves).select("doc_id", (manifest.folded_root(F.col("seen")) == F.col("root")).alias("same"))
    assert {r["doc_id"] for r in checked.where("not same").collect()} == {2}


def test_odd_rows(spark):
    # Null ids, repeated rows and a further column whose name the operator also uses.
    rows = [(None, "en", "a", "x"), (None, "en", "a", "x"), (1, None, "b", "y"), (1, None, None, "y")]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string, n string")
    proofs = manifest.merkle_proofs(table.withColumn("leaf", manifest.row_digest([F.col("doc_id"), F.col("text")])))
    assert proofs.where(manifest.folded_root(F.col("leaf")) == F.col("root")).count() == 4
    assert manifest.merkle_proofs(leaves_of(spark, {"en": 1})[1].limit(0)).count() == 0


def test_row_digest_tells_null_from_empty(spark):
    row = spark.range(1).select(
        manifest.row_digest([F.lit(None), F.lit("é")]).alias("null"), manifest.row_digest([F.lit(""), F.lit("é")]).alias("empty")
    ).first()
    assert row["null"] == joined("-", "2:é")
    assert row["empty"] == joined("0:", "2:é")

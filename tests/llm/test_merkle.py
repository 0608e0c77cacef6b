"""Roots, proofs and tampering against a tree that is built plainly."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from dbvitals.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(nodes):
    """The root, and for each node its siblings from the bottom up."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            siblings[i] += nodes[place ^ 1:(place ^ 1) + 1]
            at[i] = place // 2
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], siblings


def expected(rows):
    """(id, leaf, subroot, root, digest of the proof) of every row, sorted."""
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = []
    for lang in langs:
        leaves = sorted((r[0] is not None, r[0] or 0, plain_leaf(r)) for r in rows if r[2] == lang)
        trees.append(([i if known else None for known, i, _ in leaves], [x[2] for x in leaves]))
    tops = [plain_tree(leaves) for _, leaves in trees]
    root, upper = plain_tree([t[0] for t in tops])
    return sorted((str(i), leaf, subroot, root, digest(*below, *over))
                  for (ids, leaves), (subroot, siblings), over in zip(trees, tops, upper)
                  for i, leaf, below in zip(ids, leaves, siblings))


ROWS = [(i, f"s{i % 3}", ["en", "é", None, "z", ""][min(i % 7, 4)], None if i % 11 == 0 else i, "tëxt " * (i % 5))
        for i in [*range(1, 60), 4095, 4096, 4097, 10**12, 2**62, -1, -5000]]
REPEATED = [ROWS[0], ROWS[0], (1, None, "en", 5, None), (None, None, "é", None, None), (None, "a", "é", 1, "x"), (None, "a", "only", 1, "x")]
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.mark.parametrize("levels", [12, 2])
@pytest.mark.parametrize("rows", [ROWS, ROWS + REPEATED, ROWS[:1], [(None,) * 5], []])
def test_same_as_a_plain_tree(spark, monkeypatch, rows, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("node", F.lit("clash")).withColumn("tree", F.lit(1)).repartition(3)
    got = merkle.manifest(docs, keep=["node", "tree"]).select(
        "*", merkle.proof_digest(F.col("path")).alias("proof"), merkle.folded(F.col("leaf"), F.col("path")).alias("folded")).collect()
    assert sorted((str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], r["proof"]) for r in got) == (expected(rows) if rows else [])
    assert all(r["folded"] == r["root"] and r["node"] == "clash" and r["tree"] == 1 for r in got)


def test_a_changed_value_leads_to_another_root(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA).withColumn("now", F.when(F.col("doc_id") == 7, -1).otherwise(F.col("n_chars")))
    got = merkle.audited(docs, {"n_chars": "now"}).collect()
    assert [r["doc_id"] for r in got if not r["verified"]] == [7]
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in got)
    assert sorted((str(r["doc_id"]), *r[1:5]) for r in got) == expected(ROWS)

"""The dataset manifest against a plain tree over small made-up rows."""

import hashlib
import random

from pyspark.sql import functions as F

from shelfwise.llm import merkle


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _tree(nodes):
    """The root of some digests, and for each the digests beside it on its way up."""
    paths, above = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(above):
            run = at - at % 3
            paths[i] += [nodes[j] for j in range(run, min(run + 3, len(nodes))) if j != at]
            above[i] = at // 3
        nodes = [_hash(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def _expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, _hash(*map(_field, row)), row))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: _tree([g[2] for g in sorted(groups[name], key=lambda g: g[:3])]) for name in names}
    root, upper = _tree([trees[name][0] for name in names])
    out = []
    for name, beside in zip(names, upper, strict=True):
        for (_, _, leaf, row), path in zip(sorted(groups[name], key=lambda g: g[:3]), trees[name][1], strict=True):
            out.append((row[0], leaf, trees[name][0], root, _hash(*path, *beside)))
    return sorted(out, key=str)


def _found(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("root", F.lit("old"))
    leaves = table.withColumn("leaf", merkle.leaf_digest("doc_id", "source", "text"))
    got = merkle.build_manifest(leaves)
    assert sorted(got.columns) == sorted(["doc_id", "source", "text", "leaf", "proof", "subroot", "root"])
    return got.withColumn("digest", merkle.proof_digest()).withColumn("folded", merkle.fold("leaf")).collect()


def test_manifest_equals_a_plain_tree(spark, monkeypatch):
    # Blocks of nine nodes, so that the larger groups take several tiers.
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", 2)
    monkeypatch.setattr(merkle, "BLOCK_NODES", 9)
    rng = random.Random(1)
    rows = []
    for name, size in (("hot", 200), (None, 28), ("", 1), ("é", 9), ("z", 10), ("Z", 4), ("a", 81)):
        rows += [(rng.randrange(10**6), name, rng.choice([None, "", "text\n" * rng.randrange(5), "ü"])) for _ in range(size)]
    rows += [(None, "a", None), (7, "z", "same"), (7, "z", "same"), (7, "z", "other")]
    rng.shuffle(rows)
    got = _found(spark, rows)
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.digest) for r in got), key=str) == _expected(rows)
    assert all(r.folded == r.root for r in got)


def test_a_single_row_is_its_own_root_and_none_has_no_manifest(spark):
    (only,) = _found(spark, [(1, None, "x")])
    assert only.leaf == only.subroot == only.root == only.folded and only.proof == [] and only.digest == _hash()
    assert _found(spark, []) == []


def test_a_changed_row_leads_elsewhere(spark):
    rows = spark.createDataFrame([(i, "s", f"a\n{i}") for i in range(20)], "doc_id long, source string, text string")
    leaves = rows.select("*", merkle.leaf_digest("text").alias("leaf"), merkle.leaf_digest(F.translate("text", "\n", "")).alias("other"))
    assert merkle.build_manifest(leaves).where(merkle.fold("other") == F.col("root")).isEmpty()

"""The Merkle manifest against a plain statement of its rule."""

from __future__ import annotations

from hashlib import sha256

import pytest
from odd_rows import empty_documents, odd_documents
from pyspark.sql import functions as F

from keyfold.llm import merkle


def joined_hash(parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root of ``nodes`` and each node's siblings on the way up."""
    proofs, rows, members = [[] for _ in nodes], list(nodes), [[k] for k in range(len(nodes))]
    while len(rows) > 1:
        runs = [range(at, min(at + 8, len(rows))) for at in range(0, len(rows), 8)]
        for run in runs:
            for own in run:
                for leaf in members[own]:
                    proofs[leaf] += [rows[k] for k in run if k != own]
        members = [[leaf for k in run for leaf in members[k]] for run in runs]
        rows = [joined_hash(rows[k] for k in run) for run in runs]
    return rows[0], proofs


def expected(rows):
    """By hash of the leaf: subroot, root and digest of the proof."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r.lang is not None, (r.lang or "").encode(), r.doc_id)):
        values = [None if v is None else str(v) for v in (row.doc_id, row.source, row.lang, row.n_chars, row.text)]
        groups.setdefault(row.lang, []).append(
            joined_hash("-" if v is None else f"{len(v.encode())}:{v}" for v in values))
    trees = {lang: tree(leaves) for lang, leaves in groups.items()}
    root, trunk = tree([subroot for subroot, _ in trees.values()])
    return {leaf: (trees[lang][0], root, joined_hash(proof + above))
            for (lang, leaves), above in zip(groups.items(), trunk, strict=True)
            for leaf, proof in zip(leaves, trees[lang][1], strict=True)}


@pytest.mark.parametrize("levels", [1, 4])
def test_manifest_follows_its_rule(spark, levels):
    # With one level to a superblock, 600 rows need several rounds of superblocks.
    langs = [None, "", "a", "b", "é", "zz", "c", "d", "e", "f"]
    rows = [(k * 7 % 601, None if k % 11 == 0 else f"s{k % 3}", langs[k % 10 if k < 60 else 2], k, f"Text {k} é" * (k % 4))
            for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, n_chars int, text string")
    changed = F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))
    got = merkle.verified_manifest(docs, {"text": changed}, levels=levels).collect()
    want = expected(docs.collect())
    assert {r.leaf: (r.subroot, r.root, r.proof_sha256) for r in got} == want
    same = {r[0]: r[4] == r[4].lower() or r[0] % 5 != 0 for r in rows}
    assert {r.doc_id: r.verified for r in got} == same
    assert all(r.verified == (r.folded_root == r.root) for r in got)


def test_manifest_of_odd_rows(spark):
    got = merkle.verified_manifest(odd_documents(spark))
    rows = got.collect()
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert len(rows) == 11 and all(r.verified for r in rows)
    assert {r.leaf: (r.subroot, r.root) for r in rows} == {k: v[:2] for k, v in expected(odd_documents(spark).collect()).items()}
    assert merkle.verified_manifest(empty_documents(spark)).count() == 0


def test_lone_document_is_its_own_root(spark):
    row = merkle.verified_manifest(odd_documents(spark).where("doc_id = 4")).first()
    assert row.leaf == row.subroot == row.root and row.proof_sha256 == joined_hash([]) and row.verified

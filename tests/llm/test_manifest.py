"""The manifest against a plain version that keeps every level of every tree as a list."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from periodica.llm.manifest import document_proofs, leaf_digest, root_from

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree int, leaf string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root, and each node's siblings from left to right and level by level."""
    places, beside = list(range(len(nodes))), [""] * len(nodes)
    while len(nodes) > 1:
        for k, place in enumerate(places):
            run = nodes[place // 3 * 3:place // 3 * 3 + 3]
            beside[k] += "".join(run[:place % 3] + run[place % 3 + 1:])
            places[k] = place // 3
        nodes = [sha("".join(nodes[k:k + 3])) for k in range(0, len(nodes), 3)]
    return nodes[0], beside


def plain_manifest(rows) -> dict:
    """``(doc_id, leaf) -> (subroot, root, siblings)``."""
    trees: dict = {}
    for doc_id, text, lang, source, n_chars in rows:
        values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
        leaf = sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))
        trees.setdefault(source, []).append(((doc_id is not None, doc_id or 0), leaf))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    subroots = {name: plain_tree([leaf for _, leaf in sorted(trees[name])]) for name in names}
    root, above = plain_tree([subroots[name][0] for name in names])
    return {(known[1] if known[0] else None, leaf): (subroots[name][0], root, beside + upper)
            for name, upper in zip(names, above)
            for (known, leaf), beside in zip(sorted(trees[name]), subroots[name][1])}


def documents(spark, rows):
    return spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA)


@pytest.mark.parametrize("sizes", [[1], [3, 1, 4], [81, 82, 250], [700, *[2] * 90]])
def test_manifest_equals_a_plain_version(spark, sizes):
    rows = [(k * 7 % 100_003, f"text {k}\nä", None if k % 5 else "th", None if tree == 1 else f"é{tree}", k or None)
            for tree, size in enumerate(sizes) for k in range(tree * 1000, tree * 1000 + size)]
    found = document_proofs(documents(spark, rows).repartition(7)).withColumn("up", root_from(F.col("leaf"), F.col("proof")))
    got = {(r["doc_id"], r["leaf"]): (r["subroot"], r["root"], "".join(s["before"] + s["after"] for s in r["proof"]))
           for r in found.collect() if r["up"] == r["root"]}
    assert got == plain_manifest(rows)


def test_odd_documents_have_a_place(spark):
    # Made up for the test: nulls everywhere, an empty and a very long text, and repeated ids and rows.
    rows = [(None, None, None, None, None), (1, "", None, "a", 0), (1, "b", None, "a", 1), (2, "w " * 300_000, "en", "", 1),
            (3, "same", "en", "a", 4), (3, "same", "en", "a", 4)]
    got = document_proofs(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    expected = plain_manifest(rows)
    assert {(r["doc_id"], r["leaf"], r["root"]) for r in got} == {(*key, value[1]) for key, value in expected.items()}


def test_a_changed_document_leads_elsewhere(spark):
    docs = documents(spark, [(k, f"line\n{k}", "en", "s", k) for k in range(10)])
    received = leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"),
                           F.when(F.col("doc_id") == 4, F.lit("line 4")).otherwise(F.col("text")))
    proofs = document_proofs(docs.withColumn("received", received), carry=("received",))
    wrong = proofs.where(root_from(F.col("received"), F.col("proof")) != F.col("root"))
    assert [r["doc_id"] for r in wrong.collect()] == [4]


def test_no_documents(spark):
    assert document_proofs(documents(spark, [])).collect() == []

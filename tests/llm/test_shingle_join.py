"""The similarity join against a comparison of all pairs of documents."""

from __future__ import annotations

import random

import numpy as np
import pytest

from periodica.llm import cells, shingle_join
from periodica.llm.shingle_join import FLOORS, allocation, index_keys, similar_sets

# Made up for the tests: nulls, blanks, a very long text, repeats, and a null id.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "word " * 60_000), (5, "same text"), (5, "same text"), (6, "Same\tTEXT"), (None, "same text")]
SCHEMA = "doc_id long, text string, size int, key string, component long"


def plain_groups(rows, percent):
    """``(doc_id, n_shingles) -> component`` by comparing all pairs."""
    sets = {}
    for doc, text in rows:
        words = (text or "").lower().split()
        sets[doc] = {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    group = {doc: doc for doc in sets if doc is not None}
    pairs = [(a, b) for a in group for b in group
             if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in group:
        before = dict(group)
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    return {(doc, len(found)): group.get(doc) for doc, found in sets.items()}


@pytest.mark.parametrize("percent, agreement", [(90, 0.2), (90, 0.9), (80, 0.2)])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, percent, agreement):
    monkeypatch.setattr(cells, "BLOCK", 8)                      # groups below are cut into blocks
    monkeypatch.setattr(shingle_join, "AGREEMENT", agreement)   # a high one asks for neighbourhoods
    picked, rows = random.Random(percent), list(ODD)
    for doc in range(10, 250):
        size = (12, 13, 25, 60, 61, 200)[doc % 6]
        words = [f"w{random.Random(k * 7 + doc % 6).randrange(300)}" for k in range(size + picked.randrange(3))]
        for _ in range(picked.randrange(2 + size // 25)):
            words[picked.randrange(len(words))] = f"edit{doc}"
        rows.append((doc, " ".join(words).upper() if doc % 2 else "\n".join(words)))
    docs = spark.createDataFrame([(i, t, 1, "k", 2) for i, t in rows], SCHEMA)
    got = similar_sets(docs.repartition(5), percent).collect()
    assert len(got) == len(rows)
    expected = plain_groups(rows, percent)
    assert {(r["doc_id"], r["n_shingles"]): r["component_id"] for r in got} == expected
    assert len(set(expected.values())) < len(expected) - 50     # many documents are in groups


@pytest.mark.parametrize("n_sets", [10, 10**9])
def test_sets_that_differ_as_much_as_allowed_share_a_key(n_sets):
    random_sets = np.random.default_rng(5)
    for band in range(6, 18):
        largest = int(FLOORS[band + 1]) - 1
        segments, doubled = allocation(band, n_sets, 90)
        differ = largest * 20 // 190
        assert segments + doubled == differ + 1
        for _ in range(20):
            union = random_sets.integers(0, 2**63, largest + differ // 2, dtype=np.uint64)
            a, b = np.unique(union[:largest]), np.unique(union[differ - differ // 2:])
            assert len(np.setxor1d(a, b)) <= differ
            assert np.intersect1d(index_keys(a, band, segments, doubled), index_keys(b, band, segments, doubled)).size


def test_larger_bands_use_neighbourhoods():
    assert allocation(10, 10, 90)[1] < allocation(10, 10**12, 90)[1]


def test_no_documents(spark):
    assert similar_sets(spark.createDataFrame([], SCHEMA)).collect() == []

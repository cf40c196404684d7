"""Vector codes against a plain version that compares every part with every entry."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest

from periodica.llm import vector_codes
from periodica.llm.vector_codes import ENTRIES, PARTS, ROUNDS, compress_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, code string, error int"


def vectors(spark, rows):
    """Vectors with further columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, v, label, "x", 1) for i, v, label in rows], SCHEMA)


def plain_codes(rows):
    """``(vec_id, label, code, error)`` of each vector, and all final entries, by Python integers."""
    kept = sorted((i, [math.floor(Fraction(x) * 256) for x in v], label) for i, v, label in rows)
    width = len(kept[0][1]) // PARTS
    cut = [[v[p * width:(p + 1) * width] for p in range(PARTS)] for _, v, _ in kept]
    books = [[cut[k][p] for k in range(min(ENTRIES, len(cut)))] for p in range(PARTS)]

    def nearest(part, book):
        return min((sum((a - b)**2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(ROUNDS):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for v in cut:
                members[nearest(v[p], book)[1]].append(v[p])
            for k, found in members.items():
                book[k] = [sum(column) // len(found) for column in zip(*found)]
    result = []
    for (i, _, label), v in zip(kept, cut):
        found = [nearest(v[p], books[p]) for p in range(PARTS)]
        result.append((i, label, "".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found)))
    return result, ",".join(str(x) for book in books for entry in book for x in entry)


@pytest.mark.parametrize("case", ["plain", "ties", "large", "few"])
def test_codes_equal_a_plain_version(spark, monkeypatch, case):
    picked = random.Random(case)
    draw = {"plain": lambda: picked.gauss(0, 0.2), "ties": lambda: picked.choice([0.0, 0.01, 0.5]),
            "large": lambda: picked.gauss(0, 1) * 10**picked.randrange(6), "few": lambda: picked.gauss(0, 0.2)}[case]
    if case == "plain":
        monkeypatch.setattr(vector_codes, "CELLS_KEPT", 40)     # cells are forgotten now and then
    rows = [(k // 2 * 2, [draw() for _ in range(32)], picked.choice([None, 1, 2]))
            for k in range(20 if case == "few" else 300)]
    expected, entries = plain_codes(rows)
    got = compress_vectors(vectors(spark, rows).repartition(5)).collect()
    by_id = sorted(((r["vec_id"], r["label"], r["code"], r["error"]) for r in got), key=repr)
    assert by_id == sorted(expected, key=repr)
    assert {r["codebooks_sha256"] for r in got} == {hashlib.sha256(entries.encode()).hexdigest()}
    for label in (None, 1, 2):
        total = sum(error for _, found, _, error in expected if found == label)
        assert {r["label_error"] for r in got if r["label"] == label} == {total}


def test_unsound_vectors_are_left_out_and_other_lengths_have_no_code(spark):
    good = [0.5] * 16
    odd = [(1, good, None), (2, None, 1), (3, [None] * 16, 1), (4, [math.nan] * 16, 1), (5, [math.inf] * 16, 1),
           (6, [0.5] * 17, None), (7, [], None), (8, good, None)]
    got = {r["vec_id"]: (r["code"], r["error"], r["label_error"]) for r in compress_vectors(vectors(spark, odd)).collect()}
    assert got == {1: ("00" * 16, 0, 0), 8: ("00" * 16, 0, 0), 6: (None, None, 0), 7: (None, None, 0)}


def test_errors_beyond_a_long_are_null(spark):
    far = [(100, [2.0**600] * 16, 1), (101, [-(2.0**600)] * 16, 1), (102, [0.0] * 16, 2)]
    rows = [(k, [0.0] * 16, 1) for k in range(ENTRIES)] + far
    got = {r["vec_id"]: (r["code"], r["error"], r["label_error"]) for r in compress_vectors(vectors(spark, rows)).collect()}
    assert len(got) == len(rows)
    assert got[100] == got[101] == ("00" * 16, None, None) and got[5] == ("00" * 16, 0, None)
    assert got[102] == ("00" * 16, 0, 0)


def test_no_vectors(spark):
    found = compress_vectors(vectors(spark, []))
    assert found.collect() == [] and "codebooks_sha256" in found.columns


def test_vectors_that_cannot_be_cut_are_refused(spark):
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(vectors(spark, [(1, [0.5] * 17, None)]))

"""The whole corpus pipeline over the smallest table of documents."""

from __future__ import annotations

import os
from collections import defaultdict

import corpus_pipeline
from tests.frames import data_dir


def test_all_stages_run_and_places_are_whole(spark):
    folder = data_dir("sf0.001")
    known = {r["doc_id"] for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id").collect()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in corpus_pipeline.run(spark, folder).collect():
        pieces[r["doc_id"]].append((r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    # The mix keeps 70 % of the words that are left, so far more than half of all documents.
    assert set(pieces) <= known and len(pieces) > len(known) / 2
    for places in [*pieces.values(), *sequences.values()]:
        end = 0
        for start, length in sorted(places):
            assert start == end
            end += length
    assert all(sum(length for _, length in places) <= 2048 for places in sequences.values())

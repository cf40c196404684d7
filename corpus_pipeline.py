"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and is written as Parquet before
the next begins, so a run can be resumed from any stage. All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from periodica.llm import mixing, near_duplicates, packing, personal_data, toxicity
from periodica.session import checkpoint_dir

COPY_PERCENT = 80       # share of common shingles, in percent, from which on a document is a copy


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model of the labelled documents does not reject.

    The model learns from the stage's own input, joined with the ``labels`` table.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return toxicity.without_toxic(docs, toxicity.trained_model(docs, labels))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs, COPY_PERCENT)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in their texts replaced."""
    return personal_data.redact(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents sampled to even out sources, languages and topics."""
    return mixing.mixed_to_weights(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of each document's tokens in the training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_copies),
    ("personal data", without_personal_data),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``.

    Stages are written below the session's checkpoint folder.
    """
    base = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        target = f"{base}/{number}"
        stage(spark, docs, folder).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs

"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before it kept, stored as Parquet,
and returns documents with the same columns.  The last returns the sequences.
``python corpus_pipeline.py SOURCE_DIR`` runs them and prints where the result is.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from keyfold.llm import mixing, near_duplicates, packing, quality, secrets
from keyfold.session import scratch_path, temporary_scratch
from keyfold.sources.files import remove


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the classifier trained on the table ``labels`` rejects."""
    return quality.accepted_documents(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return near_duplicates.distinct_documents(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return secrets.redacted(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or sample each source's documents up to its target size."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Lay the documents out in training sequences."""
    return packing.packed_texts(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_near_copies),
    ("secret scan", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``.

    Each stage's result is stored in the shared scratch folder until the next
    one is complete, so only the last remains.
    """
    docs, before = spark.read.parquet(f"{source_dir}/documents.parquet"), None
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        with temporary_scratch(spark):
            stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            remove(spark, before)
        before = path
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.getOrCreate()
    print(run(session, sys.argv[1]).inputFiles()[0].rpartition("/")[0])

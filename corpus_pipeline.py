"""Prepare a training corpus: from raw documents to token ids.

``STAGES`` lists the steps in order. Each function takes the session, the
documents that the step before kept, and the folder of tables, and returns a
DataFrame. ``run`` applies them all; every result is written as Parquet to the
shared scratch folder and read again, so a lost executor costs no more than
the step at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.llm import bpe, decontaminate, pii, quality, simhash
from vigil.llm.common import read_table, scratch


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that fail the quality policy."""
    return quality.keep_good(docs)


def keep_first_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_first(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that contain an item of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, tables, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return pii.mask(docs)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Turn the texts into token ids: ``doc_id, token_ids``."""
    return bpe.encode_decode(docs, bpe.read_vocabulary()).select("doc_id", "token_ids")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_first_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = scratch(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs

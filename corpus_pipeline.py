"""Turning raw documents into a training set: clean, without copies or benchmark text, and in order.

Each stage takes the session, the documents its predecessor kept, and the folder
of the tables that go with them, and returns the documents it keeps. Stages are
written as Parquet, so a lost executor or a stopped run never repeats earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewtally.llm import decontaminate, mixing, near_copies, secrets, toxicity
from viewtally.sources.storage import Workspace, materialize
from viewtally.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are likelier toxic than not."""
    return toxicity.without_toxic(docs, read_table(spark, sf_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return near_copies.without_near_copies(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that repeat passages of the benchmark."""
    return decontaminate.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace keys, tokens and passwords in the texts."""
    return secrets.mask_secrets(docs)


def order_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and order the documents so that each source follows its weight schedule."""
    return mixing.training_order(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", keep_one_copy),
    ("benchmark_text", drop_benchmark_text),
    ("secrets", hide_secrets),
    ("training_order", order_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; only the last stage's table stays."""
    docs = read_table(spark, sf_dir, "documents")
    with Workspace(spark, "corpus") as work:
        for name, stage in STAGES[:-1]:
            docs = work.table(stage(spark, docs, sf_dir), name)
        name, stage = STAGES[-1]
        return materialize(stage(spark, docs, sf_dir), name)

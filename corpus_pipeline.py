"""From raw documents to a training mix, one stage after the other.

Each stage takes the documents that the one before kept and returns documents
with the same columns, further ones included; the last returns the training mix,
every pass over a document with its text and columns.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm import decontamination, language, mixing, repeats, simhash
from tripwise.llm.storage import stored


COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def with_further_columns(stage: Stage) -> Stage:
    """Takes columns beside ``COLUMNS`` through a stage under names that it does not use itself.

    Should the result have a column of the same name, that one stays.
    """

    @wraps(stage)
    def kept(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
        further = {c: f"further_column_{i}" for i, c in enumerate(docs.columns) if c not in COLUMNS}
        found = stage(spark, docs.withColumnsRenamed(further), tables)
        taken = [hidden for c, hidden in further.items() if c in found.columns]
        return found.drop(*taken).withColumnsRenamed({hidden: c for c, hidden in further.items() if hidden not in taken})

    return kept


@with_further_columns
def identify_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with the language their text is in; those without any letter go.

    If no language could be learned, documents keep the one they came with.
    """
    found = language.identify(docs, language.learn_profiles(docs, F.lit(True)))
    known = found.where(~F.col("lang_pred").eqNullSafe(language.UNDETERMINED))
    return known.withColumn("lang", F.coalesce("lang_pred", "lang")).select(*docs.columns)


@with_further_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


@with_further_columns
def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages that occur more than once among them."""
    return _measured(repeats.drop_repeats(docs))


@with_further_columns
def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages of the benchmark; those that are mostly benchmark go."""
    return _measured(decontamination.decontaminate(docs, spark.read.parquet(f"{tables}/benchmark.parquet")))


@with_further_columns
def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Every pass of training over each document, with its text and columns, in training order."""
    return mixing.training_order(mixing.each_pass(mixing.mixed_documents(docs)))


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents in ``tables``; each result is written to the shared folder first."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)

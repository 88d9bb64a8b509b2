"""Dividing documents into rows to learn from and rows held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``; null without an id."""
    return F.crc32(doc_id.cast("string")) % folds


def sampled_labels(labels: DataFrame, label: str, may_learn: Column, rows: int) -> DataFrame:
    """At most ``rows`` labelled ids, the same ones on every run: (doc_id, label).

    ``may_learn`` says which rows of ``labels`` may be learned from. Rows
    without an id or label are left out; an id labelled both ways counts by
    its largest label. The result is small enough to broadcast by its bound.
    """
    known = labels.where(may_learn & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    return (
        known.groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )

"""Labelled training rows, shared by the quality and toxicity classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_REMAINDER = 2


def held_out(doc_id: Column) -> Column:
    """True for the quarter of ids kept for evaluation; no classifier learns from them."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == HELD_OUT_REMAINDER, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, target: str, max_rows: int) -> DataFrame:
    """(doc_id, text, label) of at most ``max_rows`` labelled documents outside the held-out quarter.

    The rows with the smallest hash of doc_id are taken, so the sample is the same
    on every run. ``max_rows`` bounds what the join broadcasts. A document with
    conflicting labels counts with the larger one.
    """
    label = F.col(target).cast("int")
    known = (labels.where(F.col("doc_id").isNotNull() & label.isin(0, 1) & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max(label).alias("label")))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(sample), "doc_id")

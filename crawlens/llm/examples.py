"""Labelled examples for the corpus classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id's decimal text, modulo ``divisor``; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, train: Column, max_examples: int) -> DataFrame:
    """Up to ``max_examples`` labelled texts as (text, label), for fitting a classifier.

    ``train`` says which label rows may be learnt from.  Above the bound the rows with the
    smallest hash of their id are taken, so the choice does not depend on partitioning.
    The bound makes the label side small enough to broadcast, so texts are not shuffled.
    Rows without id or label are left out; a null text counts as empty.
    """
    chosen = (
        labels.where(train & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_examples)
    )
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "label")

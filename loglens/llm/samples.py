"""Bounded samples of labelled documents, the same for the same rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, 0 to folds - 1, from its id alone."""
    return F.crc32(doc_id.cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, rows: int) -> DataFrame:
    """``docs`` with an int column ``label`` (0 or 1): at most ``rows`` of those that ``learn`` allows.

    Which rows are taken depends on a hash of doc_id only. NULL labels and
    repeated label rows of one document are left out.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter("label is not null and doc_id is not null")
    taken = (
        known.filter(learn).join(docs.select("doc_id"), "doc_id", "left_semi").groupBy("doc_id").agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    return docs.join(taken, "doc_id")

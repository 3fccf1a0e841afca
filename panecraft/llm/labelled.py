"""Labelled documents for training, and the rows set aside to test on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: Column, folds: int) -> Column:
    """Whether a document is set aside: the CRC-32 of its id as text is divisible by ``folds``."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % folds == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, folds: int = 5,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """At most ``rows`` labelled documents that aren't set aside, evenly by id: ``text`` and ``label``."""
    known = labels.where(F.col(id_col).isNotNull() & F.col(label).isNotNull() & ~held_out(F.col(id_col), folds))
    chosen = known.select(id_col, F.col(label).cast("int").alias("label")).orderBy(
        F.xxhash64(id_col), id_col, "label").limit(rows)
    return docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col).select(
        F.col(id_col).cast("long").alias("doc_id"), "text", "label")

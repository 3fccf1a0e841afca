"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; the next one
reads it back from Parquet. All stages but the last return the columns of
``documents`` for the rows they keep.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panecraft.llm.byte_cnn import good_documents
from panecraft.llm.decontamination import without_benchmark_items
from panecraft.llm.near_duplicates import without_near_duplicates
from panecraft.llm.packing import pack_documents
from panecraft.llm.repetition import passing_rules
from panecraft.session import join_path, new_run_dir
from panecraft.sources.tables import read_table


def classify_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(docs, read_table(spark, data_dir, "labels"))


def apply_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive."""
    return passing_rules(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_benchmark_items(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_items),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's output is kept below ``spark.checkpoint.dir``."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = join_path(folder, f"stage={number}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

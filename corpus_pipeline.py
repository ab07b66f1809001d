"""From raw documents to training tokens, in five stages.

Every stage takes ``(spark, docs, folder)``, works on all that the stage before kept, and
is written as Parquet before the next one reads it.  All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import bpe, decontamination, language, line_dedup, near_dedup
from footfall.llm.tables import documents, matched, written


def _short_batches(spark: SparkSession) -> None:
    """Hand texts to Python a thousand at a time: ten thousand, the usual number, take too much memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters, and those that suit none of the languages learnt from the labels.

    Where too little is labelled to tell, every text with a letter stays.
    """
    _short_batches(spark)
    found = language.predict(docs, language.train(docs))
    unknown = found.filter(F.col("fit") < language.FIT_AT_LEAST).select("doc_id", "text_key")
    return matched(docs, written(unknown, "unknown"), "left_anti")


def unrepeated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut later copies of repeated passages, and drop texts of which nothing is left."""
    kept = line_dedup.without_repeats(docs).filter((F.col("lines_cut") == 0) | F.col("text").rlike(r"\S"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def deduplicated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, linked from a similarity of 0.8."""
    _short_batches(spark)
    return near_dedup.one_of_each(docs, 80)


def decontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a test set."""
    return decontamination.clean_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    _short_batches(spark)
    return bpe.encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", identified),
    ("line dedup", unrepeated),
    ("near dedup", deduplicated),
    ("decontamination", decontaminated),
    ("bpe", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

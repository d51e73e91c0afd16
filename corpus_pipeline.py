"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and returns those it
keeps, with the same columns; the last returns the packed pieces.

Defined results: columns beside ``doc_id`` and ``text`` pass through, whatever their names;
null and empty texts are rejected or packed as the stages define it; rows that repeat are
near-duplicates, of which one stays; texts of any length are handled whole; an empty
table gives no pieces, but labels are needed to fit the classifier.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import decontaminate, jaccard, packing, quality, templates
from tidelog.session import new_work_dir
from tidelog.sources.tables import read_table


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    # Columns by position, since documents may have one named like the score.
    places = [f"column{i}" for i in range(len(docs.columns))]
    scored = quality.score_quality(docs, model).toDF(*places, "score")
    return scored.where(F.col("score") >= quality.THRESHOLD).drop("score").toDF(*docs.columns)


def drop_template_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines whose template an earlier document holds."""
    return templates.drop_recurring_lines(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return jaccard.drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    return decontaminate.remove_contamination(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality classifier", reject_low_quality),
    ("line dedup", drop_template_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    work = new_work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

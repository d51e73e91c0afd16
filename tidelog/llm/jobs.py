"""Ready corpus jobs: each takes a session and a warehouse folder and returns its whole result."""

from __future__ import annotations

import os

from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import decontaminate, jaccard, packing, pii, quality, repeats, secrets, templates, urls, vectors, whitening
from tidelog.llm.spans import count_of, spans_text
from tidelog.sources.tables import read_table

#: Entries that allow or block an address, as a host and the start of a path.
ADDRESS_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
#: Table of advertising, betting, adult and spam sites, each under all its domains.
UNWANTED_HOSTS = os.path.join(os.path.dirname(__file__), "unwanted_hosts.csv")


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occur earlier in the corpus."""
    return repeats.remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id",
        "n_bytes",
        F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["n"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        "kept_sha256",
    )


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document occurs in benchmark items, in windows of ten words."""
    found = decontaminate.find_contamination(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark").select("item_id", "text")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest",
        F.transform("spans", lambda s: F.concat_ws(":", s["start"], s["end"])).alias("spans"),
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's class of near-duplicates and its number of links."""
    return jaccard.jaccard_join(read_table(spark, root, "documents")).drop("key")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), os.environ["TOKENIZER_DIR"])


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each document as a score and a decision, with the held-out fold marked."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    model = quality.fit_quality(documents, read_table(spark, root, "labels"))
    return quality.score_quality(documents, model).select(
        "doc_id",
        quality.held_out().alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def template_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines whose template an earlier document holds."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return templates.drop_recurring_lines(documents, counts=True)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document: counts, a digest of the spans found by pattern, and all spans."""
    found = secrets.find_secrets(read_table(spark, root, "documents"))
    return found.select(
        "doc_id",
        *(count_of(kind).alias(f"n_{kind}") for kind in secrets.BASE_KINDS),
        F.sha2(spans_text(*secrets.BASE_KINDS), 256).alias("base_sha256"),
        spans_text().alias("spans"),
    )


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: counts, a digest of the spans in checked formats, and all spans."""
    found = pii.find_personal_data(read_table(spark, root, "documents"))
    return found.select(
        "doc_id",
        *(count_of(kind).alias(f"n_{kind}") for kind in pii.BASE_KINDS),
        F.sha2(spans_text(*pii.BASE_KINDS), 256).alias("base_sha256"),
        spans_text().alias("spans"),
    )


def judged_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed, by rules and a list of unwanted hosts."""
    rules = spark.createDataFrame(list(ADDRESS_RULES), "entry string, verdict string")
    listed = spark.createDataFrame(csv.read_csv(UNWANTED_HOSTS))
    return urls.judge_addresses(read_table(spark, root, "pages"), rules, listed)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors of highest inner product for every twentieth vector, among all others."""
    return vectors.top_k(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector on the eight whitened axes of largest variance, one row for each axis."""
    white = whitening.whiten(read_table(spark, root, "embeddings"))
    return white.select("*", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        "deviation",
        F.col("value").alias("whitened"),
        F.col("explained")[F.col("at")].alias("explained"),
        "identity_error",
    )

"""Clean a table of documents for training and turn it into tokens, stage by stage.

Each stage takes the documents that its predecessor kept and returns documents; the last one returns their tokens.
``run`` writes every stage's result as Parquet to the cluster's shared folder, so that a later stage that loses executors
does not start over.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm import bpe, decontamination, jaccard_join, substring_dedup, toxicity
from wardwatch.llm.components import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str, threshold: float = 0.7) -> DataFrame:
    """Drop documents that a model trained on the labelled ones scores as toxic."""
    model = toxicity.train(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    rows = docs.select("text", F.struct(*docs.drop("text").columns).alias("rest"))  # columns of any name travel in one
    return toxicity.tag(rows, model, spans=False).where(F.col("toxicity") < threshold).select("rest.*", "text").select(docs.columns)


def row_key(docs: DataFrame) -> Column:
    """A number for each row that stays the same whenever the rows are read, however the cluster splits their files."""
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    try:
        docs.select(place)
    except AnalysisException:  # rows that were made in memory have no files, and fixed partitions
        return F.monotonically_increasing_id()
    return place


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of documents that share at least 80 % of their shingles of five words, keep one. Null and repeated ids do not matter."""
    rows = docs.select(row_key(docs).alias("row"), F.struct("*").alias("doc"))
    copies = jaccard_join.near_copies(rows.select(F.col("row").alias("doc_id"), "doc.text"), shingle=5, share=80)
    others = copies.where("doc_id <> component_id").select(F.col("doc_id").alias("row"))
    return rows.join(others, "row", "left_anti").select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages that stand earlier in the corpus, and drop documents of which nothing is left."""
    # The other columns travel with the text: a join by id would lose rows without one and multiply those with the same.
    rows = docs.select("doc_id", "text", F.struct(*docs.drop("text", "n_chars").columns).alias("rest"))
    kept = substring_dedup.remove_repeats(rows, layout=True, carry="rest").where("n_removed < n_words OR n_removed = 0")
    return kept.select("rest.*", F.col("kept_text").alias("text")).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def to_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace each text by its token ids, and decode these again to record that nothing is lost (``exact``).

    Other columns stay, but for ``n_chars`` and earlier ones named like the new ones or ``digest``.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary = bpe.Vocabulary(path)
    tokens = bpe.encode(docs.withColumn("digest", F.xxhash64(F.coalesce("text", F.lit("")))), vocabulary, path)
    tokens = bpe.decode(tokens, vocabulary).withColumn("exact", F.xxhash64("text") == F.col("digest"))
    kept = docs.drop("text", "n_chars", "ids", "n_tokens", "exact", "digest").columns
    return tokens.select(*kept, "ids", F.size("ids").alias("n_tokens"), "exact")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table under ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs

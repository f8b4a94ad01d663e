"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept: rule-breaking documents go, one document of
each near-duplicate class stays, secrets are masked, the sources are interleaved at their
weights, and the tokenised documents are packed along that order.  Every stage is written
as Parquet and read back, so a lost executor never costs more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lander.llm import ngram_join, packing, quality_rules, secret_ledger, source_mix
from lander.session import work_dir
from lander.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that keep every quality rule."""
    return quality_rules.passing(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return ngram_join.one_of_each(docs)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts masked."""
    return secret_ledger.mask_secrets(docs, f"{work_dir(spark, 'secret-ledger')}/scans")


def source_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in an order that meets the sources at their target weights."""
    return source_mix.in_mixed_order(docs)


def written_order() -> list[Column]:
    """What sorts the rows of a table that Spark wrote as they were sorted when written.

    Tasks and their files are numbered in that order, but a reader takes them by size.
    """
    name = F.col("_metadata.file_name")
    numbers = [F.regexp_extract(name, pattern, 1).cast("long") for pattern in (r"^part-(\d+)", r"-c(\d+)\.")]
    return [*numbers, F.col("_metadata.row_index")]


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids by sequence and place in it; sequences follow the written order."""
    return packing.pack(docs, packing.tokenizer_definition(), order=written_order())


STAGES = [
    ("quality rules", quality),
    ("n-gram Jaccard join", near_duplicates),
    ("secret scans", secrets),
    ("mixing sources to target weights", source_weights),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs

"""The corpus pipeline: from raw documents to token ids, in stages that each write a table and read it back.

Run all stages with ``run(spark, folder)``, where ``folder`` holds documents, labels and benchmark as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import bpe, decontamination, quality, similarity
from bazaar.llm.tables import stored


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts, learnt from the labels."""
    model = quality.learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality.quality_score(F.col("text"), model) >= quality.GOOD)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return similarity.distinct_documents(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return decontamination.clean_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every text, with their number."""
    encoded = bpe.encode_texts(docs, bpe.read_vocabulary())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("BPE encoding", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

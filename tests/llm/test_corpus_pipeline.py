"""Stages of the corpus pipeline on repeated rows, rows without ids and columns with unlucky names."""

import os
import time

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from bazaar.llm import chat, decontamination, similarity
from bazaar.llm.tables import stored

SCHEMA = "doc_id bigint, text string, row string, _hit string, doc_key string"


def test_one_row_of_each_group_stays(spark):
    words = [f"w{i}" for i in range(60)]
    long, near, other = " ".join(words), " ".join([*words[:-1], "changed"]), " ".join(reversed(words))
    texts = [(5, long), (5, long), (3, near), (None, long), (5, other), (7, other), (None, "alone without an id"),
             (None, "alone without an id"), (8, None), (9, " "), (9, " ")]
    docs = spark.createDataFrame([(i, text, "a", "b", "c") for i, text in texts], SCHEMA).repartition(3)
    found = similarity.distinct_documents(docs)
    assert found.columns == docs.columns
    rows = sorted((row.doc_id or 0, row.text or "") for row in found.collect())
    assert rows == sorted([(3, near), (5, other), (0, "alone without an id"), (8, ""), (9, " "), (9, " ")])


def test_contaminated_documents_go_whatever_their_columns(spark):
    passage = " ".join(f"item{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"before {passage} after", "a", "b", "c"), (1, "clean", "a", "b", "c"),
                                  (None, None, "a", "b", "c")], SCHEMA)
    benchmark = spark.createDataFrame([("q", passage)], "item_id string, text string")
    found = decontamination.clean_documents(docs, benchmark)
    assert found.columns == docs.columns and sorted(row.text or "" for row in found.collect()) == ["", "clean"]


def test_pipeline_with_repeated_documents(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs.unionAll(docs).withColumns({"_hit": F.lit(1), "row": F.lit(2)}).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert 0 < len({row.doc_id for row in found}) == len(found)
    assert all(row.n_tokens == len(row.ids) for row in found)


def test_many_turns_of_one_role_are_read_in_linear_time(spark):
    # Made-up conversation of one message with very many texts.
    turns = spark.range(60_000).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"), F.lit("some words").alias("text"))
    started = time.monotonic()
    row = chat.conversation_digests(turns).first()
    assert row.n_turns == 60_000 and time.monotonic() - started < 60


def test_workers_get_long_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})

    docs = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 1 << 20).alias("text"))
    found = [row.bytes for row in stored(docs.mapInArrow(sizes, "bytes long"), "sizes").collect()]
    assert sum(found) > 40 << 20
    assert max(found) < 10 << 20

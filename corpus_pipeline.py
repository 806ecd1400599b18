"""Turn raw documents into packed training sequences.

Each stage takes the session, the documents that the one before it kept and the data
folder. The tables between stages lie in the shared folder, so a lost executor never
costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.packing import pack_documents
from tidecast.llm.quality_rules import judge_quality
from tidecast.llm.queries import TOXIC_FROM, tokenizer_file
from tidecast.llm.secret_scan import redact_secrets
from tidecast.llm.simhash import near_duplicates
from tidecast.llm.storage import Workspace
from tidecast.llm.toxicity import score_toxicity, train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents whose toxicity score reaches the limit."""
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model, "_score").where(F.col("_score") < TOXIC_FROM).drop("_score")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that the quality rules reject."""
    judged = judge_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judged.where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Documents without an id all stay. Different texts with equal ids are documents of
    their own, so groups are told apart by a number for each row.
    """
    rows = Workspace(spark, "corpus-rows").store(docs.withColumn("_row", F.monotonically_increasing_id()))
    first = (
        near_duplicates(rows, id_column="_row")
        .join(rows.select("_row", "doc_id").where("doc_id is not null"), "_row")
        .groupBy("component_id").agg(F.min(F.struct("doc_id", "_row"))["_row"].alias("_row"))
    )
    kept = rows.join(first, "_row", "left_semi").unionByName(rows.where("doc_id is null"))
    return kept.select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in the place of each secret."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    workspace = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        result = workspace.store(stage(spark, docs, sf_dir))
        if i:
            workspace.discard(docs)
        docs = result
    return docs

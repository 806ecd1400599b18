"""The operators applied to the tables of a data folder, with production settings.

Each function takes the session and the folder and returns the whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.alignment import add_link_totals, align_tokens
from tidecast.llm.contamination import find_contamination
from tidecast.llm.embedding_dedup import near_duplicate_vectors
from tidecast.llm.expressions import id_remainder
from tidecast.llm.language_model import score_texts
from tidecast.llm.packing import pack_documents
from tidecast.llm.pieces import encode_pieces
from tidecast.llm.quality_rules import judge_quality
from tidecast.llm.secret_scan import find_secrets
from tidecast.llm.simhash import near_duplicates
from tidecast.llm.toxicity import score_toxicity, train_toxicity
from tidecast.llm.url_filter import filter_urls

#: Host, path and verdict of the URL rules in force.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
TOXIC_FROM = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 1024 tokens, with a checksum of each piece's ids."""
    packed = pack_documents(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL with the rule that decides on it."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return filter_urls(_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of 4-word shingles, and the groups that at most 4 bits link."""
    return near_duplicates(_table(spark, folder, "documents"), shingle=4, distance=4)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of one label linked by a cosine of 0.93 or more."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"), threshold=0.93)


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = encode_pieces(_table(spark, folder, "documents").select("doc_id", "text"), model, verified="round_trip")
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_pieces"), "round_trip")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and places, never the secrets themselves."""
    found = find_secrets(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in ("assign", "access", "hex")
    ]
    patterns = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id", *counts, F.sha2(_joined(patterns), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a third of the ids takes no part in training."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    model = train_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs.select("doc_id", "text"), model, "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document's words, symbols and repeats, and whether it is kept."""
    judged = judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"), ["doc_id"])
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *(f"m.{name}" for name in counts), "base_failed", "kept")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; a tenth of the ids takes no part in training."""
    docs = _table(spark, folder, "documents").withColumn("held_out", id_remainder(F.col("doc_id"), 10) == 0)
    return score_texts(docs, learns="not held_out").select(
        "doc_id", (~F.col("learned")).alias("held_out"), F.col("n_tokens").cast("long"), "n_known",
        "train_tokens", "base_score", "score",
    )


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words that stand in a ten-word passage of a benchmark item."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = find_contamination(docs, _table(spark, folder, "benchmark"), output="found")
    return found.select("doc_id", "found.*").select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers overlap in every document."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    aligned = align_tokens(_table(spark, folder, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = add_link_totals(aligned.withColumn("groups_sha256", digest).drop("groups"))
    counts = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return found.select(F.col("id").alias("doc_id"), *counts, "groups_sha256")

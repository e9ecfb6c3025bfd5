"""Ready-to-run corpus jobs over a folder of input tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebook.llm import (exact_dedup, importance, mixing, near_dedup, packing, quality, repetition,
                           secret_scan, substring_dedup, topk, toxicity, warc)
from tradebook.llm.common import read
from tradebook.session import scratch_dir

#: A document counts as toxic, or as good, from these scores on.
TOXIC, GOOD = 0.5, 0.7


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    draws = mixing.draw_mix(read(spark, folder, "documents"))
    return (draws.groupBy("row", "doc_id", "size", "source_size", "target")
            .agg(F.sum("words").alias("taken"), F.array_sort(F.collect_list("shard"))
                 .alias("shards")).drop("row"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts per kind and all spans as kind:start:end."""
    def joined(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    def of_kinds(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    base = [rule.kind for rule in secret_scan.BASE_RULES]
    found = secret_scan.scan_secrets(read(spark, folder, "documents")).withColumnRenamed(
        "spans", "found")
    return found.select(
        "doc_id", *(F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(joined(of_kinds(*base)), 256).alias("base_sha256"), joined(F.col("found"))
        .alias("spans"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays for it."""
    return exact_dedup.mark_copies(read(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies."""
    return near_dedup.group_near_copies(read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in a passage seen before, and what is left."""
    kept = substring_dedup.drop_repeats(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def _id_remainder(divisor: int) -> Column:
    """Splits documents into parts by their id, the same ones in every table."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor, F.lit(-1))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth."""
    held_out = _id_remainder(5) == 0
    scores = toxicity.score_toxicity(read(spark, folder, "documents"),
                                     read(spark, folder, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def web_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and list their records."""
    paths = warc.write_archives(read(spark, folder, "pages"), scratch_dir(spark, "archives"))
    return warc.read_archives(paths).select("page_id", "payload_bytes", "payload_digest",
                                            "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return topk.search_top(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def quality_held_out() -> Column:
    """The documents whose quality labels are kept from training."""
    return _id_remainder(4) == 2


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out quarter."""
    held_out = quality_held_out()
    scores = quality.score_quality(read(spark, folder, "documents"),
                                   read(spark, folder, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))


def tokenizer_file() -> str:
    """The word-level vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies among the packed training sequences."""
    pieces = packing.pack_documents(read(spark, folder, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset", "context", "step_group")


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of those drawn for it."""
    drawn = importance.draw_like_target(read(spark, folder, "documents"),
                                        read(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def repetitive_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How far every document repeats itself, and whether it is kept."""
    return repetition.judge_repetition(read(spark, folder, "documents")).drop("repeats")

"""Queries that run each operator with its production settings on a folder of corpus tables.

The folder contains `documents`, `pages`, `embeddings`, `benchmark` and `labels`, each stored as `<name>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.llm import (
    decontamination,
    extraction,
    language,
    mixing,
    near_duplicates,
    neighbours,
    quality,
    repeats,
    sharding,
    warc,
)
from gridflow.llm.crf import ChainModel
from gridflow.session import run_folder
from gridflow.sources.filesystem import escape_glob

SHARDS = 24


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table with all its columns."""
    return spark.read.parquet(escape_glob(f"{folder}/{name}.parquet"))


def quality_model(spark: SparkSession, folder: str) -> ChainModel:
    """Train the quality classifier, holding out the labels of 20% of the documents."""
    train_labels = read_table(spark, folder, "labels").filter(~_is_in_fold(0, of=5))
    return quality.train_quality_model(
        read_table(spark, folder, "documents"), train_labels
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether `doc_id` hashes to `fold`, where `of` is the number of folds. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot across 24 byte-balanced shards, with a checksum of the sharded text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return sharding.shard_documents(docs, SHARDS).select(
        "doc_id",
        sharding.document_size().alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def temperature_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a corpus-sized mixture with nearly balanced sources and at most four epochs per source."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"))
    return mixed.select(
        "doc_id", "source", "n_tokens", "exponent", "weight", "epoch", "progress"
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back and summarize each page's record."""
    archives = warc.write_archives(
        read_table(spark, folder, "pages"), run_folder(spark, "archives")
    )
    return warc.summarize_records(warc.read_chunks(archives))


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate and markup."""
    return extraction.extract_main_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, using a model trained with 25% of the documents held out."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _is_in_fold(2, of=4)
    model = language.train_language_model(docs.filter(~is_held_out))
    predictions = language.identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "n_switches"
    )


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage, and list the matching benchmark items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    flagged = decontamination.flag_contamination(docs, benchmark)
    return flagged.select("doc_id", "contaminated", "item_ids", "matched_words")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all repeated 200-byte substrings; return per-document removal stats and a hash of the remaining text."""
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    return repeats.remove_repeats(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates, linked by a Jaccard similarity of 0.75 on five-word shingles."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, using a model trained with the labels of 20% of the documents held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality.score_quality(docs, quality_model(spark, folder)).select(
        "doc_id",
        _is_in_fold(0, of=5).alias("held_out"),
        "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
        F.size("bad_lines").alias("n_bad_lines"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each vector whose id is divisible by 50."""
    embeddings = read_table(spark, folder, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % 50 == 0)
    return neighbours.nearest_neighbours(neighbours.build_index(embeddings), queries)

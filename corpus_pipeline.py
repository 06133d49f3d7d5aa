"""Build training shards from raw documents: filter by quality, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output, and the directory of corpus tables. Every stage
processes text without truncation, passes extra columns through regardless of name, accepts null and duplicate ids,
and returns an empty DataFrame for empty input.

Run with `python corpus_pipeline.py TABLES OUTPUT` or `spark-submit`.
"""

from __future__ import annotations

import argparse
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession

from gridflow.llm.decontamination import decontaminate
from gridflow.llm.mixing import sample_sources
from gridflow.llm.near_duplicates import drop_near_duplicates
from gridflow.llm.quality import filter_by_quality
from gridflow.llm.queries import SHARDS, quality_model, read_table
from gridflow.llm.sharding import shard_documents, write_shards
from gridflow.session import (
    build_session,
    materialize_as_table,
    create_scratch_folder,
    scratch_scope,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or blank text."""
    return filter_by_quality(docs, quality_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id per group. Texts with no words are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark passage. Null text never matches; duplicate rows get the same result."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources by downsampling the large ones. Upsampling the small ones would reintroduce duplicates.

    Retains 80% of the tokens. Null is treated as its own source, and documents with no words are never sampled.
    """
    return sample_sources(docs, budget=0.8)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a `shard` and `slot`, overwriting those columns if present. Null text counts as 8 bytes."""
    return shard_documents(docs, SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory for the next stage to read.

    To limit disk usage to one stage's data, results alternate between two scratch directories and each stage's
    intermediate tables are deleted when it finishes.
    """
    docs = read_table(spark, sf_dir, "documents")
    for (_, stage), scratch_dir in zip(
        STAGES, cycle([create_scratch_folder(spark), create_scratch_folder(spark)])
    ):
        with scratch_scope():
            docs = materialize_as_table(stage(spark, docs, sf_dir), scratch_dir)
    return docs


def main() -> None:
    """Run the pipeline on a directory of tables and write the output shards."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    with scratch_scope():
        write_shards(run(build_session("corpus pipeline"), args.tables), args.output)


if __name__ == "__main__":
    main()

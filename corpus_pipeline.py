"""Turn raw documents into packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes the Spark session, the previous stage's output and the dataset directory. All stages except the last
preserve their input columns. When run as a script, takes the dataset directory and a new output directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from wardlake.llm import compression, jobs, mixing
from wardlake.llm.columns import unwrap_rows, word_count, wrap_rows
from wardlake.llm.near_duplicates import NearDuplicateDetector
from wardlake.llm.secret_scans import BlobLedger
from wardlake.session import create_session
from wardlake.sources.scratch import (
    materialize,
    resolve_output_folder,
    release_materialized,
)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, are repetitive or have a compression ratio atypical of prose."""
    return compression.drop_low_quality(docs, jobs.quality_rules(spark, sf_dir, docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return NearDuplicateDetector().deduplicate(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker and recompute ``n_chars``. No documents are dropped."""
    redacted_df = BlobLedger(spark, resolve_output_folder(spark)).redact(docs)
    return redacted_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share of words. A document appears zero to three times with the same ID."""
    sized_df = wrap_rows(
        docs, doc_id=col("doc_id"), source=col("source"), size=word_count("text")
    )
    weights_df = mixing.assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS)
    return unwrap_rows(
        mixing.replicate_rows(mixing.with_copy_counts(sized_df, weights_df, "size"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every piece of each document copy to a training sequence."""
    return jobs.packing_plan(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` dataset, materializing each stage's output in the shared directory."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, previous_docs = materialize(stage(spark, docs, sf_dir)), docs
        release_materialized(previous_docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the placed pieces")
    args = parser.parse_args()
    run(create_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

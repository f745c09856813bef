"""Predefined jobs over the ``documents`` and ``embeddings`` datasets in a data directory.

The ``.sql`` files next to this module are DuckDB equivalents for the parts of each result that SQL can express.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from wardlake.llm import compression, mixing, neighbours, packing, sharding, suffix_tree
from wardlake.llm.columns import to_utf8, word_count
from wardlake.llm.near_duplicates import NearDuplicateDetector
from wardlake.llm.secret_scans import GENERIC_RULES, BlobLedger
from wardlake.llm.token_counts import with_token_counts
from wardlake.llm.tokenizing import resolve_tokenizer_path
from wardlake.sources.datasets import get_dataset_path
from wardlake.sources.scans import repartition_small_scan
from wardlake.sources.scratch import materialize, resolve_output_folder
from wardlake.sources.storage import Folder

SOURCE_WEIGHTS = (1, 2, 3)
COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 2
_RECORD_HEADER_BYTES = 8


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    return repartition_small_scan(
        spark.read.parquet(get_dataset_path(data_dir, name))
    ).select(*columns or "*")


def quality_rules(
    spark: SparkSession, data_dir: str, docs: DataFrame
) -> compression.QualityRules:
    """Fit quality rules to the documents marked good in the ``labels`` dataset, or to ``docs`` if it does not exist."""
    labels_path = get_dataset_path(data_dir, "labels")
    if not Folder(spark, labels_path).exists():
        return compression.fit_rules(docs)
    good_labels = spark.read.parquet(labels_path).filter(col("quality") == 1)
    return compression.fit_rules(
        read_table(spark, data_dir, "documents", "doc_id", "text"), good_labels
    )


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts and compression ratios, and whether it passes the quality rules."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return compression.with_quality(docs, quality_rules(spark, data_dir, docs)).drop(
        "text"
    )


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree trained with a seventh of the documents held out."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 7).eqNullSafe(2)
    model = suffix_tree.fit_suffix_tree(docs.filter(~is_held_out))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return suffix_tree.score_texts(model, docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def secret_findings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each document's secrets as ``kind:start:end`` spans, with counts and a digest of generic rule matches.

    The ledger is persisted in ``output_dir``, so later runs with the same directory scan only new texts.
    """
    ledger = BlobLedger(
        spark, f"{resolve_output_folder(spark, output_dir)}/secret_ledger"
    )
    scanned = ledger.with_secrets(
        read_table(spark, data_dir, "documents", "doc_id", "text")
    )
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *(
            size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_secrets(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def jump_hash_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Return each document's shard and slot, based only on its id, and its shard if one more shard were added."""
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(to_utf8("text")).cast("long") + _RECORD_HEADER_BYTES).alias("size"),
        crc32(to_utf8("text")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return sharding.with_shards(doc_metadata, shards).withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", shards + 1)
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed sequences, with a checksum of its token ids."""
    return packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Compute the ``packed_pieces`` result for any DataFrame of documents."""
    pieces = packing.tokenize_into_pieces(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        END_ID,
        SEQUENCE_TOKENS,
    )
    piece_metadata = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack(piece_metadata, SEQUENCE_TOKENS)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class, identified by its smallest document id, and the class size."""
    return (
        NearDuplicateDetector()
        .with_classes(read_table(spark, data_dir, "documents", "doc_id", "text"))
        .drop("text")
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_step: int = 20
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each embedding whose id is divisible by ``query_step``.

    ``trial_recall`` is the fraction of true nearest neighbours that the index found for its trial queries.
    """
    vectors = read_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    index = neighbours.build_index(vectors)
    ratio, recall = neighbours.tune_ratio(index, k)
    results = neighbours.search(
        index, vectors.filter(col("vec_id") % query_step == 0), k, ratio
    )
    return results.withColumn("trial_recall", lit(recall))


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return the number of words each document contributes to the mix.

    Source weights cycle through 1, 2 and 3, and the budget is the total word count.
    """
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mix_plan = mixing.with_copy_counts(
        doc_sizes,
        mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS),
        "size",
        seed=seed,
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's size in UTF-8 bytes and in tokens, and whether its token count exceeds ``limit``."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return with_token_counts(
        docs, resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        length(to_utf8("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )

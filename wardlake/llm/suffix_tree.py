"""A word-level language model based on a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The root holds the add-one smoothed unigram probability of every word in the corpus. The tree grows one level at a time:
each word sequence that occurs at least ``min_count`` times is a candidate context, and is retained if its next-token
distribution diverges enough from that of its parent (the same sequence without its oldest word). A retained context is
smoothed by interpolating its own frequencies with its parent's distribution. A token is scored using the longest
retained suffix of its history.

Contexts treat all words below ``min_count`` as a single "rare" symbol, whose probability is split between those words
according to their counts. The numbers of symbols, contexts and transitions (context and next symbol) all grow with the
corpus, so they are kept in DataFrames and keyed by 63-bit hashes.

All contexts that end in the same word form a branch of the tree. Each n-gram (a token and its history) is therefore
shuffled to its branch's shard, where all depths are counted or scored at once. Hot contexts that are too frequent for
one shard (the "trunk") are split across several shards by their older words, and their counts are summed and joined
back. Scores do not depend on the number of shards or on the broadcast limit.

Python workers run outside the executor heap and do not release memory once allocated. To bound peak usage, they receive
texts one block at a time, and process each block or shard in slices wherever the n-grams are independent.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain, islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    ln,
    log10,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wardlake.frames import get_shuffle_partitions, union_all
from wardlake.llm.arrays import (
    to_list_array,
    iter_values,
    iter_text_blocks,
    run_offsets,
    split_and_hash_words,
)
from wardlake.llm.columns import to_utf8
from wardlake.llm.hashed_keys import BloomFilter, hash_pairs
from wardlake.llm.parcels import SHARD_BLOB_DDL, encode_shard_blobs, decode_shard_blobs
from wardlake.sources.scratch import (
    materialize,
    materialize_with_metric,
    release_materialized,
    short_lived_shuffles,
)

MAX_BROADCAST_ENTRIES = 1_000_000
MIXING_WEIGHTS = (0.05, 0.15, 0.3, 0.5, 0.7, 0.85, 0.95, 0.99)
_COUNTING_BYTES = 24 * 2**20
_BLOCK_BYTES = 4 * 2**20
_HASHING_BYTES = 2**17
_SLICE_GRAMS = 2**16
_SHARD_TOKENS = 600_000
_MIN_SHARDS_PER_TASK = 4
# Large inputs are scored in several waves of shards, so that only part of the shuffle data is on disk at a time.
_WAVE_GRAMS, _MAX_WAVES = 8_000_000, 4
# A word's key is its hash with the sign bit set. A vocabulary word's symbol is a small ID if broadcast, else its key.
_END_KEY = -1
_RARE, _END = 0, 1
_ROOT = 0
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class Vocabulary:
    """Keys of the words that occur at least ``min_count`` times.

    ``listed`` holds the most frequent words, which are broadcast; ``others`` holds any remaining ones with their
    ``count``. ``counts`` is indexed by symbol ID: all rare words combined, end-of-text, then each broadcast word.
    ``rare_words`` is the number of distinct rare words.
    """

    listed: np.ndarray
    others: DataFrame | None
    counts: np.ndarray
    rare_words: int


@dataclass(frozen=True)
class ShardLayout:
    """The shard count (``shards``), hot context keys (``trunk``) and number of shards per hot context (``spread``)."""

    shards: int
    trunk: np.ndarray
    spread: np.ndarray

    def in_trunk(self, contexts: np.ndarray) -> np.ndarray:
        return pd.Index(self.trunk).get_indexer(contexts) >= 0

    def shards_of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's shard ID. N-grams that share a non-hot context are assigned to the same shard."""
        branch_keys = hash_pairs(np.full_like(ngrams[0], _ROOT), ngrams[0])
        shard_ids = branch_keys % self.shards
        trunk_idx = pd.Index(self.trunk).get_indexer(branch_keys)
        hot_idx = np.flatnonzero(trunk_idx >= 0)
        salt_keys = branch_keys[hot_idx]
        symbols = ngrams[-1, hot_idx]
        for older_words in ngrams[1:, hot_idx]:
            extended_keys = hash_pairs(
                salt_keys, np.where(older_words == _RARE, symbols, older_words)
            )
            salt_keys = np.where(self.in_trunk(salt_keys), extended_keys, salt_keys)
        shard_ids[hot_idx] = (
            shard_ids[hot_idx] + salt_keys % self.spread[trunk_idx[hot_idx]]
        ) % self.shards
        return shard_ids


@dataclass(frozen=True)
class SuffixTree:
    """A fitted probabilistic suffix tree.

    ``contexts`` has one row per candidate: its ``context`` key, ``depth``, ``parent``, ``occurrences``,
    ``divergence``, mixing ``weight`` (0 unless retained) and ``shard`` (null for hot contexts). ``words`` has the
    ``count`` per word ``key``, and ``grams`` has one blob of n-gram counts per shard. ``shared`` has the global
    ``count`` of each ``key`` that spans shards: hot contexts, their transitions and non-broadcast symbols.
    """

    tokens: int
    distinct_tokens: int
    max_depth: int
    alphabet: Vocabulary
    layout: ShardLayout
    contexts: DataFrame
    words: DataFrame
    grams: DataFrame
    shared: DataFrame


def fit_suffix_tree(
    docs: DataFrame,
    max_depth: int = 3,
    min_count: int = 8,
    min_divergence: float = 0.01,
    text: str = "text",
    broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> SuffixTree:
    """Fit a suffix tree on all tokens in ``docs``, without deduplicating rows.

    Tokens are ASCII-lowercased words plus one end-of-text token per text; a null or empty text has only that token.
    Every context with at least ``min_count`` occurrences is evaluated, regardless of corpus size; see
    ``_evaluate_candidates``.
    """
    spark = docs.sparkSession
    texts_df = docs.select(to_utf8(text).alias("text"))
    with short_lived_shuffles(spark), _limit_arrow_batch_size(spark):
        totals = struct(
            coalesce(F.sum("count"), lit(0)).alias("all"), count("*").alias("distinct")
        )
        word_counts_df, (tokens, distinct_tokens) = materialize_with_metric(
            _count_words(texts_df), totals
        )
        vocab = _build_vocabulary(word_counts_df, min_count, broadcast_entries)
        texts_df, symbol_index_bc = _with_non_broadcast_words(
            texts_df, vocab
        ), _broadcast_symbols(texts_df, vocab)
        layout = _plan_shard_layout(texts_df, symbol_index_bc, tokens, max_depth)
        ngrams_df = materialize(
            _count_ngrams(texts_df, symbol_index_bc, layout, max_depth, min_count)
        )
        release_materialized(texts_df)

        partial_counts_df = materialize(
            _find_shared_keys(ngrams_df, ["shard"], layout, max_depth)
        )
        shared_df = _sum_counts(partial_counts_df.where("key >= 0"), "key")
        shared_df = materialize(
            shared_df if vocab.others is None else shared_df.unionByName(vocab.others)
        )
        global_counts_df = partial_counts_df.drop("count").join(shared_df, "key")
        stats_df = _compute_context_stats(
            ngrams_df, global_counts_df, vocab, layout, tokens, max_depth
        )
        contexts_df = materialize(
            _evaluate_candidates(
                stats_df.where(col("occurrences") >= min_count), min_divergence
            )
        )
        release_materialized(partial_counts_df)
    return SuffixTree(
        tokens,
        distinct_tokens,
        max_depth,
        vocab,
        layout,
        contexts_df,
        word_counts_df,
        ngrams_df,
        shared_df,
    )


def score_texts(
    model: SuffixTree,
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Return one row per input row with ``key``, ``n_tokens``, ``n_known``, and the text's log10 probability under
    the root unigram model (``base_score``) and under the full tree (``score``).

    The ``broadcast_entries`` most frequent broadcast words are looked up map-side; the rest are resolved by a join.
    Unknown words share one add-one count. A model fitted on an empty corpus scores 0. Null and duplicate keys are
    passed through unchanged.
    """
    with short_lived_shuffles(docs.sparkSession), _limit_arrow_batch_size(
        docs.sparkSession
    ):
        texts_df = _with_non_broadcast_words(
            docs.select(col(key).alias("id"), to_utf8(text).alias("text")),
            model.alphabet,
        )
        partial_df = _compute_partial_scores(model, texts_df, broadcast_entries)
        partial_df = materialize(
            partial_df.withColumn("row", monotonically_increasing_id())
        )
        release_materialized(texts_df)
        context_gain_dfs = _compute_context_gains(
            model, partial_df.select("row", inline("parcels"))
        )
        joined_df = partial_df.select("row", explode("rest").alias("key")).join(
            model.words, "key"
        )
        joined_df = joined_df.select(
            "row", lit(1).alias("n_known"), log10(col("count") + 1).alias("word_gain")
        )
        map_side_df = partial_df.select(
            "row", "n_known", "word_gain", lit(0.0).alias("context_gain")
        )
        sum_exprs = (
            F.sum(name).alias(name) for name in ("n_known", "word_gain", "context_gain")
        )
        totals_df = (
            union_all([map_side_df, joined_df, *context_gain_dfs])
            .groupBy("row")
            .agg(*sum_exprs)
        )
        totals_df = materialize(
            partial_df.select("row", "id", "n_tokens").join(totals_df, "row")
        )
        release_materialized(partial_df, *context_gain_dfs)
    base_score = col("word_gain") - col("n_tokens") * math.log10(
        model.tokens + model.distinct_tokens + 1
    )
    return totals_df.select(
        col("id").alias(key),
        "n_tokens",
        "n_known",
        base_score.alias("base_score"),
        (base_score + col("context_gain")).alias("score"),
    )


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the Arrow batch size at ``_BLOCK_BYTES``.

    Spark's default batches hold up to 64 MB, and each task keeps two copies off-heap and a third in its Python worker.
    """
    previous_limit = spark.conf.get(_ARROW_BATCH_BYTES_CONF)
    limit = f"{_BLOCK_BYTES}b"
    # Only the call that changes the setting restores it, so concurrent calls cannot leave it modified.
    if previous_limit == limit:
        yield
        return
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, limit)
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, previous_limit)


def _count_words(texts_df: DataFrame) -> DataFrame:
    """Count word occurrences, pre-aggregating a few blocks at a time so frequent words do not become hot keys."""

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = iter_text_blocks(
            chain.from_iterable(iter_values(batch["text"]) for batch in batches),
            _BLOCK_BYTES,
        )
        block_counts = (
            np.unique(_hash_tokens(block)[0], return_counts=True) for block in blocks
        )
        for first in block_counts:
            _, keys, counts = _sum_by_key(
                *np.hstack(
                    [first, *islice(block_counts, _COUNTING_BYTES // _BLOCK_BYTES - 1)]
                )
            )
            yield pa.record_batch({"key": keys, "count": counts})

    return _sum_counts(texts_df.mapInArrow(count_blocks, "key long, count long"), "key")


def _sum_counts(partial_counts_df: DataFrame, *keys: str) -> DataFrame:
    return (
        partial_counts_df.repartition(*keys)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"))
    )


def _build_vocabulary(
    word_counts_df: DataFrame, min_count: int, broadcast_entries: int
) -> Vocabulary:
    """Build the vocabulary, selecting up to ``broadcast_entries`` of the most frequent words for broadcast.

    Words with equal counts always fall on the same side of the cutoff.
    """
    is_end = col("key") == _END_KEY
    histogram = (
        word_counts_df.groupBy(is_end, "count")
        .agg(count("*"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    end_mask, counts, bin_sizes = (column.to_numpy() for column in histogram.columns)
    is_rare = ~end_mask & (counts < min_count)
    is_frequent = ~end_mask & (counts >= min_count)
    overflow_counts = counts[is_frequent][
        np.cumsum(bin_sizes[is_frequent]) > broadcast_entries
    ]
    frequent_df = word_counts_df.where(~is_end & (col("count") >= min_count))
    is_broadcast = col("count") > int(overflow_counts.max(initial=0))
    broadcast_words = (
        frequent_df.where(is_broadcast)
        .toArrow()
        .sort_by([("count", "descending"), ("key", "ascending")])
    )
    return Vocabulary(
        broadcast_words["key"].to_numpy(),
        materialize(frequent_df.where(~is_broadcast)) if len(overflow_counts) else None,
        np.append(
            [counts[is_rare] @ bin_sizes[is_rare], counts[end_mask].sum()],
            broadcast_words["count"].to_numpy(),
        ),
        int(bin_sizes[is_rare].sum()),
    )


def _broadcast_symbols(texts_df: DataFrame, vocab: Vocabulary) -> Broadcast:
    """Broadcast an index of word keys in symbol ID order, starting at symbol 1 (end-of-text)."""
    return texts_df.sparkSession.sparkContext.broadcast(
        pd.Index(np.append(_END_KEY, vocab.listed))
    )


def _with_non_broadcast_words(texts_df: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Add ``unlisted``: the keys of each text's words that are in the vocabulary but are not broadcast."""
    if vocab.others is None:
        return texts_df.withColumn("unlisted", array().cast("array<long>"))
    bloom_filter_bc = texts_df.sparkSession.sparkContext.broadcast(
        BloomFilter.of(vocab.others, "key")
    )

    @arrow_udf("array<long>")
    def find_candidate_keys(texts: pa.Array) -> pa.Array:
        candidates = []
        for block in iter_text_blocks(iter_values(texts), _BLOCK_BYTES):
            word_keys, lengths = _hash_tokens(block)
            is_hit = bloom_filter_bc.value.may_hold(word_keys)
            text_idx = np.repeat(np.arange(len(block)), lengths)
            candidates.append(
                to_list_array(
                    word_keys[is_hit],
                    np.bincount(text_idx[is_hit], minlength=len(block)),
                )
            )
        return pa.concat_arrays(candidates)

    with short_lived_shuffles(texts_df.sparkSession):
        indexed_df = materialize(
            texts_df.withColumn("row", monotonically_increasing_id())
        )
        candidates_df = indexed_df.select(
            "row", explode(array_distinct(find_candidate_keys("text"))).alias("key")
        )
        matched_df = (
            candidates_df.join(vocab.others, "key")
            .groupBy("row")
            .agg(collect_list("key").alias("unlisted"))
        )
        result_df = materialize(indexed_df.join(matched_df, "row", "left").drop("row"))
    release_materialized(indexed_df)
    return result_df


def _plan_shard_layout(
    texts_df: DataFrame, symbol_index_bc: Broadcast, tokens: int, max_depth: int
) -> ShardLayout:
    """Plan shards of bounded size, marking as hot every context that would fill more than half a shard.

    Each block reports only the contexts that would fill a quarter of a shard if extrapolated to the whole corpus, so
    any context is undercounted by less than a quarter of a shard.
    """
    num_shards = max(
        math.ceil(tokens / _SHARD_TOKENS),
        _MIN_SHARDS_PER_TASK * get_shuffle_partitions(texts_df.sparkSession),
    )
    quarter_shards = 4 * num_shards

    def count_hot_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for symbols in _iter_symbol_blocks(batches, symbol_index_bc.value):
            may_be_hot = np.bincount(symbols.clip(_RARE)) * quarter_shards >= len(
                symbols
            )
            _, ngrams = _extract_ngrams(
                symbols * may_be_hot.take(symbols, mode="clip"), max_depth
            )
            idx = np.arange(ngrams.shape[1])
            contexts = np.full_like(ngrams[0], _ROOT)
            for words in ngrams[:-1]:
                has_context = words[idx] != _RARE
                idx, contexts = idx[has_context], hash_pairs(
                    contexts[has_context], words[idx[has_context]]
                )
                context_idx, keys, counts = _sum_by_key(contexts)
                is_hot = counts * quarter_shards >= len(symbols)
                yield pa.record_batch({"key": keys[is_hot], "count": counts[is_hot]})
                idx = idx[is_hot[context_idx]]
                contexts = contexts[is_hot[context_idx]]

    hot_counts_df = _sum_counts(
        texts_df.mapInArrow(count_hot_contexts, "key long, count long"), "key"
    )
    spread_df = hot_counts_df.select(
        "key", ceil(col("count") / max(tokens, 1) * quarter_shards).alias("spread")
    )
    return ShardLayout(
        num_shards,
        *(
            column.to_numpy()
            for column in spread_df.where("spread > 1").toArrow().columns
        ),
    )


def _count_ngrams(
    texts_df: DataFrame,
    symbol_index_bc: Broadcast,
    layout: ShardLayout,
    max_depth: int,
    min_count: int,
) -> DataFrame:
    """Return one blob of n-gram counts per shard, with each history truncated to its longest candidate context."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for symbols in _iter_symbol_blocks(batches, symbol_index_bc.value):
            records = np.pad(
                _extract_ngrams(symbols, max_depth)[1],
                ((0, 1), (0, 0)),
                constant_values=1,
            )
            yield encode_shard_blobs(
                records, _apply_in_slices(layout.shards_of, records[:-1]), summed=True
            )

    def prune_contexts(ngrams: np.ndarray, counts: np.ndarray) -> None:
        for words, (idx, contexts) in zip(
            ngrams, _iter_context_keys(ngrams), strict=False
        ):
            context_idx, keys, occurrences = _sum_by_key(contexts, counts[idx])
            words[
                idx[((occurrences < min_count) & ~layout.in_trunk(keys))[context_idx]]
            ] = _RARE
        _truncate_at_rare_words(ngrams)

    def aggregate_shard(parcels: pa.Table) -> pa.Table:
        records = decode_shard_blobs(iter_values(parcels["packed"]), max_depth + 2)
        prune_contexts(records[:-1], records[-1])
        return pa.table(
            encode_shard_blobs(
                records,
                np.full(records.shape[1], parcels["shard"][0].as_py()),
                summed=True,
            )
        )

    return (
        _repartition_by_keys(
            texts_df.mapInArrow(encode_blocks, SHARD_BLOB_DDL), "shard"
        )
        .groupBy("shard")
        .applyInArrow(aggregate_shard, SHARD_BLOB_DDL)
    )


def _repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit count to prevent coalescing: blobs cost more to process than their size suggests."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def _find_shared_keys(
    parcels: DataFrame, group_cols: list[str], layout: ShardLayout, max_depth: int
) -> DataFrame:
    """Return each ``key`` of ``SuffixTree.shared`` referenced by a group's n-grams.

    If the blobs hold n-gram counts, ``count`` is the group's partial count for that key.
    """

    def count_slice(blob_slice: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ngrams, counts = _decode_ngrams(blob_slice, max_depth)
        symbols = ngrams[-1]
        idx = np.arange(len(counts))
        contexts = np.full_like(counts, _ROOT)
        keys = [symbols[symbols < 0]]
        partial_counts = [counts[symbols < 0]]
        for words in ngrams[:-1]:
            contexts = hash_pairs(contexts, words[idx])
            is_hot = layout.in_trunk(contexts)
            idx, contexts = idx[is_hot], contexts[is_hot]
            keys += [contexts, _transition_keys(contexts, symbols[idx])]
            partial_counts += [counts[idx]] * 2
        return _sum_by_key(np.concatenate(keys), np.concatenate(partial_counts))[1:]

    def count_group(group: pa.Table) -> pa.Table:
        _, keys, counts = _sum_by_key(
            *np.hstack(
                [count_slice(blob_slice) for blob_slice in _iter_blob_slices(group)]
            )
        )
        group_values = {
            name: np.full_like(keys, group[name][0].as_py()) for name in group_cols
        }
        return pa.table({**group_values, "key": keys, "count": counts})

    schema = ", ".join(f"{name} long" for name in [*group_cols, "key", "count"])
    return (
        _repartition_by_keys(parcels, *group_cols)
        .groupBy(*group_cols)
        .applyInArrow(count_group, schema)
    )


def _compute_context_stats(
    ngrams_df: DataFrame,
    global_counts_df: DataFrame,
    vocab: Vocabulary,
    layout: ShardLayout,
    tokens: int,
    max_depth: int,
) -> DataFrame:
    """Compute context statistics per shard.

    ``beyond`` holds, for each mixing weight, the divergence that the shard's repeated transitions add to the
    singleton baseline; see ``_evaluate_candidates``.
    """
    symbol_counts_bc = ngrams_df.sparkSession.sparkContext.broadcast(vocab.counts)

    def compute_shard_stats(parcels: pa.Table, global_counts: pa.Table) -> pa.Table:
        (ngrams, counts), lookup, levels = (
            _decode_ngrams(parcels, max_depth),
            _ShardLookup(global_counts),
            [],
        )
        symbols = ngrams[-1]
        shard = parcels["shard"][0].as_py()
        ngram_parents = np.full(len(symbols), _ROOT)
        parent_probs = (lookup.of_symbols(symbols, symbol_counts_bc.value) - 1) / (
            tokens - 1
        )
        for depth, (idx, contexts) in enumerate(_iter_context_keys(ngrams), 1):
            context_idx, keys, occurrences = _sum_by_key(contexts, counts[idx])
            transition_idx, transitions, transition_counts = _sum_by_key(
                _transition_keys(contexts, symbols[idx]), counts[idx]
            )
            occurrences, transition_counts = (
                lookup.counts(keys, occurrences),
                lookup.counts(transitions, transition_counts)[transition_idx],
            )
            parent_keys = np.empty_like(keys)
            parent_keys[context_idx], ngram_parents[idx] = ngram_parents[idx], contexts
            idx, context_idx, transition_counts = (
                arr[transition_counts > 1]
                for arr in (idx, context_idx, transition_counts)
            )
            probs, rel_freqs = (transition_counts - 1) / (
                occurrences[context_idx] - 1
            ), counts[idx] / occurrences[context_idx]
            lift, parent_probs[idx] = probs / parent_probs[idx], probs
            sums = [
                np.bincount(
                    context_idx, rel_freqs * np.log1p(lift * w / (1 - w)), len(keys)
                )
                for w in MIXING_WEIGHTS
            ]
            level = {
                "context": keys,
                "parent": parent_keys,
                "depth": np.full(len(keys), depth, np.int32),
                "occurrences": occurrences,
                "shard": pa.array(
                    np.full_like(keys, shard), mask=layout.in_trunk(keys)
                ),
                "beyond": to_list_array(
                    np.column_stack(sums).ravel().astype(float),
                    np.full(len(keys), len(sums)),
                ),
            }
            levels.append(pa.table(level))
        return pa.concat_tables(levels)

    schema = "context long, parent long, depth int, occurrences long, shard long, beyond array<double>"
    grouped_ngrams, grouped_counts = (
        _repartition_by_keys(df, "shard").groupBy("shard")
        for df in (ngrams_df, global_counts_df)
    )
    return grouped_ngrams.cogroup(grouped_counts).applyInArrow(
        compute_shard_stats, schema
    )


def _evaluate_candidates(stats_df: DataFrame, min_divergence: float) -> DataFrame:
    """Compute the ``divergence`` and mixing ``weight`` of each candidate context.

    The Kullback-Leibler divergence of a context from its parent is estimated from leave-one-out counts; otherwise
    every sparse context would appear to diverge. The mixing weight with the highest estimate is chosen. The context is
    retained if that estimate is at least ``min_divergence`` nats and its total over all occurrences is at least
    ``ln(occurrences)``, as in the Bayesian information criterion.

    A singleton transition has a leave-one-out count of zero and contributes ``ln(1 - weight)`` regardless of the parent
    distribution. The estimate uses that as a baseline and sums only the excess contributed by repeated transitions.
    """

    def evaluate_weight(index: int, weight: float) -> Column:
        divergence = F.round(math.log(1 - weight) + F.sum(col("beyond")[index]), 9)
        return struct(divergence.alias("divergence"), lit(weight).alias("weight"))

    best = greatest(
        *(evaluate_weight(index, weight) for index, weight in enumerate(MIXING_WEIGHTS))
    )
    group_cols = ["context", "parent", "depth", "occurrences", "shard"]
    evaluated_df = stats_df.groupBy(*group_cols).agg(best.alias("best"))
    threshold = greatest(lit(min_divergence), ln("occurrences") / col("occurrences"))
    weight = when(col("best.divergence") >= threshold, col("best.weight")).otherwise(
        0.0
    )
    return evaluated_df.select(*group_cols, "best.divergence", weight.alias("weight"))


def _compute_partial_scores(
    model: SuffixTree, texts_df: DataFrame, broadcast_entries: int
) -> DataFrame:
    """Score each text's broadcast words map-side, and collect the remaining word keys in ``rest`` for a later join.

    The first row of each block holds the block's n-gram blobs in ``parcels``, with each n-gram tagged by the row offset
    of its text. An n-gram is truncated to its longest possibly retained context, or dropped if it has none.
    """
    sc = texts_df.sparkSession.sparkContext
    layout = model.layout
    max_depth = model.max_depth
    symbol_index_bc = _broadcast_symbols(texts_df, model.alphabet)
    symbol_gains_bc = sc.broadcast(np.log10(model.alphabet.counts + 1))
    retained_filter_bc = sc.broadcast(
        BloomFilter.of(model.contexts.where("weight > 0"), "context")
    )

    def find_context_depths(ngrams: np.ndarray) -> np.ndarray:
        depths = np.zeros(ngrams.shape[1], np.int32)
        for depth, (idx, contexts) in enumerate(_iter_context_keys(ngrams), 1):
            depths[idx[retained_filter_bc.value.may_hold(contexts)]] = depth
        return depths

    def build_query_ngrams(
        symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        positions, ngrams = _extract_ngrams(symbols, max_depth)
        depths = _apply_in_slices(find_context_depths, ngrams)
        ngrams[:-1] *= np.arange(max_depth)[:, None] < depths
        ngrams = np.vstack(
            [
                ngrams,
                np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)[positions],
            ]
        )
        ngrams = ngrams.compress(depths > 0, axis=1)
        return ngrams, _apply_in_slices(layout.shards_of, ngrams[:-1])

    def score_block(
        word_keys: np.ndarray, symbols: np.ndarray, lengths: np.ndarray
    ) -> pa.StructArray:
        blobs = encode_shard_blobs(
            *build_query_ngrams(symbols, lengths)
        ).to_struct_array()
        starts = run_offsets(lengths)
        is_broadcast = (symbols >= _END) & (symbols <= _END + broadcast_entries)
        gains = symbol_gains_bc.value.take(symbols, mode="clip") * is_broadcast
        columns = {
            "n_tokens": lengths,
            "n_known": np.add.reduceat(gains > 0, starts),
            "word_gain": np.add.reduceat(gains, starts),
            "rest": to_list_array(
                word_keys[~is_broadcast], np.add.reduceat(~is_broadcast, starts)
            ),
            "parcels": to_list_array(blobs, [len(blobs)] + [0] * (len(lengths) - 1)),
        }
        return pa.record_batch(columns).to_struct_array()

    @arrow_udf(
        f"n_tokens long, n_known long, word_gain double, rest array<long>, parcels array<struct<{SHARD_BLOB_DDL}>>"
    )
    def score_batch(texts: pa.Array, non_broadcast_keys: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                score_block(*block)
                for block in _encode_text_blocks(
                    texts, symbol_index_bc.value, non_broadcast_keys
                )
            ]
        )

    return texts_df.select("id", score_batch("text", "unlisted").alias("part")).select(
        "id", "part.*"
    )


def _compute_context_gains(model: SuffixTree, parcels: DataFrame) -> list[DataFrame]:
    """Return materialized partial sums of ``context_gain`` per ``row``: the log10 likelihood ratio of tree to root.

    Shards with many query n-grams are salted: their model data is replicated for each salt value (``lane``), and their
    query blobs are split between the replicas. Each blob yields one sum per text, so there are never more sums than
    n-grams.
    """
    symbol_counts_bc = parcels.sparkSession.sparkContext.broadcast(
        model.alphabet.counts
    )
    max_depth = model.max_depth
    num_rare_words = model.alphabet.rare_words
    smoothed_total = model.tokens + model.distinct_tokens + 1

    def iter_transition_lookups(model_blobs: pa.Table) -> Iterator[_ShardLookup]:
        ngrams, counts = _decode_ngrams(model_blobs, max_depth)
        for idx, contexts in _iter_context_keys(ngrams):
            _, keys, transition_counts = _sum_by_key(
                _transition_keys(contexts, ngrams[-1, idx]), counts[idx]
            )
            yield _ShardLookup(pa.table({"key": keys, "count": transition_counts}))

    def compute_gains(
        ngrams: np.ndarray, lookup: _ShardLookup, transition_lookups: list[_ShardLookup]
    ) -> np.ndarray:
        symbols = ngrams[-1]
        root_probs = (
            lookup.of_symbols(symbols, symbol_counts_bc.value)
            + 1
            + num_rare_words * (symbols == _RARE)
        ) / smoothed_total
        probs = root_probs.copy()
        for (idx, contexts), transition_lookup in zip(
            _iter_context_keys(ngrams), transition_lookups, strict=True
        ):
            keys = _transition_keys(contexts, symbols[idx])
            lookup_idx = lookup.keys.get_indexer(contexts)
            transition_counts = lookup.counts(keys, transition_lookup.counts(keys, 0))
            weight = lookup.column("weight", 0)[lookup_idx]
            occurrences = lookup.column("count", 1)[lookup_idx]
            probs[idx] = (
                weight * transition_counts / occurrences + (1 - weight) * probs[idx]
            )
        return np.log10(probs / root_probs)

    def score_slice(
        query_blobs: pa.Table,
        lookup: _ShardLookup,
        transition_lookups: list[_ShardLookup],
    ) -> pa.Table:
        (ngrams, offsets), record_counts = (
            _decode_ngrams(query_blobs, max_depth),
            query_blobs["records"].to_numpy(),
        )
        text_idx, row_ids = pd.factorize(
            np.repeat(query_blobs["row"].to_numpy(), record_counts) + offsets
        )
        gains = np.bincount(
            text_idx,
            _apply_in_slices(compute_gains, ngrams, lookup, transition_lookups),
        ).astype(float)
        text_counts = np.diff(text_idx[run_offsets(record_counts)], append=len(row_ids))
        return pa.table(
            {
                "block": query_blobs["row"],
                "rows": to_list_array(row_ids, text_counts),
                "gains": to_list_array(gains, text_counts),
            }
        )

    def score_salted_shard(blobs: pa.Table, lookup_rows: pa.Table) -> pa.Table:
        query_blobs = blobs.filter(blobs["row"].is_valid())
        lookup = _ShardLookup(lookup_rows)
        transition_lookups = list(
            iter_transition_lookups(blobs.filter(blobs["row"].is_null()))
        )
        return pa.concat_tables(
            score_slice(blob_slice, lookup, transition_lookups)
            for blob_slice in _iter_blob_slices(query_blobs)
        )

    def sum_block_gains(partial_gains: pa.Table) -> pa.Table:
        row_ids, gains = (
            partial_gains[name].combine_chunks().flatten().to_numpy()
            for name in ("rows", "gains")
        )
        sums = np.bincount(row_ids - row_ids.min(), gains)
        return pa.table(
            {"row": row_ids.min() + np.arange(len(sums)), "context_gain": sums}
        )

    shard_sizes_df = parcels.groupBy("shard").agg(F.sum("records").alias("grams"))
    shard_sizes_df, total_ngrams = materialize_with_metric(
        shard_sizes_df, zeroifnull(F.sum("grams"))
    )
    num_waves = min(math.ceil(total_ngrams / _WAVE_GRAMS), _MAX_WAVES)
    gain_dfs = []
    retained_df = model.contexts.where("weight > 0").selectExpr(
        "shard", "context key", "occurrences count", "weight"
    )
    hot_weights_df = broadcast(
        retained_df.where("shard IS NULL").select("key", "weight")
    )
    all_salts = explode(sequence(lit(0), col("lanes") - 1))
    for wave in range(num_waves):
        salt_counts_df = shard_sizes_df.select(
            "shard", ceil(col("grams") / (2 * _SHARD_TOKENS)).alias("lanes")
        )
        salt_counts_df = broadcast(
            salt_counts_df.where(col("shard") % num_waves == wave)
        )
        queries_df = (
            parcels.join(salt_counts_df, "shard")
            .withColumn("lane", pmod(xxhash64("row"), "lanes"))
            .drop("lanes")
        )
        model_ngrams_df, contexts_df = (
            df.join(salt_counts_df, "shard").withColumn("lane", all_salts).drop("lanes")
            for df in (model.grams, retained_df)
        )
        shared_df = (
            _find_shared_keys(queries_df, ["shard", "lane"], model.layout, max_depth)
            .drop("count")
            .join(model.shared, "key")
        )
        lookup_rows = contexts_df.unionByName(
            shared_df.join(hot_weights_df, "key", "left").withColumn(
                "weight", zeroifnull("weight")
            )
        )
        blobs, lookup_rows = (
            _repartition_by_keys(df.toDF(*df.columns), "shard", "lane").groupBy(
                "shard", "lane"
            )
            for df in (union_all([queries_df, model_ngrams_df]), lookup_rows)
        )
        partial_gains_df = blobs.cogroup(lookup_rows).applyInArrow(
            score_salted_shard, "block long, rows array<long>, gains array<double>"
        )
        gain_dfs.append(
            materialize(
                partial_gains_df.groupBy("block").applyInArrow(
                    sum_block_gains, "row long, context_gain double"
                )
            )
        )
    release_materialized(shard_sizes_df)
    return gain_dfs


class _ShardLookup:
    """In-memory lookup table of one shard's model rows, indexed by ``key``."""

    def __init__(self, rows: pa.Table):
        self.rows = rows
        self.keys = pd.Index(rows["key"].to_numpy())

    def column(self, name: str, default: int) -> np.ndarray:
        """Return the column's values with ``default`` appended, so a missing key (index -1) resolves to it."""
        return np.append(self.rows[name].to_numpy(), default)

    def counts(self, keys: np.ndarray, default: np.ndarray | int) -> np.ndarray:
        idx = self.keys.get_indexer(keys)
        return np.where(idx >= 0, self.column("count", 0)[idx], default)

    def of_symbols(
        self, symbols: np.ndarray, broadcast_counts: np.ndarray
    ) -> np.ndarray:
        counts = broadcast_counts.take(symbols, mode="clip")
        is_non_broadcast = symbols < 0
        counts[is_non_broadcast] = self.counts(symbols[is_non_broadcast], 0)
        return counts


def _hash_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token keys of all texts and the token count of each text."""
    keys, lengths = [], []
    for block in iter_text_blocks(map(bytes.lower, texts), _HASHING_BYTES):
        hashes, word_counts = split_and_hash_words(block)
        keys.append(
            np.insert(
                hashes.view(np.int64) | np.iinfo(np.int64).min,
                np.cumsum(word_counts),
                _END_KEY,
            )
        )
        lengths.append(word_counts + 1)
    return np.concatenate(keys), np.concatenate(lengths)


def _encode_text_blocks(
    texts: pa.Array, symbol_index: pd.Index, non_broadcast_keys: pa.Array
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the token keys, their symbols and the per-text token counts for each block of texts."""
    non_broadcast = pd.Index(non_broadcast_keys.flatten().unique().to_numpy())
    # Assume a smaller per-row overhead than Arrow batches do, so a full batch does not spill into a tiny second block.
    for block in iter_text_blocks(iter_values(texts), _BLOCK_BYTES, row_bytes=1):
        keys, lengths = _hash_tokens(block)
        symbols = np.add(symbol_index.get_indexer(keys), _END, dtype=np.int32)
        yield keys, (
            np.where(non_broadcast.get_indexer(keys) >= 0, keys, symbols)
            if len(non_broadcast)
            else symbols
        ), lengths


def _extract_ngrams(
    symbols: np.ndarray, max_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions that have a context, and one n-gram column for each: its history (most recent word first),
    then its symbol. Contexts never include end-of-text, so they cannot cross text boundaries.
    """
    ngrams = np.zeros((max_depth + 1, len(symbols)), symbols.dtype)
    ngrams[-1], words = symbols, symbols * (symbols != _END)
    for lag, history in enumerate(ngrams[:-1], 1):
        history[lag:] = words[:-lag]
    positions = np.flatnonzero(ngrams[:-1][:1] != _RARE)
    ngrams = ngrams.take(positions, axis=1)
    _truncate_at_rare_words(ngrams)
    return positions, ngrams


def _truncate_at_rare_words(ngrams: np.ndarray) -> None:
    for newer_words, older_words in zip(ngrams[:-2], ngrams[1:-1], strict=True):
        older_words *= newer_words != _RARE


def _iter_symbol_blocks(
    batches: Iterator[pa.RecordBatch], symbol_index: pd.Index
) -> Iterator[np.ndarray]:
    return (
        symbols
        for batch in batches
        for _, symbols, _ in _encode_text_blocks(
            batch["text"], symbol_index, batch["unlisted"]
        )
    )


def _decode_ngrams(parcels: pa.Table, max_depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode blobs into n-grams and the value stored with each (a count or a row offset)."""
    records = decode_shard_blobs(iter_values(parcels["packed"]), max_depth + 2)
    return records[:-1], records[-1]


def _iter_blob_slices(parcels: pa.Table) -> Iterator[pa.Table]:
    """Yield slices of about ``_SLICE_GRAMS`` n-grams without splitting blobs. Empty input yields one empty slice."""
    boundaries = (
        np.flatnonzero(
            np.diff(run_offsets(parcels["records"].to_numpy()) // _SLICE_GRAMS)
        )
        + 1
    )
    return (
        parcels.slice(start, end - start)
        for start, end in pairwise([0, *boundaries, len(parcels)])
    )


def _apply_in_slices(
    func: Callable[..., np.ndarray], ngrams: np.ndarray, *args: object
) -> np.ndarray:
    """Compute ``func(ngrams, *args)`` in slices of at most ``_SLICE_GRAMS`` n-grams to bound memory usage."""
    slices = np.array_split(ngrams, ngrams.shape[1] // _SLICE_GRAMS + 1, axis=1)
    return np.concatenate([func(ngram_slice, *args) for ngram_slice in slices])


def _iter_context_keys(ngrams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each depth from 1, yield the indices of the n-grams with a context of that length, and the context keys."""
    idx = np.arange(ngrams.shape[1])
    contexts = np.full_like(ngrams[0], _ROOT)
    for words in ngrams[:-1]:
        older_words = words[idx]
        valid_idx = np.flatnonzero(older_words != _RARE)
        idx = idx[valid_idx]
        contexts = hash_pairs(contexts[valid_idx], older_words[valid_idx])
        yield idx, contexts


def _transition_keys(contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Hash (context, next symbol) pairs into keys distinct from those of longer contexts."""
    return hash_pairs(~contexts, symbols)


def _sum_by_key(
    keys: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group by key and return each element's group index, the unique keys and the total count per key."""
    group_idx, unique_keys = pd.factorize(keys)
    return group_idx, unique_keys, np.bincount(group_idx, counts).astype(np.int64)

"""Exact token counts using a two-tier map-side lookup.

The first tier is a fixed-size broadcast hash table holding the token counts of frequent pre-tokens. Misses are encoded
through the worker-local cache. Pre-tokens are never shuffled.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from wardlake.llm.arrays import iter_values, hash_words, iter_text_blocks
from wardlake.llm.columns import to_utf8
from wardlake.llm.tokenizing import (
    BLOCK_BYTES,
    ID_TYPE,
    PretokenCache,
    split_pretokens,
    make_worker_cache_getter,
)

TABLE_SLOTS = 2**20
SAMPLE_SIZE = 8_000
_SAMPLING_TASKS = 8
# Each slot is a 64-bit integer: the top 56 bits of a pre-token's hash, followed by its 8-bit token count.
_COUNT_MASK = np.uint64(0xFF)


def with_token_counts(
    docs: DataFrame,
    tokenizer_path: str,
    text: str = "text",
    table_slots: int = TABLE_SLOTS,
    sampled_docs: int = SAMPLE_SIZE,
) -> DataFrame:
    """Add ``n_tokens``: each full text's token count under the tokenizer at ``tokenizer_path``, without added tokens.

    The lookup table is built from a random sample of about ``sampled_docs`` documents. The sample affects only the hit
    rate, never the result. A special token's string in the text counts as that token. Null or empty texts have a count
    of 0. No rows are dropped.
    """
    get_cache = make_worker_cache_getter(docs.sparkSession, tokenizer_path)
    table_bc = docs.sparkSession.sparkContext.broadcast(
        build_token_count_table(
            docs.select(to_utf8(text)), get_cache, table_slots, sampled_docs
        )
    )

    @arrow_udf("long")
    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        counts = (
            _counts(block, table_bc.value, get_cache())
            for block in iter_text_blocks(iter_values(texts), BLOCK_BYTES)
        )
        return pa.array(np.concatenate([np.empty(0, np.int64), *counts]))

    return docs.withColumn("n_tokens", count_batch_tokens(to_utf8(text)))


def build_token_count_table(
    texts_df: DataFrame,
    get_cache: Callable[[], PretokenCache],
    num_slots: int,
    sampled_docs: int,
) -> np.ndarray:
    """Build the first-tier hash table from the most frequent pre-tokens of each sampling task.

    On a slot collision, the more frequent pre-token is kept.
    """

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freqs = Counter()
        for block in iter_text_blocks(
            chain.from_iterable(iter_values(batch.column(0)) for batch in batches),
            BLOCK_BYTES,
        ):
            pretokens, pretoken_idx, _ = split_pretokens(block)
            freqs.update(
                dict(zip(pretokens, np.bincount(pretoken_idx).tolist(), strict=True))
            )
        frequent = {
            pretoken: freq
            for pretoken, freq in freqs.most_common(num_slots // _SAMPLING_TASKS)
            if freq > 1
        }
        hashes = hash_words(list(frequent))
        token_counts = _count_tokens(list(frequent), get_cache())
        columns = {
            "slot": (hashes % num_slots).view(np.int64),
            "entry": (hashes & ~_COUNT_MASK | token_counts).view(np.int64),
            "times": np.fromiter(frequent.values(), np.int64),
        }
        yield pa.record_batch(columns).filter(pa.array(token_counts <= _COUNT_MASK))

    sample_df = texts_df.sample(
        min(1.0, sampled_docs / max(texts_df.count(), 1)), seed=0
    ).repartition(_SAMPLING_TASKS)
    candidates_pdf = (
        sample_df.mapInArrow(find_candidates, "slot long, entry long, times long")
        .toArrow()
        .to_pandas()
    )
    entries_pdf = (
        candidates_pdf.groupby(["slot", "entry"], as_index=False)
        .sum()
        .sort_values("times")
    )
    entries_pdf = entries_pdf.drop_duplicates("slot", keep="last")
    table = np.zeros(num_slots, np.uint64)
    table[entries_pdf["slot"].to_numpy()] = (
        entries_pdf["entry"].to_numpy().view(np.uint64)
    )
    return table


def _counts(texts: list[bytes], table: np.ndarray, cache: PretokenCache) -> np.ndarray:
    pretokens, pretoken_idx, text_offsets = split_pretokens(texts)
    hashes = hash_words(pretokens)
    entries = table[hashes % len(table)]
    token_counts = (entries & _COUNT_MASK).view(np.int64)
    miss_idx = np.flatnonzero(entries ^ hashes > _COUNT_MASK)
    token_counts[miss_idx] = _count_tokens(
        [pretokens[i] for i in miss_idx.tolist()], cache
    )
    return np.diff(np.append(0, np.cumsum(token_counts[pretoken_idx]))[text_offsets])


def _count_tokens(pretokens: list[bytes], cache: PretokenCache) -> np.ndarray:
    return np.fromiter(map(len, cache.ids_of(pretokens)), np.uint64) // ID_TYPE.itemsize

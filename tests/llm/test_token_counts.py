from pathlib import Path
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import get_executed_plan, collect_rows_by_key
from wardlake.llm.columns import to_utf8
from wardlake.llm.jobs import COUNTING_TOKENIZER, PACKING_TOKENIZER
from wardlake.llm.token_counts import build_token_count_table, with_token_counts
from wardlake.llm.tokenizing import (
    PretokenCache,
    resolve_tokenizer_path,
    make_worker_cache_getter,
)


def definition(name):
    return Path(resolve_tokenizer_path(name).removeprefix("file://")).read_text()


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
def test_small_cache_matches_uncached_token_ids(name):
    fragments = [
        *"aZé×ß1½'.,!<| \n\t\r\xa0\x85\x1c\u180e\u2000\u200b\u3000\u0301\u0338İΣ😀你",
        "  ",
        "'s",
        "<|endoftext|>",
    ]
    cache = PretokenCache(definition(name), capacity=50)
    for rng in map(Random, range(1_000)):
        texts = [
            "".join(rng.choices(fragments, k=length)).encode()
            for length in (25, 0, 1, 25, 25)
        ]
        assert cache.encode(texts) == cache.encode_whole(texts), texts
    assert 25 <= len(cache.known) <= 50
    assert cache.encode([b""]) == [b""]
    assert cache.encode([b"not\xff UTF-8\xc3."]) == cache.encode_whole(
        [b"not\xff UTF-8\xc3."]
    )


@pytest.mark.parametrize(
    "table_slots, sampled_docs", [(2**16, 100), (16, 100), (2**16, 0)]
)
def test_counts_match_reference_tokenizer_for_any_lookup_table(
    spark, table_slots, sampled_docs
):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{'😀' * 200} " * 5,
        *(generate_text(seed, 200) for seed in range(20)),
    ]
    docs_df = documents(spark, texts)
    tokenizer_path = resolve_tokenizer_path(COUNTING_TOKENIZER)
    counts_df = with_token_counts(
        docs_df, tokenizer_path, table_slots=table_slots, sampled_docs=sampled_docs
    )
    tokenizer = Tokenizer.from_str(definition(COUNTING_TOKENIZER))
    expected = {
        doc_id: len(tokenizer.encode(text or "", add_special_tokens=False))
        for doc_id, text in enumerate(texts)
    }
    assert {
        doc_id: row["n_tokens"]
        for doc_id, row in collect_rows_by_key(counts_df, "doc_id").items()
    } == expected
    assert "Exchange" not in get_executed_plan(counts_df)


def test_lookup_table_contains_repeated_pretokens(spark):
    get_cache = make_worker_cache_getter(
        spark, resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    table = build_token_count_table(
        documents(spark, ["once the the of of"]).select(to_utf8("text")),
        get_cache,
        2**12,
        10,
    )
    assert np.count_nonzero(table) == 2


def test_rejects_context_dependent_tokenizer(spark, tmp_path):
    tokenizer = Tokenizer.from_str(definition(COUNTING_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixing.json"))
    with pytest.raises(ValueError, match="on its own"):
        make_worker_cache_getter(spark, tmp_path / "prefixing.json")

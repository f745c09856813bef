"""Tokenization with a per-worker cache of pre-tokens.

A BPE tokenizer first splits text into pre-tokens, roughly words, and never merges across them. Since most pre-tokens
in a corpus are repeats, each Python worker encodes them once with the ``tokenizers`` library and caches the ids.
"""

import os
import re
import struct
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wardlake.sources.storage import Folder

ID_TYPE = np.dtype("<u4")
BLOCK_BYTES = 2**21
MAX_CACHED_PRETOKENS = 1_300_000
_MAX_CACHED_LENGTH = 48

_SPACES, _STOPS = b" \t\n\x0b\x0c\r", b".,;:!?"
_IS_BOUNDARY_BYTE = bytes(byte in _SPACES + _STOPS for byte in range(256))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = list(b"\x80\x81\x9a\xc2")
# The UTF-8 lead byte of accented Latin-1 letters, and the continuation bytes of the two math signs in that range.
_LATIN_MARK = 0xC3
_LATIN_SIGNS = list(b"\x97\xb7")
_LETTERS = "".join(filter(str.isalpha, map(chr, (*range(0x80), *range(0xC0, 0x100)))))
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")
_PROBE_TEXT = (
    "It's  12345 naïve café, (cut)...\n\n  and\tjoined: 你好 again!\r\n x.y   End.\n"
)


def split_pretokens(
    texts: Sequence[bytes],
) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Split texts into dictionary-encoded pre-tokens and return the dictionary, indices and per-text offsets.

    Splits only where the tokenizer would under any Unicode version: at the start of whitespace, between a Latin letter
    and punctuation, and between a single line feed and a letter. Any remaining splits are left to the library.
    """
    buffer = b"".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    data = np.frombuffer(buffer, np.uint8)
    candidates = np.flatnonzero(
        np.frombuffer(buffer.translate(_IS_BOUNDARY_BYTE), bool)
    )
    prev = data.take(candidates - 1, mode="clip")
    second_prev = data.take(candidates - 2, mode="clip")
    follows_word = np.where(
        prev < 0x80, prev > 0x20, ~np.isin(second_prev, _UNICODE_SPACE_BYTES)
    )
    follows_accent = (
        (second_prev == _LATIN_MARK) & (prev >> 6 == 2) & ~np.isin(prev, _LATIN_SIGNS)
    )
    follows_letter = ((prev | 0x20) - ord("a") < 26) | follows_accent

    is_split = np.zeros(len(data) + 1, bool)
    is_split[candidates] = np.where(
        data[candidates] <= 0x20, follows_word, follows_letter
    )
    line_starts = candidates[(data[candidates] == ord("\n")) & follows_word] + 1
    is_split[line_starts] |= (data.take(line_starts, mode="clip") | 0x20) - ord(
        "a"
    ) < 26
    is_split[text_offsets] = True
    splits = np.flatnonzero(is_split)
    pretokens = pa.Array.from_buffers(
        pa.large_binary(), len(splits) - 1, [None, *map(pa.py_buffer, (splits, buffer))]
    )
    encoded = pretokens.dictionary_encode()
    return (
        encoded.dictionary.to_numpy(False).tolist(),
        encoded.indices.to_numpy(),
        np.searchsorted(splits, text_offsets),
    )


class PretokenCache:
    """Encodes text as little-endian uint32 token ids, caching the ids of up to ``capacity`` pre-tokens.

    When full, the cache evicts the most recently added half, since frequent pre-tokens tend to appear first.
    """

    def __init__(self, definition: str, capacity: int = MAX_CACHED_PRETOKENS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merged, self._spelling = self._tokenizer.model.tokenize, _spelling(
            self._tokenizer
        )
        self._capacity = capacity
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        pretokens, indices, offsets = split_pretokens(texts)
        ids = pa.array(self.ids_of(pretokens), pa.binary()).take(indices)
        return pc.binary_join(pa.ListArray.from_arrays(offsets, ids), b"").to_pylist()

    def ids_of(self, pretokens: Sequence[bytes]) -> list[bytes]:
        ids = list(map(self.known.get, pretokens))
        for i in [i for i, cached in enumerate(ids) if cached is None]:
            ids[i] = self._encode_one(pretokens[i])
            if len(pretokens[i]) <= _MAX_CACHED_LENGTH:
                self.known[pretokens[i]] = ids[i]
        if len(self.known) > self._capacity:
            for _ in range(len(self.known) - self._capacity // 2):
                self.known.popitem()
        return ids

    def encode_whole(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode texts with the full tokenizer pipeline, bypassing the cache."""
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [
            struct.pack(f"<{len(encoding)}I", *encoding.ids) for encoding in encodings
        ]

    def _encode_one(self, pretoken: bytes) -> bytes:
        """Encode one pre-token. Plain words go directly to the BPE model, at a fifth of the full pipeline's cost."""
        word = pretoken.decode(errors="replace")
        if not (self._spelling and _PLAIN_WORD.fullmatch(word)):
            return self.encode_whole([pretoken])[0]
        ids = [token.id for token in self._merged(word.translate(self._spelling))]
        return struct.pack(f"<{len(ids)}I", *ids)


def _spelling(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Return a translation table that reproduces the tokenizer's preprocessing of plain words, or None if none can."""

    def preprocess(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(
        _PLAIN_WORD.fullmatch(token.content) for token in added_tokens
    ):
        return None
    char_map = {
        ord(character): "".join(preprocess(character)) for character in f" {_LETTERS}"
    }
    is_equivalent = all(
        preprocess(word) == [word.translate(char_map)]
        for word in (_LETTERS, f" {_LETTERS[::-1]}")
    )
    return char_map if is_equivalent else None


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the local ``TOKENIZER_DIR`` directory."""
    return (
        f"{folder or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"
    )


def make_worker_cache_getter(
    spark: SparkSession, path: str, special_tokens: tuple[str, ...] = ()
) -> Callable[[], PretokenCache]:
    """Return a function that gets the worker-local cache for the tokenizer at ``path``, any URI that Spark can read.

    The vocabulary is broadcast, so executors need no copy of the file. Raises ``ValueError`` if the tokenizer is found
    to merge across pre-tokens or add a prefix space to each one.
    """
    folder, _, name = str(path).rpartition("/")
    tokenizer = Tokenizer.from_str(Folder(spark, folder or ".").read_text(name))
    tokenizer.add_special_tokens(list(special_tokens))
    definition = tokenizer.to_str()
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    probe_cache = PretokenCache(definition)
    texts = [
        _PROBE_TEXT.encode(),
        *(f"a  {token}  b".encode() for token in added_tokens),
    ]
    if probe_cache.encode(texts) != probe_cache.encode_whole(texts):
        raise ValueError(f"{path} does not encode each pre-token on its own")
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_cache() -> PretokenCache:
        # Workers reuse a broadcast value across tasks and release it, along with the cache, once the job is cleaned up.
        if "cache" not in broadcast.value:
            broadcast.value["cache"] = PretokenCache(broadcast.value["definition"])
        return broadcast.value["cache"]

    return get_cache

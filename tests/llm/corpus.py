"""Synthetic test texts and helpers that turn them into DataFrames or Parquet datasets."""

import re
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wardlake.frames import create_local_df

_SYLLABLES = "ba ko ri tem sul an ve dor mi xu pel ga no shi ur lé".split()
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
_EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "It's 12345 NAÏVE İstanbul ΟΔΟΣ e\u0301 😀😀 你好，世界 a\x00b",
    "no\xa0break\u2028line \u3000wide\x85next\x1cfile  \xa0  x",
    "spaces   and \n\n\n lines \r\n\t tabs.  ",
    "<|endoftext|>  <|endoftext|>a<|startoftext|> <|ENDOFTEXT|> don't 'll x's.",
    "x" * 30_000,
    "same line\nsame line\n \n \nsame line \n" * 30,
    generate_text(1, 40_000),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_local_df(spark, enumerate(texts), "doc_id long, text string")


def write_corpus(
    output_dir: Path, texts: Iterable[str | None], vectors: Iterable[list | None] = ()
) -> str:
    """Write the ``documents`` and ``embeddings`` datasets. Documents cycle through three sources and a null source."""
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": ("a", "B", "é", None)[doc_id % 4],
            "n_chars": len(text or ""),
        }
        for doc_id, text in enumerate(texts)
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, _DOCUMENTS_SCHEMA), output_dir / "documents.parquet"
    )
    embeddings = [
        {"vec_id": vec_id, "embedding": vector} for vec_id, vector in enumerate(vectors)
    ]
    pq.write_table(
        pa.Table.from_pylist(embeddings, _EMBEDDINGS_SCHEMA),
        output_dir / "embeddings.parquet",
    )
    return str(output_dir)

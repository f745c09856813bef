"""Integrity checks for stored data: row counts, orphaned foreign keys and content fingerprints."""

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    count,
    count_if,
    explode,
    length,
    lit,
    map_from_arrays,
    octet_length,
    sha2,
    sort_array,
    struct,
    substring,
)

from wardlake.frames import union_all
from wardlake.operators.skew import lookup_join
from wardlake.sources.scratch import materialize

# Child table -> {foreign key column: parent table}.
FOREIGN_KEYS = {
    "encounters": {"patient_id": "patients"},
    "conditions": {"patient_id": "patients", "encounter_id": "encounters"},
    "observations": {"patient_id": "patients", "encounter_id": "encounters"},
    "clinical_procedures": {"patient_id": "patients"},
}
_PREFIX_LENGTH = 3
_HASH_LENGTH = 64
_HASHES_PER_UPDATE = 65_536


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table, including duplicates."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def find_orphan_keys(
    tables: Mapping[str, DataFrame],
    foreign_keys: Mapping[str, Mapping[str, str]] = FOREIGN_KEYS,
) -> DataFrame:
    """Return foreign key values missing from their parent table, with the number of rows that reference each.

    Avoids joins by using one aggregation per parent to count rows by key in the parent and all of its child tables.
    """
    children_by_parent = {}
    for child, parent_by_key in foreign_keys.items():
        for key, parent in parent_by_key.items():
            children_by_parent.setdefault((parent, key), []).append(child)

    def find_orphans(parent: str, key: str, children: list[str]) -> DataFrame:
        keys_df = union_all(
            tables[name]
            .select(lit(index).alias("table"), col(key).alias("missing_key"))
            .dropna()
            for index, name in enumerate([parent, *children])
        )
        parent_count, *child_counts = (
            count_if(col("table") == index) for index in range(1 + len(children))
        )
        counts_by_child = map_from_arrays(lit(children), array(*child_counts))
        return (
            keys_df.groupBy("missing_key")
            .agg(parent_count.alias("in_parent"), counts_by_child.alias("counts"))
            .filter("in_parent = 0")
            .select("missing_key", explode("counts").alias("table_name", "row_count"))
            .filter("row_count > 0")
            .select(
                "table_name", lit(key).alias("key_column"), "missing_key", "row_count"
            )
        )

    return union_all(
        find_orphans(parent, key, children)
        for (parent, key), children in children_by_parent.items()
    )


def compute_object_digests(objects_df: DataFrame) -> DataFrame:
    """Replace ``content`` with its ``byte_count`` and ``sha256``, and count distinct objects per hash as ``copies``.

    Content is hashed map-side so it is never shuffled, and only duplicate hashes are joined back.
    """
    hashed_df = (
        objects_df.filter(col("content").isNotNull())
        .withColumns(
            {
                "byte_count": length("content").cast("bigint"),
                "sha256": sha2("content", 256),
            }
        )
        .drop("content")
        .distinct()
    )
    hashed_df = materialize(hashed_df)
    duplicates_df = (
        hashed_df.groupBy("sha256").agg(count("*").alias("copies")).filter("copies > 1")
    )
    return lookup_join(hashed_df, duplicates_df, ["sha256"]).fillna({"copies": 1})


def compute_table_digest(df: DataFrame) -> DataFrame:
    """Compute a table digest that is independent of row order and file layout.

    Rows are hashed and bucketed by the first three hex digits. Each ``prefix`` gets a digest of its sorted hashes,
    which helps locate differences between two copies. The ``all`` row hashes those digests (at most 4,096).
    Sorted hashes are streamed into the hash function, so a whole bucket never has to fit in memory.
    """
    row_hash = sha2(
        concat(*(_encode_length_prefixed(df[name]) for name in df.columns)), 256
    )
    digests_df = materialize(
        df.select(row_hash.alias("hash"))
        .mapInArrow(_preaggregate_duplicates, "hash string, count bigint")
        .repartition(substring("hash", 1, _PREFIX_LENGTH))
        .sortWithinPartitions("hash")
        .mapInArrow(_digest_prefixes, "prefix string, row_count bigint, digest string")
    )
    sorted_digests = sort_array(collect_list(struct("prefix", "digest")))["digest"]
    total_rows = coalesce(F.sum("row_count"), lit(0))
    return digests_df.union(
        digests_df.agg(
            lit("all"), total_rows, sha2(array_join(sorted_digests, ""), 256)
        )
    )


def compute_content_fingerprint(df: DataFrame) -> str:
    """Return an order-independent fingerprint of the rows. Row hashes are summed to avoid shuffling them."""
    hashed_df = df.select(
        sha2(
            concat(*(_encode_length_prefixed(df[name]) for name in df.columns)), 256
        ).alias("hash")
    )
    hash_parts = (
        conv(substring("hash", start, 14), 16, 10).cast("decimal(28,0)")
        for start in (1, 15, 29)
    )
    return hashlib.sha256(
        repr((df.dtypes, *hashed_df.agg(*map(F.sum, hash_parts)).first())).encode()
    ).hexdigest()


def _encode_length_prefixed(value: Column) -> Column:
    """Encode a value as ``<byte length>:<value>``, or ``-`` for null, so that concatenated values are unambiguous."""
    text = value.cast("string")
    return coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))


def _preaggregate_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate hash counts within each batch so that heavily duplicated rows do not skew the shuffle."""
    for batch in batches:
        yield pa.record_batch(batch["hash"].value_counts().flatten(), ["hash", "count"])


def _digest_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a digest for each prefix, processing hashes in chunks. The partition must be sorted by hash."""
    hashers = defaultdict(hashlib.sha256)
    row_counts = Counter()
    for batch in batches:
        packed = batch["hash"].cast(pa.binary(_HASH_LENGTH))
        hashes = np.frombuffer(
            packed.buffers()[1],
            f"S{_HASH_LENGTH}",
            len(batch),
            packed.offset * _HASH_LENGTH,
        )
        prefix_runs = pc.run_end_encode(
            pc.utf8_slice_codeunits(batch["hash"], 0, _PREFIX_LENGTH)
        )
        cumulative_counts = np.cumsum(batch["count"].to_numpy())
        row_ranges = pairwise(
            [0, *cumulative_counts[prefix_runs.run_ends.to_numpy() - 1].tolist()]
        )
        for prefix, (start, end) in zip(
            prefix_runs.values.to_pylist(), row_ranges, strict=True
        ):
            row_counts[prefix] += end - start
            for chunk_start in range(start, end, _HASHES_PER_UPDATE):
                row_indices = np.arange(
                    chunk_start, min(chunk_start + _HASHES_PER_UPDATE, end)
                )
                hashers[prefix].update(
                    hashes[
                        np.searchsorted(cumulative_counts, row_indices, "right")
                    ].tobytes()
                )
    if hashers:
        hex_digests = [hasher.hexdigest() for hasher in hashers.values()]
        yield pa.record_batch(
            {
                "prefix": list(hashers),
                "row_count": list(row_counts.values()),
                "digest": hex_digests,
            }
        )

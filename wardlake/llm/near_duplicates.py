"""Near-duplicate detection using locality-sensitive hashing (LSH) over DartMinHash signatures.

Two texts share an edge if their signatures match in at least one band and the exact weighted Jaccard similarity of
their shingles meets the threshold. Duplicate classes are the connected components of that graph. The algorithm neither
caps bucket sizes nor enumerates candidate pairs:

1. Collapse exact duplicates into a single node.
2. Group each bucket's nodes into a star around its minimum node ID, the pivot. Compare each star in bounded-size
   tiles, emitting only edges that merge components. A star that fits in one tile is fully resolved. A larger star is
   split across tiles, which keeps the cost linear in its size and still connects large groups of true duplicates.
3. Exactly resolve the buckets of split stars that still span multiple classes. Prune nodes that overlap too little
   with other classes to have an edge, such as those sharing only one passage. Each remaining node shares a tile with
   every remaining node of another class in its bucket.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from wardlake.frames import get_shuffle_partitions
from wardlake.llm.arrays import (
    to_list_array,
    iter_values,
    iter_text_blocks,
    run_offsets,
)
from wardlake.llm.columns import unwrap_rows, to_utf8, wrap_rows
from wardlake.llm.components import connected_components
from wardlake.llm.darts import (
    WeightedSet,
    compute_band_keys,
    compute_signatures,
    weighted_shingles,
)
from wardlake.operators.skew import NARROW_BROADCAST_ROWS, salted_lookup_join
from wardlake.sources.scratch import (
    materialize,
    materialize_with_count,
    release_materialized,
)

_SIGNATURE_BLOCK_BYTES = 2**18
# Per-row overhead added to each text's length, so that blocks of very short texts are also bounded.
_ROW_BYTES = 1024
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Detects near-duplicate texts. With the defaults, LSH misses a pair at the threshold with probability 3e-6.

    Texts are compared by their ``weighted_shingles``, so null, empty and blank texts form one class, and a text
    shorter than a shingle matches only texts with the same words. Keys do not affect matching and may be duplicated or
    null. ``tile_bytes`` and ``broadcast_rows`` affect only the execution plan, not the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_width: int = 5
    tile_bytes: int = 2**19
    broadcast_rows: int = NARROW_BROADCAST_ROWS

    def with_classes(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Add ``class_id`` (the class's minimum key) and ``class_size`` (its row count, including duplicate rows)."""
        classified = self._classed(docs, key, text)
        output_cols = {
            "class_id": coalesce("class_id", "key"),
            "class_size": coalesce("class_size", lit(1)),
        }
        return unwrap_rows(classified, output_cols)

    def deduplicate(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Keep the row with the minimum key (nulls last) in each class. If that row is duplicated, keep one copy."""
        classified = self._classed(docs, key, text)
        is_canonical = col("key").eqNullSafe(col("class_id")) & col("is_kept_text")
        canonical = (
            classified.where(is_canonical)
            .select("row", "digest")
            .dropDuplicates(["digest"])
        )
        return unwrap_rows(
            classified.where("class_size IS NULL")
            .select("row")
            .union(canonical.select("row"))
        )

    def _classed(self, docs: DataFrame, key: str, text: str) -> DataFrame:
        """Return the wrapped rows joined with their class metadata, which is null for single-row classes."""
        rows = wrap_rows(
            docs, key=col(key), text=to_utf8(text), digest=unhex(md5(to_utf8(text)))
        )
        nodes = self._nodes(rows)
        roots = self._roots(nodes, rows)
        members = _with_root(nodes.select("node", "digest", "key", "copies"), roots)
        canonical = F.min(struct(isnull("key"), "key", "digest"))
        classes = members.groupBy("root").agg(
            canonical["key"].alias("class_id"),
            canonical["digest"].alias("kept_digest"),
            F.sum("copies").alias("class_size"),
            count("*").alias("texts"),
        )
        enriched = self._lookup(
            members, materialize(classes.where("class_size > 1")), "root", "texts"
        )
        is_kept_text = (col("digest") == col("kept_digest")).alias("is_kept_text")
        lookup = materialize(
            enriched.select("digest", "copies", "class_id", "class_size", is_kept_text)
        )
        release_materialized(nodes, roots)
        return salted_lookup_join(
            rows.drop("text"),
            lookup,
            ["digest"],
            "copies",
            "key",
            "left",
            self.broadcast_rows,
        )

    def _nodes(self, rows: DataFrame) -> DataFrame:
        """Assign a node ID and LSH buckets to each distinct text. Hashing runs first to avoid shuffling the text."""
        shingle_words = self.shingle_words
        num_bands = self.bands
        num_hashes = self.bands * self.band_width

        @arrow_udf("array<long>")
        def compute_buckets(texts: pa.Array) -> pa.Array:
            blocks = iter_text_blocks(
                iter_values(texts), _SIGNATURE_BLOCK_BYTES, _ROW_BYTES
            )
            shingled_blocks = (
                [weighted_shingles(text, shingle_words) for text in block]
                for block in blocks
            )
            band_keys = [
                compute_band_keys(compute_signatures(sets, num_hashes), num_bands)
                for sets in shingled_blocks
            ]
            return to_list_array(
                np.concatenate(band_keys).ravel(), np.full(len(texts), num_bands)
            )

        hashed = rows.select(
            "digest",
            "key",
            compute_buckets("text").alias("buckets"),
            length("text").alias("bytes"),
        )
        grouped = hashed.groupBy("digest", "buckets", "bytes")
        distinct_texts = grouped.agg(
            F.min("key").alias("key"), count("*").alias("copies")
        )
        return materialize(
            distinct_texts.withColumn("node", monotonically_increasing_id())
        )

    def _roots(self, nodes: DataFrame, rows: DataFrame) -> DataFrame:
        """Map each non-root ``node`` to the ``root`` of its connected component."""
        banded = nodes.select("node", "bytes", explode("buckets").alias("bucket"))
        buckets = banded.groupBy("bucket").agg(
            F.min("node").alias("pivot"), count("*").alias("members")
        )
        buckets = materialize(buckets.where("members > 1"))
        collisions = materialize(
            self._lookup(banded, buckets, "bucket", "members").drop("members")
        )
        stars = materialize(
            collisions.select(col("pivot").alias("group"), "node", "bytes").distinct()
        )

        candidates = materialize(
            nodes.join(stars, "node", "left_semi").select("digest", "node", "copies")
        )
        candidate_rows = salted_lookup_join(
            rows, candidates, ["digest"], "copies", "key", "inner", self.broadcast_rows
        )
        texts = materialize(
            candidate_rows.select("node", "text").dropDuplicates(["node"])
        )

        members = stars.withColumns(
            {"root": col("node"), "is_bulk": col("node") != col("group")}
        )
        block_counts = self._blocks(members)
        roots = connected_components(
            self._links(members, block_counts, texts), self.broadcast_rows
        )
        split_stars = block_counts.where("bulk_blocks > 1").select(
            col("group").alias("pivot"), "members"
        )
        if not split_stars.isEmpty():
            roots = self._settled(
                self._lookup(collisions, split_stars, "pivot", "members"), roots, texts
            )
        release_materialized(
            buckets, collisions, stars, candidates, texts, block_counts
        )
        return roots

    def _settled(
        self, collisions: DataFrame, roots: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Return ``roots`` updated with any remaining cross-class edges in the given buckets."""
        members = _with_root(
            collisions.select(col("bucket").alias("group"), "node", "bytes"), roots
        )
        mixed, num_mixed = self._in_mixed_groups(members)
        if num_mixed:
            candidates = self._suspects(
                mixed.select("node", "root").distinct().join(texts, "node")
            )
            mixed, num_mixed = self._in_mixed_groups(
                mixed.join(candidates, "node", "left_semi")
            )
        if not num_mixed:
            return roots
        return connected_components(
            self._links(mixed, self._blocks(mixed), texts).union(roots),
            self.broadcast_rows,
        )

    def _in_mixed_groups(self, members: DataFrame) -> tuple[DataFrame, int]:
        """Return the members of multi-class groups and their count. ``is_bulk`` flags each group's largest class."""
        groups = members.groupBy("group", "root").count().groupBy("group")
        groups = groups.agg(
            F.max(struct("count", "root")).alias("bulk"),
            F.sum("count").alias("members"),
        )
        mixed = self._lookup(
            members,
            materialize(groups.where("bulk.count < members")),
            "group",
            "members",
        )
        is_bulk = (col("root") == col("bulk.root")).alias("is_bulk")
        return materialize_with_count(
            mixed.select("group", "node", "bytes", "root", is_bulk)
        )

    def _suspects(self, nodes: DataFrame) -> DataFrame:
        """Return candidate nodes that share enough shingle weight with other classes to possibly meet the threshold."""
        shingle_words = self.shingle_words

        @arrow_udf("shingle array<long>, share array<double>")
        def to_shingles(texts: pa.Array) -> pa.Array:
            shingle_sets = [
                weighted_shingles(text, shingle_words) for text in iter_values(texts)
            ]
            columns = {
                "shingle": [shingles.view(np.int64) for shingles, _ in shingle_sets],
                "share": [weights / weights.sum() for _, weights in shingle_sets],
            }
            return pa.record_batch(columns).to_struct_array()

        sets = materialize(
            nodes.select("node", "root", to_shingles("text").alias("set")).select(
                "node", "root", "set.*"
            )
        )
        shingles = sets.select("node", "root", inline(arrays_zip("shingle", "share")))
        spans_classes = (F.min("root") != F.max("root")).alias("spans_classes")
        common = (
            shingles.groupBy("shingle")
            .agg(spans_classes, count("*").alias("holders"))
            .where("spans_classes")
        )
        common = materialize(common.select("shingle", "holders"))
        overlapping = self._lookup(shingles, common, "shingle", "holders")
        overlaps = overlapping.groupBy("node").agg(F.sum("share").alias("share"))
        candidates = materialize(
            overlaps.where(col("share") >= self.threshold - _ROUNDING_TOLERANCE).select(
                "node"
            )
        )
        release_materialized(sets, common)
        return candidates

    def _blocks(self, members: DataFrame) -> DataFrame:
        """Count the blocks needed for each group's bulk and non-bulk members to fit in tiles."""

        def num_blocks(condition: Column) -> Column:
            # A text cannot be split, so it counts as at most one block regardless of its length.
            block_fraction = least(
                (col("bytes") + _ROW_BYTES) / self.tile_bytes, lit(1.0)
            )
            return ceil(F.sum(when(condition, block_fraction)))

        aggs = num_blocks(col("is_bulk")).alias("bulk_blocks"), num_blocks(
            ~col("is_bulk")
        ).alias("other_blocks")
        return materialize(
            members.groupBy("group").agg(*aggs, count("*").alias("members"))
        )

    def _links(
        self, members: DataFrame, sizes: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Find edges between roots, using one tile per pair of blocks in a group and skipping bulk-to-bulk pairs."""
        n_bulk = col("bulk_blocks")
        n_other = col("other_blocks")
        node_hash = xxhash64("group", "node")
        block = when(col("is_bulk"), n_other + pmod(node_hash, n_bulk)).otherwise(
            pmod(node_hash, n_other)
        )
        peer_limit = when(col("is_bulk"), n_other).otherwise(n_other + n_bulk)
        peer_blocks = array_remove(sequence(lit(0), peer_limit - 1), block)
        tiles = transform(
            peer_blocks,
            lambda peer: array("group", least(block, peer), greatest(block, peer)),
        )
        tiled = self._lookup(members, sizes, "group", "members").select(
            "node", "root", explode(tiles).alias("tile")
        )
        ngram = self.shingle_words
        threshold = self.threshold

        def find_edges(tile: pa.Table) -> pa.Table:
            roots = tile["root"].to_numpy()
            merged = _merged(
                roots,
                [weighted_shingles(text, ngram) for text in iter_values(tile["text"])],
                threshold,
            )
            return pa.table(
                {"node": roots[merged != roots], "root": merged[merged != roots]}
            )

        tiled_texts = tiled.join(texts, "node").repartition(
            get_shuffle_partitions(texts.sparkSession), "tile"
        )
        return tiled_texts.groupBy("tile").applyInArrow(
            find_edges, "node long, root long"
        )

    def _lookup(
        self, members: DataFrame, lookup: DataFrame, join_key: str, count_col: str
    ) -> DataFrame:
        return salted_lookup_join(
            members, lookup, [join_key], count_col, "node", "inner", self.broadcast_rows
        )


def _with_root(members: DataFrame, roots: DataFrame) -> DataFrame:
    return members.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _merged(
    roots: np.ndarray, shingle_sets: list[WeightedSet], threshold: float
) -> np.ndarray:
    """Return each text's minimum reachable root within a tile, verifying edges by exact weighted Jaccard similarity."""
    lengths = np.array([len(shingles) for shingles, _ in shingle_sets])
    offsets = run_offsets(lengths)
    weights = np.concatenate([weights for _, weights in shingle_sets])
    codes, vocabulary = pd.factorize(
        np.concatenate([shingles for shingles, _ in shingle_sets])
    )
    totals = np.add.reduceat(weights, offsets)
    min_similarity = threshold - _ROUNDING_TOLERANCE
    is_candidate = (
        np.add.reduceat(weights * (np.bincount(codes)[codes] > 1), offsets)
        >= min_similarity * totals
    )

    roots = roots.copy()
    probe = np.zeros(len(vocabulary))
    for i in np.flatnonzero(is_candidate):
        is_candidate[i] = False
        if (roots[is_candidate] != roots[i]).any():
            span = slice(offsets[i], offsets[i] + lengths[i])
            probe[codes[span]] = weights[span]
            overlaps = np.add.reduceat(np.minimum(probe[codes], weights), offsets)
            probe[codes[span]] = 0
            matched_roots = roots[
                overlaps >= min_similarity * (totals + totals[i] - overlaps)
            ]
            roots[np.isin(roots, matched_roots)] = matched_roots.min()
    return roots

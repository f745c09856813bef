"""Incremental secret scanning backed by a blob ledger, using only native Spark expressions.

Texts are content-addressed by SHA-256, and rules are versioned by a hash of their definition. The ledger records the
rule versions each blob has been scanned with and their findings. A run scans only (blob, rule version) pairs missing
from the ledger, so unchanged documents and copies under other paths are not rescanned by unchanged rules. Findings are
then joined back to every row containing the blob. The ledger stores only offsets, never the secret values.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    element_at,
    flatten,
    inline,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from wardlake.llm.columns import null_to_empty, unwrap_rows, wrap_rows
from wardlake.operators.skew import NARROW_BROADCAST_ROWS, salted_lookup_join
from wardlake.sources.scratch import (
    materialize,
    materialize_with_metric,
    release_materialized,
    short_lived_shuffles,
)
from wardlake.sources.storage import Folder

_FINDINGS_TYPE = "array<struct<rule_version:string,start:int,end:int>>"
_LEDGER_DDL = f"blob_id binary, rule_versions array<string>, findings {_FINDINGS_TYPE}"


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex.

    ``pattern`` must not match the empty string. The full match is reported as a finding if capture group ``group`` has
    at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented credential formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
)
DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


def blob_id(text: Column | str) -> Column:
    return unhex(sha2(null_to_empty(text), 256))


class BlobLedger:
    """An append-only Parquet dataset. Each row holds a blob ID, the rule versions applied and all their findings.

    Rows are independent, so an interrupted run leaves a valid ledger, and two runs that scan the same
    (blob, rule version) pair only write a harmless duplicate.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Sequence[Rule] = DEFAULT_RULES
    ):
        if not rules:
            raise ValueError("a ledger needs at least one rule")
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._rules = tuple(dict.fromkeys(rules))

    def read(self) -> DataFrame:
        paths = [self._folder.uri] if self._folder.exists() else []
        return self._spark.read.schema(_LEDGER_DDL).parquet(*paths)

    def update(
        self,
        docs: DataFrame,
        text: str = "text",
        broadcast_rows: int = NARROW_BROADCAST_ROWS,
    ) -> int:
        """Scan the (blob, rule version) pairs missing from the ledger and return the number of pairs scanned."""
        texts = docs.select(
            blob_id(text).alias("blob_id"), null_to_empty(text).alias("text")
        )
        with short_lived_shuffles(self._spark):
            metrics = struct(
                count("*").alias("blobs"), F.sum(size("rule_versions")).alias("pairs")
            )
            unscanned, (num_blobs, num_pairs) = materialize_with_metric(
                self._unseen(texts), metrics
            )
            if num_blobs:
                if num_blobs <= broadcast_rows:
                    texts = texts.join(
                        broadcast(unscanned.select("blob_id")), "blob_id", "left_semi"
                    )
                # Map-side deduplication prevents skew, even when a third of the rows share one blob.
                pending = texts.dropDuplicates(["blob_id"]).join(unscanned, "blob_id")
                _scan_blobs(pending, self._rules).write.mode("append").parquet(
                    self._folder.uri
                )
        release_materialized(unscanned)
        return num_pairs or 0

    def with_secrets(
        self, docs: DataFrame, key: Sequence[str] = ("doc_id",), text: str = "text"
    ) -> DataFrame:
        """Update the ledger, then add a ``secrets`` column holding an array of (kind, start, end) structs.

        Offsets are 0-based code points with an exclusive end. Secrets are sorted by start, then by rule order, and
        matches from different rules may overlap. Null or empty texts have no secrets. All rows are preserved, including
        duplicates. ``key`` (for example, path and revision) is used only to salt the join for hot blobs.
        """
        self.update(docs, text)
        rows = wrap_rows(docs, blob_id=blob_id(text), spread=xxhash64(*key))
        row_counts = rows.groupBy("blob_id").agg(count("*").alias("holders"))
        blob_secrets = materialize(self._secrets().join(row_counts, "blob_id"))
        joined = salted_lookup_join(
            rows, blob_secrets, ["blob_id"], "holders", "spread"
        )
        return unwrap_rows(joined, {"secrets": coalesce("secrets", array())})

    def redact(
        self, docs: DataFrame, key: Sequence[str] = ("doc_id",), text: str = "text"
    ) -> DataFrame:
        """Replace each secret span in ``text`` with a redaction marker, preserving all rows and columns."""
        scanned = self.with_secrets(
            wrap_rows(docs, key=xxhash64(*key), text=col(text)), ["key"]
        )
        return unwrap_rows(scanned, {text: redact_text(col("text"), col("secrets"))})

    def _versions(self) -> Column:
        return lit([rule.version for rule in self._rules])

    def _unseen(self, texts: DataFrame) -> DataFrame:
        scanned = (
            self.read()
            .groupBy("blob_id")
            .agg(flatten(collect_set("rule_versions")).alias("seen"))
        )
        missing_versions = array_except(
            self._versions(), coalesce("seen", array())
        ).alias("rule_versions")
        blobs = texts.select("blob_id").distinct().join(scanned, "blob_id", "left")
        return blobs.select("blob_id", missing_versions).filter(
            size("rule_versions") > 0
        )

    def _secrets(self) -> DataFrame:
        """Return each blob's findings for the current rule versions, omitting blobs that have none."""
        findings = self.read().select("blob_id", inline("findings"))
        indexed = findings.withColumn(
            "rule", array_position(self._versions(), col("rule_version")).cast("int")
        )
        kinds = lit([rule.kind for rule in self._rules])
        secrets = transform(
            sort_array(collect_set(struct("start", "rule", "end"))),
            lambda finding: struct(
                element_at(kinds, finding["rule"]).alias("kind"),
                finding["start"].alias("start"),
                finding["end"].alias("end"),
            ),
        )
        return (
            indexed.filter("rule > 0").groupBy("blob_id").agg(secrets.alias("secrets"))
        )


def redact_text(text: Column, secrets: Column, marker: str = "[REDACTED]") -> Column:
    """Replace secrets in ``text`` with ``marker``, merging overlapping or adjacent spans.

    With starts and ends sorted independently, the text to keep is exactly the gaps where the next start exceeds an end.
    """
    ends = concat(array(lit(0)), sort_array(secrets["end"]))
    starts = concat(sort_array(secrets["start"]), array(length(text)))
    gaps = zip_with(
        ends,
        starts,
        lambda end, start: struct(end.alias("start"), (start - end).alias("length")),
    )
    clean_spans = F.filter(
        gaps, lambda gap, i: (gap["length"] > 0) | (i == 0) | (i == size(secrets))
    )

    def redact_chars(chars: Column) -> Column:
        segments = transform(
            clean_spans,
            lambda gap: array_join(F.slice(chars, gap["start"] + 1, gap["length"]), ""),
        )
        return array_join(segments, marker)

    # Each substring call would scan from the start to find its code point, so split into characters once instead.
    return when(
        size(secrets) > 0, transform(array(split(text, "")), redact_chars)[0]
    ).otherwise(text)


def _scan_blobs(pending: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan texts and return ledger rows. The window and aggregation reuse the input's partitioning by ``blob_id``."""
    matches = pending.select(
        "blob_id", "rule_versions", inline_outer(concat(*map(_find_matches, rules)))
    )
    window = (
        Window.partitionBy("blob_id", "rule_version")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = matches.withColumn(
        "end", F.sum(col("gap") + col("length")).over(window).cast("int")
    )
    finding = struct("rule_version", (col("end") - col("length")).alias("start"), "end")
    return with_offsets.groupBy("blob_id", "rule_versions").agg(
        collect_list(when(col("is_finding"), finding)).alias("findings")
    )


def _find_matches(rule: Rule) -> Column:
    """Return a rule's matches if it is pending for the blob.

    Each match has its length and the gap before it. The cumulative sum of these gives its end offset.
    """
    pattern = lit(rule.pattern)
    zipped = arrays_zip(
        split("text", rule.pattern).alias("before"),
        regexp_extract_all("text", pattern, 0).alias("whole"),
        regexp_extract_all("text", pattern, rule.group).alias("group"),
    )
    matches = transform(
        F.filter(zipped, lambda match: match["whole"].isNotNull()),
        lambda match, match_idx: struct(
            lit(rule.version).alias("rule_version"),
            match_idx.alias("place"),
            length(match["before"]).alias("gap"),
            length(match["whole"]).alias("length"),
            (length(match["group"]) >= rule.min_length).alias("is_finding"),
        ),
    )
    needs_scan = array_contains("rule_versions", rule.version)
    return when(needs_scan & col("text").rlike(rule.pattern), matches).otherwise(
        array()
    )

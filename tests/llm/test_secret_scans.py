"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import re
from random import Random

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import get_executed_plan, collect_rows_by_key, collect_rows, settings
from wardlake.frames import create_local_df
from wardlake.llm.secret_scans import GENERIC_RULES, BlobLedger, Rule

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "TEST" * 4
ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def plain_scan(text):
    matches = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [
        {"kind": kind, "start": start, "end": end} for start, _, kind, end in matches
    ]


def test_secret_offsets_match_reference_scan(spark, tmp_path):
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "=",
        " : ",
        '"',
        "abc",
        "😀",
        " ",
        "\n",
        HEX[:12],
        "AKIA",
        "TESTTEST",
        "é",
    ]
    fuzzed_texts = [
        "".join(Random(seed).choices(fragments, k=200)) for seed in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzzed_texts,
        "token=token: abcdef",
        f"😀secret={HEX}",
        ACCESS,
        ACCESS[:-1],
        f"{HEX} 😀" * 5_000,
    ]
    rows_by_id = collect_rows_by_key(
        BlobLedger(spark, tmp_path / "ledger").with_secrets(documents(spark, texts)),
        "doc_id",
    )
    assert [rows_by_id[doc_id]["secrets"] for doc_id in range(len(texts))] == list(
        map(plain_scan, texts)
    )
    assert {secret["kind"] for text in fuzzed_texts for secret in plain_scan(text)} == {
        "assign",
        "access",
        "hex",
    }


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path, broadcast_rows):
    def update_ledger(rules, *texts):
        return BlobLedger(spark, tmp_path, rules).update(
            documents(spark, texts), broadcast_rows=broadcast_rows
        )

    assert update_ledger(GENERIC_RULES, HEX, HEX, "clean", None, "") == 3 * 3
    assert update_ledger(GENERIC_RULES, "clean", HEX) == 0
    assert update_ledger(GENERIC_RULES, "clean", "new") == 3
    assert (
        update_ledger(
            [*GENERIC_RULES[:2], Rule("hex", "[0-9a-f]{40,}")], HEX, "clean", "newer"
        )
        == 2 + 3
    )


def test_reports_current_rule_findings_for_every_path_and_revision(spark, tmp_path):
    versions = [
        ("a.env", 1, f"x {HEX}"),
        ("a.env", 2, "removed"),
        *((f"copy{n}", 1, f"x {HEX}") for n in range(500)),
    ]
    history_df = create_local_df(
        spark, versions, "path string, revision int, text string"
    )

    def collect_findings(rules):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            rows = collect_rows(
                BlobLedger(spark, tmp_path, rules).with_secrets(
                    history_df, ["path", "revision"]
                )
            )
        assert len(rows) == len(versions)
        return [tuple(secret.values()) for row in rows for secret in row["secrets"]]

    assert collect_findings(GENERIC_RULES) == [("hex", 2, 34)] * 501
    assert collect_findings([Rule("hex", "[0-9a-f]{40,}")]) == []
    assert collect_findings(GENERIC_RULES) == [("hex", 2, 34)] * 501
    assert HEX not in str(collect_rows(BlobLedger(spark, tmp_path).read()))


def test_duplicate_ledger_entries_are_reported_once(spark, tmp_path):
    ledger = BlobLedger(spark, tmp_path)
    docs_df = documents(spark, [HEX])
    ledger.update(docs_df)
    ledger.read().write.mode("append").parquet(str(tmp_path))
    assert collect_rows(ledger.with_secrets(docs_df))[0]["secrets"] == plain_scan(HEX)


def test_redaction_merges_overlapping_spans_without_python_udfs(spark, tmp_path):
    expected = {
        None: None,
        "clean 😀": "clean 😀",
        HEX: "[REDACTED]",
        f"😀 token={HEX}.tail, {ACCESS} é": "😀 [REDACTED], [REDACTED] é",
        "a -----BEGIN RSA PRIVATE KEY-----\nTUFERSBVUA==\n-----END RSA PRIVATE KEY----- b": "a [REDACTED] b",
        f"ghp_{'Z' * 36} xoxb-{'Z' * 20} eyJ{'Z' * 8}.eyJ{'Z' * 8}.{'Z' * 16}": "[REDACTED] [REDACTED] [REDACTED]",
    }
    redacted_df = BlobLedger(spark, tmp_path).redact(documents(spark, expected))
    assert [
        row["text"]
        for _, row in sorted(collect_rows_by_key(redacted_df, "doc_id").items())
    ] == list(expected.values())
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(redacted_df))

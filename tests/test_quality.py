import hashlib

from pyspark.sql.functions import lit

from tests.support import make_df, collect_rows_by_key
from wardlake.operators import integrity, quality
from wardlake.plans.quality.jobs import content_digest


def test_value_rules_skip_nulls_and_are_case_and_whitespace_sensitive(spark):
    genders = ("male", "Male", "male ", None)
    patients_df = make_df(
        spark, "patients", [{"gender": gender, "patient_id": ""} for gender in genders]
    )
    results = collect_rows_by_key(
        quality.evaluate_rules({"patients": patients_df}), "column_name", "rule"
    )
    assert {
        key: (row["checked_rows"], row["failing_rows"]) for key, row in results.items()
    } == {
        ("patient_id", "not_null"): (4, 0),
        ("patient_id", "length"): (4, 4),
        ("birth_date", "not_null"): (4, 4),
        ("gender", "in_set"): (3, 2),
    }


def test_custom_suite_tolerates_violations_within_threshold(spark):
    patients_df = make_df(
        spark, "patients", [{"mrn": "1"}, {"mrn": "2"}, {"mrn": "3"}, {}]
    )
    suites = {
        name: [quality.not_null("mrn", "mrn", min_pass_rate)]
        for name, min_pass_rate in (("lenient", 0.75), ("strict", 0.8))
    }
    summary = collect_rows_by_key(
        quality.summarise_rule_results(
            quality.evaluate_rules(dict.fromkeys(suites, patients_df), suites)
        ),
        "table_name",
    )
    assert (summary["lenient"]["status"], summary["strict"]["status"]) == (
        "PASSED",
        "FAILED",
    )


def test_digest_ignores_row_order_and_file_layout(spark, odd_data, reordered_odd_data):
    digests = [
        collect_rows_by_key(content_digest(spark, data_dir), "prefix")
        for data_dir in (odd_data, reordered_odd_data)
    ]
    assert digests[0] == digests[1]


def test_digest_includes_duplicate_rows(spark):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    duplicates_df = spark.range(150_000).select(
        lit("é").alias("a"), lit(None).cast("string").alias("b")
    )
    table_digest = collect_rows_by_key(
        integrity.compute_table_digest(duplicates_df), "prefix"
    )["all"]
    assert (table_digest["row_count"], table_digest["digest"]) == (
        150_000,
        sha256(sha256(sha256("2:é-") * 150_000)),
    )

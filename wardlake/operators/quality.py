"""Data quality rules. Each rule is a column expression, so a suite is evaluated in a single pass over its table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    try_divide,
    when,
)

from wardlake.frames import union_all
from wardlake.functions.clinical import GENDERS


@dataclass(frozen=True)
class Rule:
    """A column validation rule. The ``holds`` predicate is false for invalid values and null for skipped ones.

    ``reason`` labels the violation on quarantined rows. ``mostly`` is the minimum fraction of checked rows that must be
    valid for the rule to pass.
    """

    kind: str
    column: str
    reason: str
    holds: Callable[[Column], Column]
    mostly: float = 1.0

    def __str__(self) -> str:
        return f"{self.kind} on {self.column}"

    def broken_by(self, value: Column) -> Column:
        return self.holds(value).eqNullSafe(False)

    def passes(self, checked_count: Column, failure_count: Column) -> Column:
        return checked_count - failure_count >= checked_count * self.mostly


def not_null(column: str, reason: str, mostly: float = 1.0) -> Rule:
    return Rule("not_null", column, reason, lambda value: value.isNotNull(), mostly)


def in_set(
    column: str, reason: str, allowed_values: Sequence[str], mostly: float = 1.0
) -> Rule:
    return Rule(
        "in_set", column, reason, lambda value: value.isin(*allowed_values), mostly
    )


def length_between(
    column: str, reason: str, min_length: int, max_length: int, mostly: float = 1.0
) -> Rule:
    return Rule(
        "length",
        column,
        reason,
        lambda value: length(value).between(min_length, max_length),
        mostly,
    )


def _event_rules(id_column: str, table_rule: Rule) -> tuple[Rule, ...]:
    return not_null(id_column, "id"), not_null("patient_id", "subject"), table_rule


# Validation suites by table: sixteen rules for the five clinical tables, and three for prescriptions.
SUITES = {
    "patients": (
        not_null("patient_id", "id"),
        not_null("birth_date", "birth_date"),
        in_set("gender", "gender", GENDERS),
        length_between("patient_id", "id_length", 36, 36),
    ),
    "encounters": _event_rules(
        "encounter_id", not_null("period_start", "period_start")
    ),
    "conditions": _event_rules("condition_id", not_null("condition_text", "text")),
    "observations": _event_rules(
        "observation_id", not_null("observation_text", "text")
    ),
    "clinical_procedures": _event_rules(
        "procedure_id", not_null("procedure_text", "text")
    ),
    "medications": _event_rules("medication_id", not_null("medication_text", "text")),
}


def violation_reasons(row: Column, rules: Sequence[Rule]) -> Column:
    """Return the sorted reasons of the rules that a struct violates, or an empty array if it is valid."""
    sorted_rules = sorted(rules, key=lambda rule: rule.reason)
    return array_compact(
        array(
            *(
                when(rule.broken_by(row[rule.column]), rule.reason)
                for rule in sorted_rules
            )
        )
    )


def status(failure_count: Column) -> Column:
    return when(failure_count == 0, "PASSED").otherwise("FAILED")


def evaluate_rules(
    tables: Mapping[str, DataFrame], suites: Mapping[str, Sequence[Rule]] = SUITES
) -> DataFrame:
    """Return one row per table and rule, with the checked and failing row counts and whether the rule passed."""
    results = union_all(
        _evaluate_table_rules(name, df, suites[name]) for name, df in tables.items()
    )
    return results.select(
        "table_name",
        "row_count",
        "column_name",
        "rule",
        "checked_rows",
        "failing_rows",
        try_divide(100.0 * col("failing_rows"), "checked_rows").alias(
            "failing_percent"
        ),
        "success",
    )


def summarise_rule_results(results: DataFrame) -> DataFrame:
    """Aggregate the output of ``evaluate_rules`` into one status row per table. An empty table passes."""
    evaluated_count = count("*")
    passed_count = count_if("success")
    return results.groupBy("table_name", "row_count").agg(
        evaluated_count.cast("int").alias("evaluated"),
        passed_count.cast("int").alias("passed"),
        (evaluated_count - passed_count).cast("int").alias("failed"),
        (100.0 * passed_count / evaluated_count).alias("success_percent"),
        status(evaluated_count - passed_count).alias("status"),
    )


def _evaluate_table_rules(
    table_name: str, df: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    def build_rule_metrics(rule: Rule) -> Column:
        value = col(rule.column)
        checked_count = count(rule.holds(value))
        failure_count = count_if(rule.broken_by(value))
        return struct(
            lit(rule.column).alias("column_name"),
            lit(rule.kind).alias("rule"),
            checked_count.alias("checked_rows"),
            failure_count.alias("failing_rows"),
            rule.passes(checked_count, failure_count).alias("success"),
        )

    metrics = df.agg(
        count("*").alias("row_count"),
        array(*map(build_rule_metrics, rules)).alias("outcomes"),
    )
    return metrics.select(
        lit(table_name).alias("table_name"), "row_count", inline("outcomes")
    )

"""Validate a trajectory's order against its ``rules``: a procedure must follow a diagnosis that justifies it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    greatest,
    lit,
    size,
    transform,
    zip_with,
)


def count_rule_violations(codes_col: str) -> Column:
    """For each of the row's rules, count occurrences of its procedure before any justifying diagnosis appears."""

    def count_violations(rule: Column) -> Column:
        diagnosis_positions = transform(
            rule["justified_by"],
            lambda code: array_position(codes_col, code).cast("int"),
        )
        prefix_length = coalesce(
            array_min(array_remove(diagnosis_positions, 0)), size(codes_col)
        )
        return size(
            F.filter(
                F.slice(codes_col, 1, prefix_length), lambda code: code == rule["code"]
            )
        )

    return transform("rules", count_violations)


def with_rule_penalty(
    trajectories: DataFrame, violations_before: Column, violations_after: Column
) -> DataFrame:
    """Add ``flagged`` (the swap increases total violations) and ``rule_penalty`` (net added penalty, floored at 0)."""

    def sum_array(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    penalties = zip_with(
        "_added", "rules.penalty", lambda count, penalty: count * penalty
    )
    return (
        trajectories.withColumn(
            "_added",
            zip_with(
                violations_after,
                violations_before,
                lambda after, before: after - before,
            ),
        )
        .withColumns(
            {
                "flagged": sum_array(col("_added")) > 0,
                "rule_penalty": greatest(sum_array(penalties), lit(0.0)),
            }
        )
        .drop("_added")
    )

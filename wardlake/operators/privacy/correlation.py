"""Find correlated categorical attributes and group them for slicing."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    lit,
    log,
    map_from_entries,
    struct,
    when,
)

ATTRIBUTES = (
    "age_group",
    "gender",
    "marital_status",
    "medication_code",
    "primary_diagnosis_code",
    "procedure_code",
)
CORRELATION_THRESHOLD = 0.08


def compute_mutual_information(
    records_df: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Compute the mutual information, in nats, of each attribute pair, treating null as a value.

    All contingency tables are built in one scan and aggregated to their entropies. Mutual information is then
    H(a) + H(b) - H(a, b), which avoids joining cells to their marginal counts.
    """
    names = sorted(attributes)
    pair_indices = {
        pair: index
        for index, pair in enumerate(combinations_with_replacement(names, 2))
    }
    stack_args = ", ".join(
        f"{index}, string(`{a}`), string(`{b}`)"
        for (a, b), index in pair_indices.items()
    )
    counts_df = (
        records_df.selectExpr(
            f"stack({len(pair_indices)}, {stack_args}) AS (pair, a, b)"
        )
        .groupBy("pair", "a", "b")
        .count()
    )

    # Sum as decimals to keep the entropies precise enough to subtract, regardless of the number of cells.
    sum_n_log_n = F.sum((col("count") * log("count")).cast("decimal(38,18)")).cast(
        "double"
    )
    entropy = when(
        count("*") > 1, log(F.sum("count")) - sum_n_log_n / F.sum("count")
    ).otherwise(0.0)
    summaries_df = counts_df.groupBy("pair").agg(
        struct(count("*").alias("cells"), entropy.alias("entropy")).alias("of")
    )

    def build_edge(a: str, b: str) -> Column:
        summary_a, summary_b, joint_summary = (
            col("summaries")[pair_indices[pair]] for pair in ((a, a), (b, b), (a, b))
        )
        mutual_information = summary_a["entropy"] + (
            summary_b["entropy"] - joint_summary["entropy"]
        )
        return struct(
            lit(a).alias("column_a"),
            lit(b).alias("column_b"),
            coalesce(joint_summary["cells"], lit(0)).alias("value_pairs"),
            greatest(mutual_information, lit(0.0)).alias("mutual_information"),
        )

    summary_map_df = summaries_df.agg(
        map_from_entries(collect_list(struct("pair", "of"))).alias("summaries")
    )
    return summary_map_df.select(
        inline(array(*(build_edge(a, b) for a, b in combinations(names, 2))))
    )


def build_correlation_graph(
    records_df: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> dict[frozenset[str], float]:
    """Collect the result of ``compute_mutual_information`` into a dict keyed by unordered pairs of column names."""
    graph = dict.fromkeys(map(frozenset, combinations(attributes, 2)), 0.0)
    if graph:
        edges = compute_mutual_information(records_df, attributes).collect()
        graph.update(
            {
                frozenset((edge.column_a, edge.column_b)): edge.mutual_information
                for edge in edges
            }
        )
    return graph


def group_correlated_attributes(
    graph: dict[frozenset[str], float],
    attributes: Sequence[str] = ATTRIBUTES,
    threshold: float = CORRELATION_THRESHOLD,
) -> list[list[str]]:
    """Group attributes by greedy colouring: add each to the first group whose members are all correlated with it."""
    groups = []
    for name in attributes:
        candidates = (
            group
            for group in groups
            if all(graph[frozenset((name, member))] >= threshold for member in group)
        )
        if (group := next(candidates, None)) is None:
            groups.append([name])
        else:
            group.append(name)
    return groups

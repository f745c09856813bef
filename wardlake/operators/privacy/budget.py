"""Persistent privacy budget accounting: every release of a source is charged to one ledger before anything is written.

A request is identified by a hash of its data and parameters, which also seeds its noise. Repeating a request therefore
reveals nothing new and costs no budget, while any change to the data or parameters is charged and draws new noise.
"""

import hashlib
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, zeroifnull

from wardlake.frames import create_local_df
from wardlake.functions.mappings import map_lookup
from wardlake.operators.integrity import compute_content_fingerprint
from wardlake.operators.privacy.noise import CLASS_BUDGETS, add_noise_by_class
from wardlake.schemas import TableSpec
from wardlake.sources.namespace import Namespace

BUDGET_LEDGER = TableSpec(
    "budget_ledger", {"request_id": "string", "source": "string", "epsilon": "double"}
)
COLUMN_RELEASES = TableSpec(
    "column_releases",
    {
        "request_id": "string",
        "record_id": "bigint",
        "share": "double",
        "noise_scale": "double",
        "value_dp": "double",
    },
)
RELEASED = "released"
REUSED = "reused"
REFUSED = "refused"


class BudgetExceeded(RuntimeError):
    """Raised when a release would exceed its source's budget. Nothing is released or charged."""


@dataclass(frozen=True)
class BudgetReceipt:
    """The status of a request and the total epsilon its source has ``spent`` afterwards."""

    status: str
    spent: float


def request_id(df: DataFrame, *parameters: object) -> str:
    return hashlib.sha256(
        repr((compute_content_fingerprint(df), *parameters)).encode()
    ).hexdigest()


def charge_budget(
    namespace: Namespace,
    source: str,
    request_hash: str,
    epsilon: float,
    global_budget: float,
) -> BudgetReceipt:
    """Append a request to the ledger unless it is already recorded or would exceed the budget.

    If two jobs charge concurrently, one gets ``CommitConflict``, so the remaining budget is never spent twice.
    """
    if not 0 < epsilon < math.inf:
        raise ValueError(f"epsilon must be a positive number, not {epsilon}")
    namespace.refresh()
    ledger = namespace.ensure(BUDGET_LEDGER)
    entries_df = ledger.read().filter(col("source") == source)
    spent, duplicate_count = entries_df.agg(
        zeroifnull(F.sum("epsilon")), count_if(col("request_id") == request_hash)
    ).first()
    if duplicate_count:
        return BudgetReceipt(REUSED, spent)
    if spent + epsilon > global_budget * (1 + 1e-12):
        return BudgetReceipt(REFUSED, spent)
    ledger.append(
        create_local_df(
            namespace.spark, [(request_hash, source, float(epsilon))], BUDGET_LEDGER.ddl
        )
    )
    return BudgetReceipt(RELEASED, spent + epsilon)


def release_column(
    namespace: Namespace,
    classified_df: DataFrame,
    column: str,
    bounds: tuple[float, float],
    epsilon: float,
    secret: str,
    source: str = "study_records",
    global_budget: float = 1.0,
    shares: Mapping[str, float] = CLASS_BUDGETS,
) -> tuple[BudgetReceipt, DataFrame]:
    """Release one column, adding noise to each record using the share of ``epsilon`` for its ``sensitivity_class``.

    Returns the receipt and the stored ``column_releases`` rows, which contain no raw values. A refused request has no
    rows. A request that was charged but interrupted before the write is completed without another charge.
    """
    records_df = classified_df.select("record_id", "sensitivity_class", column)
    request_hash = request_id(
        records_df,
        source,
        [float(value) for value in (*bounds, epsilon)],
        sorted(shares.items()),
    )
    budgets = {name: share * epsilon for name, share in shares.items()}
    noisy_df = add_noise_by_class(
        records_df,
        column,
        bounds,
        derive_request_secret(secret, request_hash),
        budgets,
        epsilon,
    )

    receipt = charge_budget(namespace, source, request_hash, epsilon, global_budget)
    table = namespace.ensure(COLUMN_RELEASES)
    if receipt.status != REFUSED and not table.segments_with([request_hash]):
        share = map_lookup(col("sensitivity_class"), shares)
        output_columns = {
            "request_id": lit(request_hash),
            "share": share,
            "value_dp": col(f"{column}_dp"),
        }
        table.append(noisy_df.withColumns(output_columns), [request_hash])
    return receipt, table.scan(table.segments_with([request_hash])).select(
        *COLUMN_RELEASES.columns
    )


def derive_request_secret(secret: str, request_hash: str) -> str:
    """Derive a per-request secret, since reusing noise on two versions of a value would reveal their difference."""
    return secret and f"{secret}/{request_hash}"

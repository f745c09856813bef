"""Train linear classifiers on each group's principal components, for all groups at once.

MLlib fits one model per job, and a grouped pandas function requires each group to fit in one task. Neither suits
thousands of groups, one of which contains every row. Instead, all models take Newton steps together: each block
computes its loss, gradient and Hessian, Spark sums them per model, and each system is solved for the next weights.
The first pass evaluates each block at its local optimum, which solves single-block groups and warm-starts the rest.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, explode, lit

from wardlake.frames import union_all
from wardlake.functions.numbers import dot
from wardlake.operators.embeddings.blocks import (
    map_rows,
    decode_matrix,
    sum_arrays,
    decode_tags,
)
from wardlake.operators.embeddings.components import (
    compute_moments,
    compute_principal_components,
)
from wardlake.operators.embeddings.hierarchy import EMBEDDING_DIM
from wardlake.operators.skew import lookup_join
from wardlake.sources.scratch import (
    materialize,
    materialize_with_metric,
    release_materialized,
)

LOGISTIC, SVM = "logistic", "svm"
# L2 penalty on standardised component weights. Not scaled by row count, as it only stabilises linearly separable groups.
_RIDGE = 0.1
# A model has converged once a Newton step's expected loss reduction per row is below this threshold.
_TOLERANCE = 1e-4
_MAX_PASSES = 200
_STATE_SCHEMA = (
    "group string, model string, train_rows bigint, mean array<double>, components array<array<double>>, "
    "variances array<double>, weights array<double>, best_weights array<double>, best_loss double, "
    "direction array<double>, intercept double, converged boolean"
)


class ConvergenceError(RuntimeError):
    """A model did not converge within the pass limit. No models are returned, to prevent accidental use."""


def fit_classifiers(
    blocks: DataFrame,
    models: Sequence[str],
    n_components: int,
    max_passes: int = _MAX_PASSES,
) -> DataFrame:
    """Fit each of ``models`` for every group that contains both classes. Block tags are the labels, 0 or 1.

    ``logistic`` minimises the log loss and ``svm`` the squared hinge loss. The result contains each model's
    ``components`` and their ``weights``, plus the equivalent ``direction`` and ``intercept`` in the original space.
    """
    if unknown := set(models) - {LOGISTIC, SVM}:
        raise ValueError(f"unknown models {sorted(unknown)}")
    blocks = materialize(blocks)
    trainable = compute_moments(blocks).where(
        col("tag_sum").between(1, col("rows") - 1)
    )
    pending_df = materialize(
        compute_principal_components(trainable, n_components)
    ).select(
        "group",
        explode(lit(list(models))).alias("model"),
        col("rows").alias("train_rows"),
        "mean",
        "components",
        "variances",
    )
    converged_dfs = []
    for _ in range(max_passes):
        updated_df = _newton_pass(blocks, pending_df, max_passes)
        state, pending_count = materialize_with_metric(
            updated_df, count_if(~col("converged"))
        )
        converged_dfs.append(state.where("converged"))
        pending_df = state.where("NOT converged")
        if not pending_count:
            release_materialized(blocks)
            return union_all(converged_dfs).drop("best_weights", "best_loss")
    raise ConvergenceError(
        f"{pending_df.count()} models had not converged after {max_passes} passes"
    )


def with_margin(
    df: DataFrame,
    classifiers: DataFrame,
    vector_col: str = "embedding",
    embedding_dim: int = EMBEDDING_DIM,
) -> DataFrame:
    """Join each row to its group's models and add the signed score as ``margin``, null if the group has no model."""
    coefficients = classifiers.select("group", "model", "direction", "intercept")
    margin = dot(vector_col, "direction", embedding_dim) + col("intercept")
    return (
        lookup_join(df, coefficients, ["group"])
        .withColumn("margin", margin)
        .drop("direction", "intercept")
    )


def _newton_pass(blocks: DataFrame, models: DataFrame, max_steps: int) -> DataFrame:
    """Run one Newton step for every model in a single scan of the blocks, initialising any missing ``weights``."""
    terms = map_rows(
        lookup_join(blocks, models, ["group"], "inner"),
        partial(_compute_block_terms, max_steps=max_steps),
        "group string, model string, is_optimal boolean, loss double, curvature array<double>, pull array<double>",
    )
    is_solved = (count("*") == 1) & bool_and("is_optimal")
    totals = terms.groupBy("group", "model").agg(
        is_solved.alias("is_solved"),
        F.sum("loss").alias("loss"),
        sum_arrays("curvature"),
        sum_arrays("pull"),
    )
    return map_rows(
        totals.join(models, ["group", "model"]), _update_weights, _STATE_SCHEMA
    )


class _LossTerms(NamedTuple):
    """A loss and its quadratic approximation, which is minimised where ``curvature @ weights == pull``.

    ``curvature`` is the flattened Hessian and ``pull`` is the right-hand side of the Newton system. All three fields
    are additive over rows, even if the rows were evaluated at different weights.
    """

    loss: float
    curvature: np.ndarray
    pull: np.ndarray


class _SearchState(NamedTuple):
    """Optimiser state: the ``weights`` to evaluate next and the best weights so far."""

    weights: np.ndarray
    best_weights: np.ndarray | None = None
    best_loss: float = np.inf
    converged: bool = False


def _whitening_matrix(model: dict) -> np.ndarray:
    """Return the projection from centred vectors to unit-variance components. Zero-variance components map to 0."""
    return np.stack(model["components"]).T / np.sqrt(
        np.where(model["variances"] > 0, model["variances"], np.inf)
    )


def _compute_loss_terms(
    features: np.ndarray, weights: np.ndarray, model: str
) -> _LossTerms:
    """Compute the loss terms at ``weights``. Features are signed by label, so a positive margin is a correct prediction."""
    margins = features @ weights
    if model == LOGISTIC:
        losses = np.logaddexp(0, -margins)
        neg_gradients = -np.expm1(-losses)
        second_derivatives = neg_gradients * (1 - neg_gradients)
    else:
        neg_gradients = np.maximum(1 - margins, 0)
        losses = neg_gradients**2 / 2
        second_derivatives = neg_gradients > 0
    hessian = (features.T * second_derivatives) @ features
    return _LossTerms(
        losses.sum(), hessian.ravel(), hessian @ weights + neg_gradients @ features
    )


def _damped_newton_step(
    state: _SearchState, terms: _LossTerms, row_count: int
) -> _SearchState:
    """Take one damped Newton step, or backtrack halfway to the best weights if the loss increased."""
    weights = state.weights
    loss = terms.loss + _RIDGE * (weights @ weights) / 2
    if loss > state.best_loss:
        return state._replace(weights=(weights + state.best_weights) / 2)
    hessian = terms.curvature.reshape(len(weights), -1) + _RIDGE * np.eye(len(weights))
    next_weights = np.linalg.solve(hessian, terms.pull)
    expected_reduction = (
        (next_weights - weights) @ hessian @ (next_weights - weights) / 2
    )
    return _SearchState(
        next_weights,
        weights,
        loss,
        converged=expected_reduction < _TOLERANCE * row_count,
    )


def _compute_block_terms(block: dict, max_steps: int) -> dict:
    """Compute a block's loss terms at the model's weights, or at the block's local optimum if there are none yet."""
    whitened = (decode_matrix(block) - block["mean"]) @ _whitening_matrix(block)
    features = (
        np.column_stack([whitened, np.ones(len(whitened))])
        * (2.0 * decode_tags(block) - 1)[:, None]
    )
    if "weights" in block:
        return _compute_loss_terms(features, block["weights"], block["model"])._asdict()
    state = _SearchState(np.zeros(features.shape[1]))
    for _ in range(max_steps):
        state = _damped_newton_step(
            state,
            _compute_loss_terms(features, state.weights, block["model"]),
            len(features),
        )
        if state.converged:
            break
    return _compute_loss_terms(features, state.weights, block["model"])._asdict() | {
        "is_optimal": state.converged
    }


def _update_weights(model: dict) -> dict:
    """Compute a model's next weights from the summed loss terms of its blocks."""
    terms = _LossTerms(*(model[name] for name in _LossTerms._fields))
    if "weights" in model:
        state = _damped_newton_step(
            _SearchState(*(model[name] for name in _SearchState._fields)),
            terms,
            model["train_rows"],
        )
    else:
        # Each block was evaluated at its own weights, so the summed loss is not a valid baseline for backtracking.
        warm_start = _damped_newton_step(
            _SearchState(np.zeros(len(terms.pull))), terms, model["train_rows"]
        )
        state = warm_start._replace(best_loss=np.inf, converged=model["is_solved"])
    direction = _whitening_matrix(model) @ state.weights[:-1]
    return state._asdict() | {
        "direction": direction,
        "intercept": state.weights[-1] - model["mean"] @ direction,
    }

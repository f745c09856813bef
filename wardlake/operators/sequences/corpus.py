"""Training data for a sequence model with two objectives: masked code prediction and sequence order prediction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from wardlake.frames import alias_columns
from wardlake.operators.sequences.events import get_mask_token_id
from wardlake.operators.sequences.expectation import TransitionMatrix
from wardlake.operators.sequences.rules import count_rule_violations, with_rule_penalty
from wardlake.operators.sequences.swaps import (
    code_swap,
    no_swap,
    apply_swap,
    visit_swap,
    with_effective_swap_pairs,
)
from wardlake.operators.sequences.trajectories import (
    build_trajectories,
    mask,
    pad_ids,
    position_ids,
)
from wardlake.sources.scratch import materialize


def build_training_examples(
    events: DataFrame,
    vocabulary: DataFrame,
    requirements: DataFrame,
    seed: int,
    pad: bool = False,
) -> DataFrame:
    """Build up to five examples per patient: the ``original`` order, and one for each swap method that changes it.

    ``method`` identifies the swap: random or conditional, of codes or of visits (``rcs``, ``rvs``, ``ccs``, ``cvs``).
    ``order_label`` is 1 for the original order. ``input_ids`` is the masked sequence, and ``target_ids`` holds the true
    token at masked positions and 0 elsewhere. A swap is ``flagged`` if it increases the number of procedures without a
    prior diagnosis, and ``rule_penalty`` is the penalty it adds. Sequences are only padded if ``pad`` is set.
    """
    trajectories = with_effective_swap_pairs(
        build_trajectories(events, vocabulary, requirements), seed
    )
    trajectories = materialize(
        trajectories.withColumn("breaches", count_rule_violations("codes"))
    )
    transition_matrix = TransitionMatrix(trajectories)
    with_swap_pairs = transition_matrix.with_visit_pair(
        transition_matrix.with_code_pair(trajectories, "likely_codes"), "likely_visits"
    )

    swaps = {
        "original": no_swap(),
        "rcs": code_swap(col("code_pair")),
        "rvs": visit_swap(col("visit_pair")),
        "ccs": code_swap(col("likely_codes")),
        "cvs": visit_swap(col("likely_visits")),
    }
    swap_structs = array(
        *(
            struct(lit(name).alias("method"), swap.alias("swap"))
            for name, swap in swaps.items()
        )
    )
    swap = col("swap")
    is_original = col("method") == "original"
    examples = (
        with_swap_pairs.select("*", inline(swap_structs))
        .withColumns(
            {
                "swapped_codes": apply_swap(col("codes"), swap),
                "tokens": apply_swap(col("token_ids"), swap),
            }
        )
        .filter(is_original | (col("tokens") != col("token_ids")))
    )

    input_ids, target_ids = mask(
        col("tokens"),
        get_mask_token_id(vocabulary),
        seed,
        "patient_id",
        "method",
        no_target=0,
    )
    sequence_cols = {
        "input_ids": input_ids,
        "position_ids": position_ids(col("length")),
        "target_ids": target_ids,
    }
    corpus = with_rule_penalty(
        examples, col("breaches"), count_rule_violations("swapped_codes")
    ).select(
        "patient_id",
        "method",
        is_original.cast("int").alias("order_label"),
        "length",
        *alias_columns(sequence_cols),
        "flagged",
        "rule_penalty",
    )
    return (
        corpus.withColumns({name: pad_ids(col(name)) for name in sequence_cols})
        if pad
        else corpus
    )

import math
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.support import (
    read_dataset_rows,
    fit_logistic_regression,
    collect_rows_by_key,
    collect_rows,
    write_datasets,
)
from wardlake.frames import create_local_df
from wardlake.operators.embeddings import (
    attribution,
    blocks,
    components,
    hierarchy,
    linear,
)
from wardlake.plans.embeddings import jobs
from wardlake.sources.namespace import EMBEDDINGS, Namespace


def read_valid_embeddings(data_dir):
    def is_valid(vector):
        return len(vector or ()) == 32 and all(
            x is not None and math.isfinite(x) for x in vector
        )

    return [
        row
        for row in read_dataset_rows(data_dir, "patient_embeddings")
        if is_valid(row["embedding"])
    ]


def get_group_key(row, level):
    return level, *(
        row[name] if index < level else None
        for index, name in enumerate(hierarchy.DIMENSIONS)
    )


def group_by_levels(rows, levels=range(4)):
    groups = defaultdict(list)
    for row in rows:
        for level in levels:
            groups[get_group_key(row, level)].append(row)
    return groups


def matrix(rows):
    return np.array([row["embedding"] for row in rows]).reshape(-1, 32)


def top_components(rows, num_components):
    """Return the top right singular vectors of the centred embeddings and their total explained variance ratio."""
    _, singular_values, vectors = np.linalg.svd(
        matrix(rows) - matrix(rows).mean(axis=0), full_matrices=False
    )
    sign_normalised = [
        vector * np.sign(vector[np.abs(vector).argmax()])
        for vector in vectors[:num_components]
    ]
    return (
        np.array(sign_normalised).T,
        (singular_values[:num_components] ** 2).sum() / (singular_values**2).sum(),
    )


def is_training_row(row, outcome):
    return row[outcome] in (0, 1) and row["embedding_id"] % 5 != 0


def fit_reference_model(train_rows, outcome):
    """Fit a weakly regularised logistic regression on eight principal components and return its decision function."""
    axes, _ = top_components(train_rows, 8)
    *weights, intercept = fit_logistic_regression(
        matrix(train_rows) @ axes, np.array([row[outcome] for row in train_rows]), 1e-3
    )
    return lambda rows: matrix(rows) @ axes @ weights + intercept


def fit_reference_models(rows, outcome):
    groups = group_by_levels(row for row in rows if is_training_row(row, outcome))
    trainable_groups = {
        key: group
        for key, group in groups.items()
        if len(group) >= 50 and len({row[outcome] for row in group}) == 2
    }
    return trainable_groups, {
        key: fit_reference_model(group, outcome)
        for key, group in trainable_groups.items()
    }


def test_global_pca_matches_svd_and_persists_components(spark, odd_data, tmp_path):
    rows = read_valid_embeddings(odd_data)
    axes, variance_ratio = top_components(rows, 8)
    actual = collect_rows_by_key(
        jobs.pca_global(spark, odd_data, tmp_path), "embedding_id"
    )
    assert len(actual) == len(rows)
    assert np.allclose(
        [actual[row["embedding_id"]]["projection"] for row in rows],
        matrix(rows) @ axes,
        atol=1e-8,
    )
    assert [*{row["explained_share"] for row in actual.values()}] == [
        pytest.approx(variance_ratio)
    ]

    new_df = create_local_df(
        spark,
        [("[]", [1.0] * 32, 7)],
        "group string, embedding array<float>, id bigint",
    )
    components_df = Namespace(spark, tmp_path, EMBEDDINGS)["global_components"].read()
    assert np.allclose(
        components.project(blocks.pack_blocks(new_df, "embedding", "id"), components_df)
        .first()
        .projection,
        axes.sum(0),
    )


def test_local_pca_is_fitted_per_group(spark, odd_data):
    groups = {
        key: rows
        for key, rows in group_by_levels(
            read_valid_embeddings(odd_data), (1, 2, 3)
        ).items()
        if len(rows) >= 10
    }
    actual = collect_rows_by_key(
        jobs.pca_local(spark, odd_data), "level", "embedding_id"
    )
    assert len(actual) == sum(map(len, groups.values()))
    for (level, *_), rows in groups.items():
        axes, variance_ratio = top_components(rows, 4)
        members = [actual[level, row["embedding_id"]] for row in rows]
        assert np.allclose(
            [member["projection"] for member in members], matrix(rows) @ axes, atol=1e-8
        )
        assert (
            members[0]["group_size"],
            members[0]["explained_share"],
        ) == pytest.approx((len(rows), variance_ratio))


def test_zero_variance_vectors_and_single_class_labels_yield_nulls(spark, tmp_path):
    rows = [
        {"embedding_id": i, "patient_id": "p", "embedding": [0.1] * 32, "readmitted": 1}
        for i in range(12)
    ]
    data_dir = write_datasets(tmp_path, patient_embeddings=rows)
    assert [
        row["explained_share"] for row in collect_rows(jobs.pca_local(spark, data_dir))
    ] == [None] * 36
    predictions = collect_rows(jobs.classify_logistic(spark, data_dir))
    assert [(row["probability"], row["predicted"]) for row in predictions] == [
        (None, None)
    ] * 3


def test_fit_on_class_imbalanced_blocks_matches_single_block_fit(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(2_000, 3)) * [3, 2, 1] + 5
    labels = vectors @ [0.5, -1, 0.2] + rng.logistic(size=2_000) > -1
    sorted_by_label = sorted(
        zip(labels.astype(int).tolist(), vectors.tolist(), strict=True)
    )
    df = create_local_df(
        spark, sorted_by_label, "label int, vector array<double>"
    ).coalesce(1)
    single_block_df, multi_block_df = (
        blocks.pack_blocks(
            df.withColumn("group", lit(name)), "vector", "label", block_size
        )
        for name, block_size in (("whole", 2_000), ("split", 150))
    )
    models = collect_rows_by_key(
        linear.fit_classifiers(
            single_block_df.union(multi_block_df), [linear.LOGISTIC, linear.SVM], 3
        ),
        "group",
        "model",
    )
    weights = {
        key: [*row["direction"], row["intercept"]] for key, row in models.items()
    }

    assert weights["whole", "logistic"] == pytest.approx(
        fit_logistic_regression(vectors, labels), abs=0.01
    )
    for model in (linear.LOGISTIC, linear.SVM):
        assert weights["split", model] == pytest.approx(
            weights["whole", model], abs=0.01
        )


@pytest.mark.parametrize(
    "job, outcome",
    [(jobs.classify_logistic, "readmitted"), (jobs.classify_svm, "long_stay")],
)
def test_held_out_accuracy_matches_reference_model(spark, more_odd_data, job, outcome):
    rows = read_valid_embeddings(more_odd_data)
    predictions = collect_rows_by_key(job(spark, more_odd_data), "embedding_id")
    assert {key: row["actual"] for key, row in predictions.items()} == {
        row["embedding_id"]: row[outcome]
        for row in rows
        if not is_training_row(row, outcome)
    }
    test_rows = [
        row
        for row in rows
        if row[outcome] in (0, 1) and not is_training_row(row, outcome)
    ]
    labels = np.array([row[outcome] for row in test_rows])
    reference_accuracy = np.mean(
        (
            fit_reference_model(
                [row for row in rows if is_training_row(row, outcome)], outcome
            )(test_rows)
            > 0
        )
        == labels
    )
    assert reference_accuracy > 0.7
    predicted_labels = [
        predictions[row["embedding_id"]]["predicted"] for row in test_rows
    ]
    assert np.mean(predicted_labels == labels) == pytest.approx(
        reference_accuracy, abs=0.01
    )


def test_held_out_rows_do_not_influence_the_model(spark, odd_data, tmp_path):
    rows = read_dataset_rows(odd_data, "patient_embeddings")
    outliers = [
        {"embedding_id": 5_000 + 5 * i, "embedding": [1e4] * 32, "readmitted": 0}
        for i in range(50)
    ]
    baseline = collect_rows_by_key(
        jobs.classify_logistic(spark, odd_data), "embedding_id"
    )
    with_outliers_df = jobs.classify_logistic(
        spark, write_datasets(tmp_path, patient_embeddings=rows + outliers)
    )
    assert (
        collect_rows_by_key(
            with_outliers_df.filter("embedding_id < 5000"), "embedding_id"
        )
        == baseline
    )


def test_fits_two_models_per_large_group_and_pooled_accuracy_matches_reference(
    spark, more_odd_data, tmp_path
):
    rows = read_valid_embeddings(more_odd_data)
    train_groups, models = fit_reference_models(rows, "readmitted")
    test_groups = group_by_levels(
        row
        for row in rows
        if row["readmitted"] in (0, 1) and not is_training_row(row, "readmitted")
    )
    correct_counts = {
        key: np.sum(
            (model(test_groups[key]) > 0)
            == [row["readmitted"] for row in test_groups[key]]
        )
        for key, model in models.items()
    }

    report = jobs.multires_classification(spark, more_odd_data, tmp_path)
    report = collect_rows_by_key(report, "model", "level", *hierarchy.DIMENSIONS)
    assert {
        key: (row["train_rows"], row["test_rows"]) for key, row in report.items()
    } == {
        (model, *key): (len(train_groups[key]), len(test_groups[key]))
        for key in train_groups
        for model in ("logistic", "svm")
    }
    assert Namespace(spark, tmp_path, EMBEDDINGS)[
        "readmitted_classifiers"
    ].row_count == len(report)

    pooled = collect_rows_by_key(
        jobs.level_accuracy(spark, more_odd_data, outcome="readmitted"),
        "level",
        "model",
    )
    assert len(pooled) == 8
    for (level, model), row in pooled.items():
        keys = [key for key in train_groups if key[0] == level]
        assert (row["groups"], row["test_rows"]) == (
            len(keys),
            sum(len(test_groups[key]) for key in keys),
        )
        reported_correct = sum(
            (report[model, *key]["accuracy"] or 0) * len(test_groups[key])
            for key in keys
        )
        assert row["accuracy"] == pytest.approx(reported_correct / row["test_rows"])
        assert row["accuracy"] == pytest.approx(
            sum(correct_counts[key] for key in keys) / row["test_rows"], abs=0.03
        )
        assert row["common_rows"] == pooled[3, model]["test_rows"]
    assert pooled[3, "svm"]["common_accuracy"] == pooled[3, "svm"]["accuracy"]


def test_coarse_to_fine_prediction_stops_at_first_confident_level(spark, more_odd_data):
    rows = read_valid_embeddings(more_odd_data)
    _, models = fit_reference_models(rows, "progressed")
    predictions = collect_rows_by_key(
        jobs.predict_progression_coarse_to_fine(spark, more_odd_data), "embedding_id"
    )
    test_rows = [row for row in rows if row["embedding_id"] % 5 == 0]
    assert len(predictions) == len(test_rows)

    match_count = 0
    for row in test_rows:
        result = predictions[row["embedding_id"]]
        margins = [
            models[key]([row])[0]
            for level in range(4)
            if (key := get_group_key(row, level)) in models
        ]
        *intermediate_probs, final_prob = result["probabilities"]
        assert result["deepest_level"] == len(margins) - 1
        assert all(0.2 < prob < 0.8 for prob in intermediate_probs)
        assert (
            not 0.2 < final_prob < 0.8
            or len(intermediate_probs) == result["deepest_level"]
        )
        assert result["predicted"] == (final_prob >= 0.5)
        match_count += result["predicted"] == (
            next((m for m in margins if abs(m) >= math.log(4)), margins[-1]) >= 0
        )
    assert match_count / len(test_rows) > 0.98


def test_attributions_match_regularised_reference_fit(spark, odd_data):
    records = read_dataset_rows(odd_data, "study_records")
    groups = attribution.FEATURE_GROUPS
    train_mask = np.array([row["readmitted"] in (0, 1) for row in records])
    train_rows = [
        row for row, is_training in zip(records, train_mask, strict=True) if is_training
    ]
    features = sorted(
        {
            (name, row[name])
            for row in train_rows
            for name in groups
            if row[name] is not None
        }
    )
    one_hot = np.array(
        [[row[name] == value for name, value in features] for row in records], float
    )
    labels = np.array([row["readmitted"] for row in train_rows])
    weights = fit_logistic_regression(
        one_hot[train_mask], labels, ridge=2 * 0.0005 * len(train_rows)
    )[:-1]
    contributions = (one_hot - one_hot[train_mask].mean(axis=0)) * weights
    expected = contributions @ [
        [name == group for group in groups] for name, _ in features
    ]

    actual = collect_rows_by_key(
        jobs.compute_feature_group_attribution(spark, odd_data), "record_id", "rank"
    )
    assert len(actual) == 2 * len(records)
    for row, group_attributions in zip(records, expected, strict=True):
        for rank, magnitude in enumerate(
            sorted(np.abs(group_attributions), reverse=True)[:2], 1
        ):
            result = actual[row["record_id"], rank]
            assert result["attribution"] == pytest.approx(
                group_attributions[groups.index(result["feature_group"])], abs=0.005
            )
            assert abs(result["attribution"]) == pytest.approx(magnitude, abs=0.005)


def test_covariance_is_numerically_stable_with_large_mean(spark):
    vectors = np.random.default_rng(4).normal(size=(1_000, 3)) + 100_000
    df = create_local_df(
        spark,
        [("g", vector, 0) for vector in vectors.tolist()],
        "group string, v array<double>, tag int",
    )
    cells = collect_rows_by_key(
        components.compute_covariances(
            components.compute_moments(blocks.pack_blocks(df, "v", "tag", 70))
        ),
        "dim_a",
        "dim_b",
    )
    expected = np.cov((vectors - 100_000).T)
    assert len(cells) == 6 and all(
        abs(row["covariance"] - expected[cell]) < 1e-10 for cell, row in cells.items()
    )


def test_fit_raises_when_model_does_not_converge(spark):
    rows = [("g", [float(i)], int(i > 50)) for i in range(100)]
    blocks_df = blocks.pack_blocks(
        create_local_df(
            spark, rows, "group string, v array<double>, label int"
        ).coalesce(1),
        "v",
        "label",
    )
    with pytest.raises(linear.ConvergenceError):
        linear.fit_classifiers(blocks_df, [linear.LOGISTIC], 1, max_passes=1)


def test_new_embeddings_are_scored_by_the_deepest_stored_model(
    spark, more_odd_data, tmp_path
):
    rows = read_dataset_rows(more_odd_data, "patient_embeddings")
    for row in rows:
        is_new = row["embedding_id"] % 5 == 0
        row["history_until"] = (
            (None, datetime(2025, 1, 1))[row["embedding_id"] % 2]
            if is_new
            else datetime(2024, 12, 31)
        )
    data_dir = write_datasets(tmp_path / "data", patient_embeddings=rows)
    output_dir = tmp_path / "out"
    predictions = collect_rows_by_key(
        jobs.score_new_embeddings(spark, data_dir, output_dir),
        "embedding_id",
        "endpoint",
        "model",
    )
    assert len(predictions) == 6 * sum(row["embedding_id"] % 5 == 0 for row in rows)

    valid_new_rows = [
        row for row in read_valid_embeddings(data_dir) if row["embedding_id"] % 5 == 0
    ]
    assert sum(row["score"] is not None for row in predictions.values()) == 6 * len(
        valid_new_rows
    )
    _, models = fit_reference_models(read_valid_embeddings(data_dir), "progressed")
    match_count = 0
    for row in valid_new_rows:
        level = max(level for level in range(4) if get_group_key(row, level) in models)
        result = predictions[row["embedding_id"], "progressed", "logistic"]
        assert (result["level"], result["predicted"]) == (level, result["score"] > 0)
        match_count += result["predicted"] == (
            models[get_group_key(row, level)]([row])[0] > 0
        )
    assert match_count / len(valid_new_rows) > 0.95

    new_data_dir = write_datasets(
        tmp_path / "new",
        patient_embeddings=[row for row in rows if row["embedding_id"] % 5 == 0],
    )
    rescored_df = jobs.score_new_embeddings(spark, new_data_dir, output_dir, version=1)
    assert (
        collect_rows_by_key(rescored_df, "embedding_id", "endpoint", "model")
        == predictions
    )
    assert (
        Namespace(spark, output_dir, EMBEDDINGS)["predictions"]
        .read()
        .first()
        .model_version
        == 1
    )

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

from tests.support import read_dataset_rows, collect_rows_by_key, write_datasets
from wardlake.plans.embeddings.jobs import group_centroids
from wardlake.plans.sequences.jobs import build_labelled_stay_embeddings

TIME_COLUMNS = {
    "observations": "effective_date",
    "clinical_procedures": "procedure_date",
    "medications": "started_at",
}


def most_common_prefix(events):
    counts = Counter(code[:4] for _, code in events)
    return min(counts, key=lambda prefix: (-counts[prefix], prefix), default=None)


def test_stay_features_use_exactly_the_prior_events(spark, sample):
    encounter_starts = defaultdict(list)
    events = defaultdict(set)
    for row in read_dataset_rows(sample, "encounters"):
        if row["encounter_id"] is not None and row["period_start"]:
            encounter_starts[row["encounter_id"]].append(row["period_start"])
    for name in (*TIME_COLUMNS, "conditions"):
        for row in read_dataset_rows(sample, name):
            event_time = (
                row[TIME_COLUMNS[name]]
                if name in TIME_COLUMNS
                else min(encounter_starts[row["encounter_id"]], default=None)
            )
            if event_time and row["code"] is not None:
                events[row["patient_id"], name].add((event_time, row["code"]))

    stays = collect_rows_by_key(
        build_labelled_stay_embeddings(spark, sample), "embedding_id"
    )
    codes_by_embedding = {}
    assert len(stays) > 50
    for stay in stays.values():
        prior_events = {
            name: {
                event
                for event in events[stay["patient_id"], name]
                if event[0] < stay["history_until"]
            }
            for name in (*TIME_COLUMNS, "conditions")
        }
        history = set().union(*prior_events.values())
        assert (stay["events"], stay["embedding"] is None) == (
            len(history),
            not history,
        )
        assert stay["diagnosis_category"] == most_common_prefix(
            prior_events["conditions"]
        )
        assert stay["medication_class"] == most_common_prefix(
            prior_events["medications"]
        )
        codes = {code for _, code in history}
        assert (
            codes_by_embedding.setdefault(tuple(stay["embedding"] or ()), codes)
            == codes
        )


def test_handles_label_and_age_boundaries_without_data_leakage(spark, tmp_path):
    start = datetime(2010, 2, 28)

    def make_stay(encounter_id, patient_id, start_hour, end_hour):
        times = [
            None if hour is None else start + timedelta(hours=hour)
            for hour in (start_hour, end_hour)
        ]
        return dict(
            encounter_id=encounter_id,
            patient_id=patient_id,
            class_code="IMP",
            period_start=times[0],
            period_end=times[1],
        )

    def make_observation(patient_id, code, hour):
        return {
            "patient_id": patient_id,
            "code": code,
            "effective_date": start + timedelta(hours=hour),
        }

    data_dir = write_datasets(
        tmp_path / "data",
        patients=[
            {"patient_id": "p", "birth_date": date(2000, 2, 29), "file_source": "a"}
        ],
        encounters=[
            make_stay("a", "p", 0, 168),
            make_stay("b", "p", 888, 1_057),
            make_stay("open", "p", 1_778, None),
            make_stay("c", "q", 9, 9),
        ],
        observations=[
            make_observation("p", "x", -1),
            make_observation("p", "x", -1),
            make_observation("p", "y", 0),
            make_observation("q", "x", -1),
        ],
    )
    stays = collect_rows_by_key(
        build_labelled_stay_embeddings(spark, data_dir, tmp_path), "encounter_id"
    )
    actual = {
        encounter_id: (
            row["events"],
            row["age_group"],
            row["long_stay"],
            row["readmitted"],
        )
        for encounter_id, row in stays.items()
    }
    assert actual == {
        "a": (1, "10-19", 0, 1),
        "b": (2, "10-19", 1, 0),
        "c": (1, None, 0, 0),
    }
    assert stays["a"]["embedding"] == stays["c"]["embedding"] != stays["b"]["embedding"]
    assert (
        group_centroids(spark, f"{tmp_path}/stays")
        .filter("level = 0")
        .first()
        .embeddings
        == 3
    )

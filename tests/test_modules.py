import json

from tests.support import make_df, collect_rows_by_key, collect_rows
from wardlake.operators.modules import feedback, fields, structure


def drafts(spark, *modules, **overrides):
    json_docs = [
        (
            module
            if isinstance(module, str)
            else json.dumps({"name": "draft", "states": module})
        )
        for module in modules
    ]
    rows = [
        {"file_id": file_id, "attempt": 0, "module_json": doc, **overrides}
        for file_id, doc in enumerate(json_docs)
    ]
    return make_df(spark, "module_files", rows)


def test_state_distances_handle_long_paths_and_cycles(spark):
    chain = {
        f"s{i}": {"type": "Delay", "direct_transition": f"s{i + 1}"}
        for i in range(3_000)
    }
    chain["s0"]["type"] = "Initial"
    cycle = {
        "here": {"type": "Delay", "direct_transition": "there"},
        "there": {"direct_transition": "here"},
    }
    module = {
        **chain,
        "s3000": {"type": "Terminal", "direct_transition": "s0"},
        **cycle,
    }
    rows_by_state = collect_rows_by_key(
        structure.compute_state_distances(drafts(spark, module)), "state_name"
    )
    distances = {
        name: (row["steps_from_initial"], row["steps_to_terminal"])
        for name, row in rows_by_state.items()
    }
    assert distances == {f"s{n}": (n, 3_000 - n) for n in range(3_001)} | dict.fromkeys(
        cycle, (None, None)
    )


def test_invalid_module_is_aborted_at_max_attempts(spark):
    valid_states = {
        "A": {"type": "Initial", "direct_transition": "B"},
        "B": {"type": "Terminal"},
    }
    report_df = structure.validate_modules(
        drafts(
            spark,
            valid_states,
            {"A": valid_states["A"]},
            "{",
            attempt=structure.MAX_ATTEMPTS,
        )
    )
    assert [
        row["decision"]
        for _, row in sorted(collect_rows_by_key(report_df, "file_id").items())
    ] == ["valid", "abort", "abort"]


def test_feedback_issues_are_deduplicated_and_deterministically_ordered(spark):
    branches = [
        {"transition": "Nowhere", "distribution": 1.5},
        {"transition": "Nowhere", "distribution": -1},
    ]
    module = {
        "Start": {"type": "Initial", "distributed_transition": branches},
        "Lost": {"type": "Nap", "codes": [{"system": "home-made", "code": 1}]},
    }
    drafts_df = drafts(
        spark, module, run_stdout="STATE Start\n", run_stderr="WARN slow\nERROR stuck\n"
    )
    assert [
        tuple(row.values())[1:] for row in collect_rows(feedback.issues(drafts_df))
    ] == [
        (1, "unknown_type", "Lost"),
        (2, "missing_target", "Nowhere"),
        (3, "orphan_state", "Lost"),
        (4, "no_terminal", None),
        (5, "unknown_code_system", "Lost"),
        (6, "impossible_probability", "Start"),
        (7, "run_error", "ERROR stuck"),
        (8, "dead_state", "Lost"),
        (9, "missing_code", "home-made 1"),
        (10, "run_never_ended", None),
    ]


def test_duplicate_json_keys_use_last_value(spark):
    states_json = '{"A": {"type": "Initial", "direct_transition": "B"}, "B": {"type": "Nap"}, "B": {"type": "Terminal"}}'
    progression_json = (
        '{"stages": [{"name": "a", "name": "b", "min_age": 1, "min_age": 300}]}'
    )
    drafts_df = drafts(
        spark,
        f'{{"name": "a", "name": "b", "states": {states_json}}}',
        progression_json=progression_json,
    )
    assert [
        row["decision"] for row in collect_rows(structure.validate_modules(drafts_df))
    ] == ["valid"]
    assert [
        (row["field"], row["bad_number"])
        for row in collect_rows(fields.find_range_errors(drafts_df))
    ] == [("min_age", 300)]


def test_draft_is_accepted_only_after_successful_trial_run(spark):
    valid_states = {
        "Initial": {"type": "Initial", "direct_transition": "Terminal"},
        "Terminal": {"type": "Terminal"},
    }
    complete_stdout = "STATE Initial\nSTATE Terminal\n"
    runs = [
        (complete_stdout, "ERROR x\n", 0),
        (complete_stdout, None, 1),
        (None, None, 2),
        ("STATE Initial\n", "", 5),
    ]
    module_json = json.dumps({"name": "draft", "states": valid_states})
    rows = [
        {
            "file_id": file_id,
            "disease_name": "d",
            "module_json": module_json,
            "run_stdout": stdout,
            "run_stderr": stderr,
            "attempt": attempt,
        }
        for file_id, (stdout, stderr, attempt) in enumerate(runs)
    ]
    decisions_df = feedback.evaluate_drafts(make_df(spark, "module_files", rows))
    outcomes = [
        (row["issues"], row["decision"])
        for _, row in sorted(collect_rows_by_key(decisions_df, "file_id").items())
    ]
    assert outcomes == [(1, "refine"), (0, "valid"), (0, "untried"), (2, "abort")]
    assert [
        tuple(row.values())
        for row in collect_rows(feedback.summarise_authoring_progress(decisions_df))
    ] == [("d", 4, 1, 1, 1, "abort")]

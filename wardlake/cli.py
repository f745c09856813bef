"""Command line: ``python -m wardlake <command>``. A command returns true if it found a failure, for exit status 1."""

import argparse
import inspect
import json
import logging
import os
import secrets
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wardlake.functions.clinical import load_date
from wardlake.operators import imaging, integrity, maintenance, quality
from wardlake.operators.ingestion import loading
from wardlake.operators.ingestion.bundles import count_resources
from wardlake.operators.ingestion.resources import (
    CLINICAL_TYPES,
    MEDICATION_REQUEST,
    ResourceType,
)
from wardlake.operators.modules.structure import validate_modules
from wardlake.operators.privacy import budget, lineage, noise, slicing
from wardlake.plans import discover_jobs
from wardlake.schemas import CLINICAL_TABLES
from wardlake.session import create_session, get_local_settings
from wardlake.sources import files
from wardlake.sources.datasets import DATASETS
from wardlake.sources.namespace import PROTECTED, RAW, Namespace
from wardlake.sources.scratch import materialize
from wardlake.sources.versioned import day_label
from wardlake.streaming import bundles

logger = logging.getLogger(__name__)

Arguments = argparse.Namespace

_CLINICAL_TABLE_NAMES = [spec.name for spec in CLINICAL_TABLES]
_LOAD_POLICIES = {
    "table-by-table": loading.load_table_by_table,
    "atomic": loading.load_atomically,
}
_MAX_DISPLAY_ROWS = 200


def init(spark: SparkSession, arguments: Arguments) -> None:
    """Create the namespace and the missing clinical tables, and describe them."""
    namespace = _get_namespace(spark, arguments)
    types = [
        kind.with_code() if arguments.codes else kind
        for kind in _get_resource_types(arguments)
    ]
    maintenance.initialise_tables(namespace, [kind.table for kind in types])
    _show_report(maintenance.describe_tables(namespace))


def start_up(spark: SparkSession, arguments: Arguments) -> bool:
    """Register the stored tables in the catalog, create the missing ones, and count their rows."""
    return _show_report(
        maintenance.recover_and_create_tables(_get_namespace(spark, arguments)),
        failure="status = 'failed'",
    )


def inventory(spark: SparkSession, arguments: Arguments) -> None:
    """Count the landed files and resources per date and resource type."""
    counts = count_resources(files.read_landing(spark, arguments.root))
    _save_or_show(counts.orderBy("landing_date", "resource_type"), arguments)


def ingest(spark: SparkSession, arguments: Arguments) -> bool:
    """Load one date's landed bundles through the quality gate."""
    namespace = _get_namespace(spark, arguments)
    types = _get_resource_types(arguments)
    landed = files.read_landing(
        spark, arguments.root, arguments.date, multiline=not arguments.json_lines
    )
    if arguments.policy == "quarantine":
        table = loading.load_with_quarantine(namespace, landed, types)
        return _show_report(
            table.scan(table.segments_with([day_label(arguments.date)])).select(
                *table.spec.columns
            )
        )
    batches = _LOAD_POLICIES[arguments.policy](namespace, landed, types)
    return _show_report(
        loading.build_batch_report(spark, batches), failure="size(failed_rules) > 0"
    )


def replay(spark: SparkSession, arguments: Arguments) -> None:
    """Check the mended files of a date again, load their repaired resources, and show what stays in quarantine."""
    landed = files.read_landing(spark, arguments.root, arguments.date)
    table = loading.replay_mended(
        _get_namespace(spark, arguments), landed, _get_resource_types(arguments)
    )
    _show_report(table.read().filter(load_date("file_path") == arguments.date))


def catch_up(spark: SparkSession, arguments: Arguments) -> None:
    """Load every bundle that has landed since the last call, whatever its date."""
    namespace = _get_namespace(spark, arguments)
    bundles.ingest_new_files(namespace, arguments.root, _get_resource_types(arguments))
    verdicts = namespace[bundles.LANDED_FILES.name].read()
    _show_report(
        verdicts.groupBy("landing_date", "quarantined")
        .count()
        .orderBy("landing_date", ascending=False)
    )


def import_dataset(spark: SparkSession, arguments: Arguments) -> None:
    """Make a Parquet dataset, such as the knowledge graph, the next snapshot of the table of its name."""
    rows = spark.read.schema(DATASETS[arguments.table].ddl).parquet(arguments.input)
    _get_namespace(spark, arguments).save(arguments.table, rows)


def register_images(spark: SparkSession, arguments: Arguments) -> None:
    """Append the metadata of those retinal images in a Parquet delivery that are not registered yet."""
    imaging.register_images(
        _get_namespace(spark, arguments), spark.read.parquet(arguments.input)
    )


def validate(spark: SparkSession, arguments: Arguments) -> bool:
    """Check the five stored tables against their quality rules."""
    namespace = _get_namespace(spark, arguments)
    tables = {
        name: namespace[name].read()
        for name in _CLINICAL_TABLE_NAMES
        if name in namespace
    }
    if missing := [name for name in _CLINICAL_TABLE_NAMES if name not in tables]:
        logger.error("%s has no tables %s", namespace.name, ", ".join(missing))
    if not tables:
        return True
    results = materialize(quality.evaluate_rules(tables))
    _show_report(
        results.filter("NOT success").select(
            "table_name", "rule", "column_name", "failing_rows"
        )
    )
    return _show_report(
        quality.summarise_rule_results(results), failure="failed > 0"
    ) or bool(missing)


def history(spark: SparkSession, arguments: Arguments) -> None:
    """List the snapshots of tables, newest first."""
    snapshots = maintenance.get_snapshot_history(
        _get_namespace(spark, arguments), arguments.tables
    )
    snapshots.show(snapshots.count(), truncate=False)


def rollback(spark: SparkSession, arguments: Arguments) -> None:
    """Make an earlier snapshot of a table current again."""
    _get_namespace(spark, arguments)[arguments.table].rollback(arguments.snapshot)


def delete_load(spark: SparkSession, arguments: Arguments) -> None:
    """Withdraw one landing date's rows from a table."""
    maintenance.delete_load(
        _get_namespace(spark, arguments)[arguments.table], arguments.date
    )


def sql(spark: SparkSession, arguments: Arguments) -> None:
    """Run a SQL query over the stored tables, named like raw_landing.patients."""
    for name in (arguments.namespace, *arguments.also):
        namespace = Namespace(spark, _get_warehouse_dir(spark, arguments), name)
        for table_name in namespace.table_names():
            namespace.register(table_name)
    _save_or_show(spark.sql(arguments.query), arguments)


def slice_extract(spark: SparkSession, arguments: Arguments) -> None:
    """Release a Parquet extract by l-diverse slicing, unless it lacks diversity even as a whole."""
    records = spark.read.parquet(arguments.input)
    secret = noise.get_release_secret(spark)
    _save_or_show(
        slicing.slice_by_demographics(records, arguments.l, secret, arguments.key),
        arguments,
    )


def releases(spark: SparkSession, arguments: Arguments) -> None:
    """List the protected releases, newest first, with the privacy budget spent on each source so far."""
    listed = lineage.list_releases(
        Namespace(spark, _get_warehouse_dir(spark, arguments), PROTECTED)
    )
    _save_or_show(listed.orderBy("released_at", ascending=False), arguments)


def verify_release(spark: SparkSession, arguments: Arguments) -> bool:
    """Hash a release's files again and compare them with its lineage events."""
    events = lineage.verify_release(
        Namespace(spark, _get_warehouse_dir(spark, arguments), PROTECTED),
        arguments.release_id,
    )
    events = materialize(
        events.select("folder", "source_snapshot", "row_count", "verified")
    )
    return _show_report(events, failure="NOT verified") or events.isEmpty()


def digest_objects(spark: SparkSession, arguments: Arguments) -> None:
    """List the size, hash and number of copies of every file below a folder."""
    _save_or_show(
        integrity.compute_object_digests(files.read_objects(spark, arguments.folder)),
        arguments,
    )


def check_modules(spark: SparkSession, arguments: Arguments) -> bool:
    """Check the structure of every module document below a folder."""
    report = materialize(
        validate_modules(files.read_module_drafts(spark, arguments.folder))
    )
    _save_or_show(report, arguments)
    return not report.filter("decision != 'valid'").isEmpty()


def run(spark: SparkSession, arguments: Arguments) -> None:
    """Run one of the ready-made jobs over a folder of datasets or over a namespace."""
    job = discover_jobs()[arguments.job]
    options = dict(arguments.options)
    if arguments.store and "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = _get_warehouse_dir(spark, arguments)
    _save_or_show(job(spark, arguments.data, **options), arguments)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardlake", description="A clinical lakehouse on PySpark."
    )
    parser.add_argument(
        "--warehouse",
        help="folder or URI of the tables (default: spark.sql.warehouse.dir)",
    )
    parser.add_argument("--namespace", default=RAW, help="(default: %(default)s)")
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run with settings suited to a single machine",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def argument(name: str, **settings: object) -> argparse.ArgumentParser:
        holder = argparse.ArgumentParser(add_help=False)
        holder.add_argument(name, **settings)
        return holder

    def command(action: Callable, *arguments: argparse.ArgumentParser) -> None:
        name = action.__name__.replace("_", "-")
        purpose = action.__doc__
        commands.add_parser(
            name, help=purpose, description=purpose, parents=arguments
        ).set_defaults(action=action)

    root = argument(
        "--root", required=True, help="the folder that holds landing/YYYY-MM-DD/*.json"
    )
    day = argument("--date", required=True, type=_calendar_date, metavar="YYYY-MM-DD")
    medications = argument(
        "--medications",
        action="store_true",
        help="include prescriptions as a sixth table",
    )
    save = argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )

    command(
        init,
        medications,
        argument(
            "--codes", action="store_true", help="give new tables a column of codes"
        ),
    )
    command(start_up)
    command(inventory, root, save)
    command(
        ingest,
        root,
        day,
        medications,
        argument(
            "--policy",
            choices=[*_LOAD_POLICIES, "quarantine"],
            default="table-by-table",
        ),
        argument(
            "--json-lines", action="store_true", help="each line of a file is a bundle"
        ),
    )
    command(replay, root, day, medications)
    command(catch_up, root, medications)
    command(
        import_dataset, argument("table", choices=sorted(DATASETS)), argument("input")
    )
    command(register_images, argument("input"))
    command(validate)
    command(history, argument("tables", nargs="*", default=_CLINICAL_TABLE_NAMES))
    command(
        rollback, argument("table"), argument("--snapshot", required=True, type=int)
    )
    command(delete_load, argument("table"), day)
    command(
        sql,
        argument("query"),
        argument("--also", nargs="+", default=[], help="further namespaces"),
        save,
    )
    command(
        slice_extract,
        argument("input"),
        argument(
            "-l",
            required=True,
            type=int,
            help="distinct diagnoses that every bucket needs",
        ),
        argument(
            "--key", default="record_id", help="a column that identifies each record"
        ),
        save,
    )
    command(releases, save)
    command(verify_release, argument("release_id"))
    command(digest_objects, argument("folder"), save)
    command(check_modules, argument("folder"), save)
    command(
        run,
        argument(
            "job",
            choices=sorted(discover_jobs()),
            metavar="job",
            help="one of: %(choices)s",
        ),
        argument(
            "options",
            nargs="*",
            type=_job_option,
            metavar="NAME=VALUE",
            help="further arguments of the job",
        ),
        argument(
            "--data",
            required=True,
            help="a folder of <name>.parquet datasets, or <warehouse>/<namespace>",
        ),
        argument(
            "--store",
            action="store_true",
            help="let the job write to the warehouse instead of scratch space",
        ),
        save,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    settings = get_local_settings(arguments.local) if arguments.local else {}
    spark = SparkSession.getActiveSession() or create_session(settings=settings)
    if not spark.conf.get(noise.SECRET_SETTING, os.environ.get(noise.SECRET_VARIABLE)):
        spark.conf.set(noise.SECRET_SETTING, secrets.token_hex())
    try:
        return 1 if arguments.action(spark, arguments) else 0
    except (budget.BudgetExceeded, slicing.NotDiverse) as refusal:
        logger.error("nothing was released: %s", refusal)
        return 1


def _calendar_date(text: str) -> date:
    return datetime.strptime(text, "%Y-%m-%d").date()


def _job_option(text: str) -> tuple[str, object]:
    """``NAME=VALUE``, with a value that is JSON, a date or else plain text."""
    name, value = text.split("=", 1)
    for convert in (json.loads, _calendar_date):
        with suppress(ValueError):
            return name, convert(value)
    return name, value


def _get_warehouse_dir(spark: SparkSession, arguments: Arguments) -> str:
    return arguments.warehouse or spark.conf.get("spark.sql.warehouse.dir")


def _get_namespace(spark: SparkSession, arguments: Arguments) -> Namespace:
    return Namespace(spark, _get_warehouse_dir(spark, arguments), arguments.namespace)


def _get_resource_types(arguments: Arguments) -> Sequence[ResourceType]:
    return (
        (*CLINICAL_TYPES, MEDICATION_REQUEST)
        if arguments.medications
        else CLINICAL_TYPES
    )


def _show_report(report: DataFrame, failure: str | None = None) -> bool:
    """Print a report, and say whether any of its rows meets the condition ``failure``."""
    report.show(_MAX_DISPLAY_ROWS, truncate=False)
    return failure is not None and not report.filter(failure).isEmpty()


def _save_or_show(result: DataFrame, arguments: Arguments) -> None:
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        _show_report(result)

"""Build, check and query a marketplace warehouse.

The exit status is 0 on success, 1 if data failed a check, and 2 if the request was refused.
"""

from __future__ import annotations

import argparse
import dataclasses
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starmart import catalog
from starmart.analysis import adhoc
from starmart.builds import conformed, layered
from starmart.builds import jobs as builds
from starmart.estimates.models import MODELS
from starmart.history.jobs import snapshot_merchants
from starmart.ingest.raw_layer import export_raw_tables, load_raw_layer
from starmart.metrics.definitions import build_definitions_df
from starmart.metrics.query import evaluate_metrics
from starmart.operators.profile import count_table_rows
from starmart.plans.conformed.star import ConformedStar
from starmart.plans.layered.star import TABLES, LayeredStar
from starmart.plans.staging import Staging
from starmart.quality.publish import RefusedTableError
from starmart.quality.suite import ALL_CHECKS
from starmart.session import get_session
from starmart.settings import DEFAULTS, Settings
from starmart.sources.reader import Sources
from starmart.sources.store import MissingTableError
from starmart.sources.warehouse import Warehouse
from starmart.streaming.feeds import FollowFeed

OK, FAILED_CHECKS, REFUSED = 0, 1, 2

_FAILED_CHECK = "status = 'fail'"
_FAILED_GATE = "status != 'published'"
# How a row of a job's result says that data failed, by a column that only such reports have.
_FAILURE_CONDITIONS = {
    "failing_rows": _FAILED_CHECK,
    "step_type": _FAILED_CHECK,
    "failed_checks": _FAILED_GATE,
    "passed": "NOT passed",
}

Command = Callable[[SparkSession, Namespace], int]
AnyStar = TypeVar("AnyStar", LayeredStar, ConformedStar)


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command is None:
        print(
            "\n".join(
                f"{name:36}{catalog.get_job_summary(job)}"
                for name, job in catalog.JOBS.items()
            )
        )
        return OK
    try:
        return args.command(get_session(dict(args.conf)), args)
    except (
        RefusedTableError,
        MissingTableError,
        ValueError,
        AnalysisException,
    ) as error:
        print(f"starmart: {error}", file=sys.stderr)
        return FAILED_CHECKS if isinstance(error, RefusedTableError) else REFUSED


def load(spark: SparkSession, args: Namespace) -> int:
    """Land the eight source tables from CSV in WAREHOUSE/raw."""
    warehouse = Warehouse(spark, args.warehouse)
    tables = load_raw_layer(
        warehouse,
        args.csv,
        args.declared_types,
        one_record_per_line=args.one_record_per_line,
    )
    return _output_result(count_table_rows(tables), args) if args.rows else OK


def export(spark: SparkSession, args: Namespace) -> int:
    """Write the eight source tables as CSV."""
    export_raw_tables(Sources(spark, args.source), args.csv)
    return OK


def build(spark: SparkSession, args: Namespace) -> int:
    """Rebuild the layered warehouse, or a part of it."""
    tables = layered.select_tables(args.select, args.upstream, args.downstream)
    return _output_result(
        builds.build_layered_warehouse(
            spark, args.source, args.warehouse, _build_settings(args), tables
        ),
        args,
    )


def build_all(spark: SparkSession, args: Namespace) -> int:
    """Rebuild the layered warehouse, snapshot the merchants and run all checks."""
    checks = layered.select_checks(warn=args.warn)
    report = builds.build_snapshot_and_check(
        spark, args.source, args.warehouse, _build_settings(args), args.date, checks
    )
    return _output_result(report, args, failure=_FAILED_CHECK)


def build_gated(spark: SparkSession, args: Namespace) -> int:
    """Validate the sources and rebuild the layered warehouse, publishing only tables that pass."""
    report = builds.build_gated_warehouse(
        spark, args.source, args.warehouse, _build_settings(args)
    )
    return _output_result(report, args, failure=_FAILED_GATE)


def build_conformed(spark: SparkSession, args: Namespace) -> int:
    """Rebuild the conformed warehouse."""
    return _output_result(
        builds.build_conformed_warehouse(
            spark, args.source, args.warehouse, _build_settings(args)
        ),
        args,
    )


def check(spark: SparkSession, args: Namespace) -> int:
    """Run the check suite on the sources and the stored layered warehouse."""
    checks = layered.select_checks(args.generic_only, args.warn)
    report = builds.run_check_suite(
        spark, args.source, args.warehouse, _build_settings(args), checks
    )
    return _output_result(report, args, failure=_FAILED_CHECK)


def violations(spark: SparkSession, args: Namespace) -> int:
    """Show what breaks one check."""
    checks = {declared.name: declared for declared in ALL_CHECKS}
    if args.check not in checks:
        raise ValueError(
            f"there is no check {args.check}; names have the form table.column.check_type"
        )
    return _output_result(
        checks[args.check].violations(_create_star(LayeredStar, spark, args).table),
        args,
        failure="true",
    )


def snapshot(spark: SparkSession, args: Namespace) -> int:
    """Merge merchant extracts into the stored history."""
    return _output_result(
        snapshot_merchants(
            spark, args.source, args.warehouse, args.date, args.from_current
        ),
        args,
    )


def metrics(spark: SparkSession, args: Namespace) -> int:
    """Evaluate metrics at any grouping and filter, or list them."""
    if not args.metric:
        return _output_result(build_definitions_df(spark), args)
    return _output_result(
        evaluate_metrics(
            _create_star(ConformedStar, spark, args), args.metric, args.by, args.where
        ),
        args,
    )


def sql(spark: SparkSession, args: Namespace) -> int:
    """Run SQL on the warehouse's models and histories, and show the last statement's rows."""
    star = _create_star(ConformedStar if args.conformed else LayeredStar, spark, args)
    adhoc.register_model_views(star)
    if args.warehouse:
        adhoc.register_history_views(Warehouse(spark, args.warehouse))
    if args.conformed:
        conformed.register_serving_views(star)
    return _output_result(adhoc.run_script(spark, args.script), args)


def score(spark: SparkSession, args: Namespace) -> int:
    """Score carts or payment attempts with a model stored earlier."""
    staging = Staging(spark, args.source)
    warehouse = Warehouse(spark, args.warehouse)
    return _output_result(
        MODELS[args.model].score(staging, warehouse, args.since), args
    )


def tables(spark: SparkSession, args: Namespace) -> int:
    """List a warehouse's tables, or the folders that they no longer use."""
    warehouse = Warehouse(spark, args.warehouse)
    for name in warehouse.table_names():
        table = warehouse.table(name)
        for line in (
            table.unused_folders()
            if args.unused
            else [f"{name:48}{table.size_in_bytes():>16,} bytes"]
        ):
            print(line)
    return OK


def run(spark: SparkSession, args: Namespace) -> int:
    """Run any job by name."""
    job = catalog.JOBS[args.job]
    options = {
        "warehouse_dir": args.warehouse,
        "settings": _build_settings(args) if args.set else None,
        "feed": FollowFeed() if args.follow else None,
    }
    given = {name: value for name, value in options.items() if value is not None}
    for name in given:
        if not catalog.accepts_parameter(job, name):
            raise ValueError(f"the job {args.job} takes no {name}")
    rows = job(spark, args.source, **given)
    # A check that is no report lists its violations, so any row is a failure.
    otherwise = "true" if args.job.startswith("check_") else None
    return _output_result(
        rows,
        args,
        next(
            (
                _FAILURE_CONDITIONS[name]
                for name in rows.columns
                if name in _FAILURE_CONDITIONS
            ),
            otherwise,
        ),
    )


def _output_result(rows: DataFrame, args: Namespace, failure: str | None = None) -> int:
    """Write or show a result. The run has failed if any row meets the condition ``failure``."""
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.show, truncate=False)
    return FAILED_CHECKS if failure and not rows.filter(failure).isEmpty() else OK


def _create_star(kind: type[AnyStar], spark: SparkSession, args: Namespace) -> AnyStar:
    return kind(spark, args.source, args.warehouse, _build_settings(args))


def _build_settings(args: Namespace) -> Settings:
    defaults = dataclasses.asdict(DEFAULTS)
    changes = {}
    for name, text in args.set:
        if name not in defaults:
            raise ValueError(
                f"there is no setting {name}; choose from {', '.join(defaults)}"
            )
        changes[name] = (
            date.fromisoformat(text)
            if isinstance(defaults[name], date)
            else type(defaults[name])(text)
        )
    return dataclasses.replace(DEFAULTS, **changes)


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("jobs", help="List the jobs that `run` knows.").set_defaults(
        command=None
    )

    def add(
        command: Command, source: bool = True, warehouse: str | None = "required"
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        if source:
            sub.add_argument("--source", required=True, help="folder of source tables")
        if warehouse:
            sub.add_argument(
                "--warehouse",
                required=warehouse == "required",
                help="folder of stored tables",
            )
        repeatable = {
            "action": "append",
            "default": [],
            "type": _assignment,
            "metavar": "NAME=VALUE",
        }
        sub.add_argument(
            "--set", **repeatable, help="change a setting, such as as_of=2026-07-31"
        )
        sub.add_argument("--conf", **repeatable, help="set a Spark option")
        sub.add_argument(
            "--show", type=int, default=100, metavar="N", help="number of rows to print"
        )
        sub.add_argument(
            "--output", help="new folder to write the whole result to, as Parquet"
        )
        return sub

    sub = add(load, source=False)
    sub.add_argument(
        "--csv", required=True, help="folder with one headered export per table"
    )
    sub.add_argument(
        "--declared-types",
        action="store_true",
        help="use declared types and defaults; don't infer",
    )
    sub.add_argument(
        "--one-record-per-line",
        action="store_true",
        help="no value has a line break: read in parallel",
    )
    sub.add_argument("--rows", action="store_true", help="print each table's row count")

    add(export, warehouse=None).add_argument(
        "--csv", required=True, help="new folder for the exports"
    )

    sub = add(build)
    sub.add_argument(
        "--select",
        nargs="+",
        default=TABLES,
        metavar="TABLE",
        help="rebuild only these tables",
    )
    sub.add_argument(
        "--upstream", action="store_true", help="and all that they depend on"
    )
    sub.add_argument(
        "--downstream", action="store_true", help="and all that depends on them"
    )

    warn = {
        "nargs": "+",
        "default": (),
        "metavar": "PATTERN",
        "help": "checks that only warn, such as 'raw_*'",
    }
    sub = add(build_all)
    sub.add_argument(
        "--date",
        type=date.fromisoformat,
        default=date.today(),
        help="day of the run; by default today",
    )
    sub.add_argument("--warn", **warn)

    add(build_gated)
    add(build_conformed)

    sub = add(check)
    sub.add_argument(
        "--generic-only", action="store_true", help="leave out the five assertions"
    )
    sub.add_argument("--warn", **warn)

    add(violations, warehouse="optional").add_argument(
        "check", help="such as raw_users.email.unique"
    )

    sub = add(snapshot)
    sub.add_argument(
        "--date", type=date.fromisoformat, help="apply only the extract of this day"
    )
    sub.add_argument(
        "--from-current",
        action="store_true",
        help="take raw_merchants as that day's extract, or today's",
    )

    sub = add(metrics, warehouse="optional")
    sub.add_argument(
        "metric", nargs="*", help="metric names; give none to list their definitions"
    )
    sub.add_argument(
        "--by", nargs="+", default=(), metavar="COLUMN", help="columns to group by"
    )
    sub.add_argument("--where", help="SQL condition on the metrics' views")

    sub = add(sql, warehouse="optional")
    sub.add_argument("script", help="statements separated by semicolons")
    sub.add_argument(
        "--conformed",
        action="store_true",
        help="query the conformed star and its serving views",
    )

    sub = add(score)
    sub.add_argument("model", choices=MODELS)
    sub.add_argument(
        "--since", type=date.fromisoformat, required=True, help="first day to score"
    )

    add(tables, source=False).add_argument(
        "--unused", action="store_true", help="list folders that can be removed"
    )

    sub = add(run, warehouse="optional")
    sub.add_argument(
        "job", choices=catalog.JOBS, metavar="JOB", help="a name from `starmart jobs`"
    )
    sub.add_argument(
        "--follow",
        action="store_true",
        help="stream the files that are new in the source folder",
    )
    return parser

"""The command line. A command exits with 1 if a model, check or task failed, and else with 0."""

import inspect
import logging
from argparse import ArgumentParser
from argparse import Namespace as Arguments
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone
from decimal import Decimal
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from starmart.incremental.cycle import catch_up
from starmart.jobs import discover_jobs
from starmart.models.definitions import MODELS, TABLES
from starmart.models.releases import get_released_versions
from starmart.models.revenue import RevenueRule
from starmart.models.star_schema import StarSchema
from starmart.plans import full, refresh, resume, tasks
from starmart.plans.build import Build
from starmart.quality.audit import get_last_audit
from starmart.quality.stored import audit_namespace
from starmart.session import session_builder
from starmart.sources.csv_export import EXPORT_FOLDER, list_superseded_exports
from starmart.storage.namespace import Environment, Namespace
from starmart.storage.scratch import materialize
from starmart.storage.table import TARGET_FILE_BYTES
from starmart.streaming import facts, line_changes, price_alerts, sales_report
from starmart.streaming.batches import Pace

_STREAMS = {
    "line_fact": facts.start_line_fact,
    "order_fact": facts.start_order_fact,
    "sales_report": sales_report.start_sales_report,
    "line_states": line_changes.start_line_states,
    "change_windows": line_changes.start_change_windows,
    "price_alerts": price_alerts.start_price_alerts,
}

# The jobs that report on checks or tasks, each with the condition on a row that means a failure.
_FAILURE_CONDITIONS = {
    "quality_report": "NOT passed",
    "build_marts": f"status != '{full.PASSED}'",
    "stage_build_tasks": f"state != '{tasks.SUCCESS}'",
    **{name: "true" for name in discover_jobs() if name.startswith("check_")},
}


@dataclass
class Commands:
    """The commands that need Spark. Each tells whether it succeeded; its docstring is its help."""

    spark: SparkSession
    args: Arguments

    def build(self) -> bool:
        """Build and check all models, and record a release if all pass."""
        return self._report(full.release(self._build()))

    def run(self) -> bool:
        """Build all models without checks and show control totals."""
        published = full.build_unchecked(self._build())
        _show_and_return(
            full.control_totals({name: published[name] for name in TABLES})
        )
        return True

    def test(self) -> bool:
        """Run all declared checks on what the target holds; a missing model fails."""
        report, passed = audit_namespace(self._target())
        _show_and_return(report)
        return passed

    def catch_up(self) -> bool:
        """Apply line changes, account changes and price lists since the extract to all tables."""
        _show_and_return(catch_up(self._target(), self.args.sources))
        return True

    def refresh(self) -> bool:
        """Rebuild changed models and their dependents, reading other tables from a base."""
        base = self._namespace(self.args.base) if self.args.base else None
        return self._report(
            refresh.refresh(self._star(), self.args.models, self._target(), base)
        )

    def resume(self) -> bool:
        """Start an unchecked build under an id, or finish the build that has this id."""
        resume.attempt_build(self._star(), self._target(), self.args.build_id)
        _show_and_return(resume.get_build_progress(self._target()))
        return True

    def branch(self) -> bool:
        """Run all tasks, or one, in the namespace of a branch within the target's environment."""
        environment = self._target().environment
        args = self.args
        if args.task:
            namespace = environment.namespace(tasks.get_branch_namespace(args.name))
            result = tasks.run_task(Build(self._star(), namespace), args.task)
            print(result)
            return result.state == tasks.SUCCESS
        log = tasks.build_branch(self._star(), environment, args.name)
        return _show_and_return(log).where(f"state != '{tasks.SUCCESS}'").isEmpty()

    def job(self) -> bool:
        """Run any job with the target as its namespace, and show or store its result."""
        args = self.args
        job = discover_jobs()[self.args.name]
        target = self._target()
        offered = {
            "namespace": target,
            "marts": target,
            "environment": target.environment,
        }
        times = {"run_time": args.run_time, "extracted_at": args.extracted_at}
        options = _filter_kwargs(job, {**offered, **times})
        options.update(_parse_option(job, option) for option in args.option)
        rows = job(self.spark, args.sources, **options)
        rows = materialize(rows) if args.name in _FAILURE_CONDITIONS else rows
        _show_and_return(
            target.table(args.save_as).replace(rows) if args.save_as else rows
        )
        if args.name in _FAILURE_CONDITIONS:
            return rows.where(_FAILURE_CONDITIONS[args.name]).isEmpty()
        outcome = get_last_audit(target, args.name)
        return outcome is None or not outcome.failed_checks

    def stream(self) -> bool:
        """Feed the target's live tables from the Parquet files that arrive in an inbox."""
        args, start = self.args, _STREAMS[self.args.name]
        sources = _filter_kwargs(start, {"location": args.sources}).values()
        pace = Pace(args.every, args.max_batch_bytes)
        start(self._target(), *sources, *args.inboxes, pace=pace).awaitTermination()
        return True

    def maintain(self) -> bool:
        """Compact the target's tables, put them in the catalog and list folders no longer used."""
        target = self._target()
        released = get_released_versions(target)
        for name in target.table_names():
            table = target.table(name)
            table.compact(self.args.file_bytes)
            table.register()
            for folder in table.unused_folders(
                keep=[released[name]] if name in released else []
            ):
                print(folder)
        for name in target.view_names():
            target.register(name)
        for folder in list_superseded_exports(
            self.spark, (target.folder / EXPORT_FOLDER).path
        ):
            print(folder)
        return True

    def _namespace(self, qualified: str) -> Namespace:
        environment, _, name = qualified.partition(".")
        return Environment(self.spark, self.args.root, environment).namespace(
            name or "marts"
        )

    def _target(self) -> Namespace:
        return self._namespace(self.args.target)

    def _star(self) -> StarSchema:
        args = self.args
        options = {"rule": RevenueRule(args.max_discount), "prefix": args.prefix}
        return StarSchema.for_build(
            self.spark,
            args.sources,
            self._target(),
            args.run_time,
            args.extracted_at,
            **options,
        )

    def _build(self) -> Build:
        return Build(self._star(), self._target())

    def _report(self, result: full.BuildResult) -> bool:
        _show_and_return(result.to_frame(self.spark))
        return result.passed


def _show_and_return(rows: DataFrame) -> DataFrame:
    rows.show(40, truncate=40)
    return rows


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _filter_kwargs(function, offered: dict) -> dict:
    parameters = inspect.signature(function).parameters
    return {name: value for name, value in offered.items() if name in parameters}


def _parse_option(job, option: str) -> tuple[str, object]:
    name, _, text = option.partition("=")
    declared = job.__annotations__.get(name)
    if declared is None:
        raise SystemExit(f"{job.__name__} has no parameter {name!r}")
    kind, *_ = get_args(declared) or [declared]
    parsers = {date: date.fromisoformat, datetime: _instant}
    parse = kind if kind in (int, float, Decimal) else parsers.get(kind, str)
    is_list = get_origin(declared) is Sequence
    return name, list(map(parse, text.split(","))) if is_list else parse(text)


def _build_parser() -> ArgumentParser:
    storing = ArgumentParser(add_help=False)
    storing.add_argument(
        "--root", required=True, help="shared folder that holds all environments"
    )
    storing.add_argument(
        "--target", default="dev", help="environment[.namespace]; default: dev"
    )

    reading = ArgumentParser(add_help=False, parents=[storing])
    reading.add_argument(
        "--sources", required=True, help="Parquet folder or catalog:<schema>"
    )

    timed = ArgumentParser(add_help=False, parents=[reading])
    timed.add_argument("--run-time", type=_instant, help="ISO time; default: now")
    timed.add_argument(
        "--extracted-at",
        type=_instant,
        help="ISO time of the extract; default: a given run time",
    )

    building = ArgumentParser(add_help=False, parents=[timed])
    building.add_argument(
        "--prefix", default="src_", help="start of the source tables' names"
    )
    building.add_argument(
        "--max-discount", type=Decimal, help="cap discounts at this fraction"
    )

    parser = ArgumentParser(
        prog="starmart", description="Build and query the sales mart."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="List the jobs.")

    def command(method, parent: ArgumentParser) -> ArgumentParser:
        return commands.add_parser(
            method.__name__, parents=[parent], help=method.__doc__
        )

    for method in (Commands.build, Commands.run):
        command(method, building)
    command(Commands.test, storing).add_argument(
        "--sources", help="not needed; views name theirs"
    )
    command(Commands.catch_up, reading)
    refreshing = command(Commands.refresh, building)
    refreshing.add_argument("models", nargs="+", choices=MODELS, metavar="model")
    refreshing.add_argument(
        "--base", help="environment[.namespace] to read other tables from"
    )
    command(Commands.resume, building).add_argument("build_id")
    branching = command(Commands.branch, building)
    branching.add_argument("name")
    branching.add_argument("--task", help="run only this task, such as fct_orders.test")
    running = command(Commands.job, timed)
    running.add_argument("name", choices=discover_jobs(), metavar="name")
    running.add_argument(
        "--option", action="append", default=[], metavar="PARAMETER=VALUE"
    )
    running.add_argument(
        "--save-as", metavar="TABLE", help="store the result in the target"
    )
    streaming = command(Commands.stream, reading)
    streaming.add_argument("name", choices=_STREAMS)
    streaming.add_argument(
        "inboxes", nargs="+", help="a folder; for order_fact, orders then lines"
    )
    streaming.add_argument(
        "--every", help="keep running at an interval, such as '1 minute'"
    )
    streaming.add_argument(
        "--max-batch-bytes", help="cut a backlog into batches, such as '10g'"
    )
    command(Commands.maintain, storing).add_argument(
        "--file-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="size of compacted files",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name}: {job.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    commands = Commands(session_builder().getOrCreate(), args)
    return 0 if getattr(commands, args.command)() else 1

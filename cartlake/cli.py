"""Run the lake's jobs from the command line."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date, datetime, timezone

from cartlake.bronze.store import format_batch_id
from cartlake.churn.dataset import Fitting
from cartlake.features.job import backfill
from cartlake.lake import Lake
from cartlake.monitoring.drift import METHODS
from cartlake.monitoring.job import retrain_on_drift
from cartlake.plans.daily import STORING_PHASES, DailyRun, stored_row_counts
from cartlake.profiling.study import ProfileReport
from cartlake.serving.views import refresh_dashboard, register_views
from cartlake.session import build_session
from cartlake.silver.feeds import transform_feeds
from cartlake.silver.gate import QualityGateError
from cartlake.silver.integrity import audit_references
from cartlake.silver.tables import Silver
from cartlake.sources.live import LiveSources
from cartlake.sources.tables import ParquetSources, Sources
from cartlake.storage.folders import MissingTableError

MAX_DISPLAY_ROWS = 200


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cartlake").setLevel(logging.INFO)
    try:
        args.handler(Lake(build_session(), args.lake), args)
    except MissingTableError as error:
        raise SystemExit(f"cartlake: {error}; run the earlier phases first") from error
    except QualityGateError as error:
        raise SystemExit(f"cartlake: quality gate failed for {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cartlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, reads_sources: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        subparser.add_argument("--lake", required=True, help="root folder of the lake")
        subparser.add_argument(
            "--run-time",
            type=_parse_utc_time,
            default=datetime.now(timezone.utc),
            help="ISO time that names the run; give the same one to resume (default: now)",
        )
        if reads_sources:
            source_group = subparser.add_mutually_exclusive_group(required=True)
            source_group.add_argument("--extracts", help="folder of Parquet extracts")
            source_group.add_argument(
                "--drop-folder", help="raw files, read with the two databases"
            )
        return subparser

    run_parser = add_command("run", _run_pipeline, reads_sources=True)
    run_parser.add_argument(
        "--feature-date", type=date.fromisoformat, help="default: the run's date"
    )
    run_parser.add_argument(
        "--only", choices=STORING_PHASES, help="run just this phase"
    )
    run_parser.add_argument(
        "--strict", action="store_true", help="stop if a quality gate fails"
    )
    run_parser.add_argument(
        "--full-extracts",
        action=argparse.BooleanOptionalAction,
        help="every batch repeats its whole table, so keep each key's current row "
        "(default: only with --drop-folder, which copies the databases in full)",
    )
    run_parser.add_argument(
        "--all-snapshots", action="store_true", help="train on every feature date"
    )
    retrain_parser = add_command("retrain", _retrain)
    for subparser in (run_parser, retrain_parser):
        subparser.add_argument("--drift-method", choices=METHODS, default=METHODS[0])
        subparser.add_argument(
            "--fit-partitions", type=int, default=Fitting.fit_partitions
        )
        subparser.add_argument("--max-fit-rows", type=int, default=Fitting.max_fit_rows)
    backfill_parser = add_command("backfill", _backfill)
    backfill_parser.add_argument("dates", nargs="+", type=date.fromisoformat)
    backfill_parser.add_argument(
        "--only-missing", action="store_true", help="skip the dates already stored"
    )
    add_command("feeds", _clean_feeds)
    add_command("orphans", _report_orphans, reads_sources=True)
    add_command("explore", _explore, reads_sources=True)
    add_command("dashboard", _show_dashboard)
    add_command("sql", _run_sql).add_argument("statement")
    return parser


def _run_pipeline(lake: Lake, args: argparse.Namespace) -> None:
    """Run all phases, from the sources to the monitored model."""
    daily_run = DailyRun(
        _build_sources(lake, args),
        lake,
        args.run_time,
        args.feature_date or args.run_time.date(),
        full_extracts=(
            bool(args.drop_folder) if args.full_extracts is None else args.full_extracts
        ),
        strict=args.strict,
        all_snapshots=args.all_snapshots,
        fitting=Fitting(args.fit_partitions, args.max_fit_rows),
        drift_method=args.drift_method,
    )
    if args.only:
        getattr(daily_run, args.only)()
    else:
        daily_run.run()
        stored_row_counts(lake).show(MAX_DISPLAY_ROWS, truncate=False)


def _backfill(lake: Lake, args: argparse.Namespace) -> None:
    """Fill the feature store for past dates."""
    backfill(
        Silver.from_store(lake.silver),
        lake.feature_store,
        args.dates,
        args.only_missing,
    )


def _retrain(lake: Lake, args: argparse.Namespace) -> None:
    """Retrain the churn model if the features have drifted."""
    fitting = Fitting(args.fit_partitions, args.max_fit_rows)
    retrain_on_drift(
        lake, args.run_time.date(), method=args.drift_method, fitting=fitting
    ).show()


def _clean_feeds(lake: Lake, args: argparse.Namespace) -> None:
    """Clean the catalogue, promotions, weekly sales and reviews into silver."""
    transform_feeds(lake.bronze, lake.silver, args.run_time).show(truncate=False)


def _report_orphans(lake: Lake, args: argparse.Namespace) -> None:
    """Store and count the rows that refer to something that was never delivered."""
    orphans = lake.reports.table("orphans")
    audit_references(_build_sources(lake, args), orphans, args.run_time.date()).show(
        truncate=False
    )


def _explore(lake: Lake, args: argparse.Namespace) -> None:
    """Store the tables of the exploratory study."""
    report = ProfileReport(Silver.from_store(lake.silver), _build_sources(lake, args))
    report.publish(lake.reports, args.run_time.date()).show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def _show_dashboard(lake: Lake, args: argparse.Namespace) -> None:
    """Show the points of the four dashboard panels."""
    refresh_dashboard(lake).orderBy("panel", "position").show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def _run_sql(lake: Lake, args: argparse.Namespace) -> None:
    """Run a SQL statement over the lake's views."""
    register_views(lake)
    lake.spark.sql(args.statement).show(MAX_DISPLAY_ROWS, truncate=False)


def _build_sources(lake: Lake, args: argparse.Namespace) -> Sources:
    if args.extracts:
        return ParquetSources(lake.spark, args.extracts)
    return LiveSources(lake.spark, args.drop_folder, format_batch_id(args.run_time))


def _parse_utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return (
        parsed.astimezone(timezone.utc)
        if parsed.tzinfo
        else parsed.replace(tzinfo=timezone.utc)
    )

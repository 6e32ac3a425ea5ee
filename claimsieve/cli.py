"""Generate, load and screen claims, refresh the dashboard, and run queries and streams."""

import argparse
import dataclasses
import functools
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from claimsieve.jobs.cleaning import clean_and_screen, cleaning_outcomes
from claimsieve.jobs.dashboard import (
    dashboard_overview,
    publish_dashboard,
    refresh_dashboard,
)
from claimsieve.jobs.labelled_data import generate_labelled_claims
from claimsieve.jobs.reviewer_report import publish_reviewer_report
from claimsieve.jobs.screening import (
    read_snapshot,
    refresh_snapshot,
    screen_claim_files,
    screen_deliveries,
)
from claimsieve.jobs.trial import run_trial
from claimsieve.plans.catalog import named_queries
from claimsieve.reports.panels import reason_summary
from claimsieve.reports.selection import single_filter
from claimsieve.rules.scoring import Baseline
from claimsieve.rules.settings import Thresholds
from claimsieve.session import build_session
from claimsieve.sources.commits import CommitFolder
from claimsieve.sources.exports import resolve_export_path, read_claims_csv
from claimsieve.sources.publishing import publish_claims
from claimsieve.streaming import (
    adaptive,
    audit_matches,
    burst_alerts,
    current_claims,
    intake,
    scoring,
)
from claimsieve.streaming.file_load import start_file_load
from claimsieve.streaming.runner import read_feed
from claimsieve.synthetic import dimensions

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

_DATE_FORMAT_ARG = {
    "action": "append",
    "default": [],
    "metavar": "PATTERN",
    "help": "how CSV files write dates that do not begin with the year, as 'd/M/yyyy'; repeatable",
}
_NO_QUOTED_RECORDS_ARG = {
    "dest": "quoted_records",
    "action": "store_false",
    "help": "a line with all fields is a record of its own, even between two quotes",
}


def generate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write a labelled set of invented claims as CSV."""
    scheme = _make_synthetic_dimensions(spark, args)
    return generate_labelled_claims(args.claims, *scheme, args.output, seed=args.seed)


def trial(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish invented claims as CSV at a fixed path, screen them from there, and validate."""
    scheme = _make_synthetic_dimensions(spark, args)
    options = {"thresholds": _thresholds(args), "seed": args.seed}
    return run_trial(args.claims, *scheme, args.path, args.output, **options).validation


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a claims table as CSV files directly into a folder, for other tools to read."""
    publish_claims(_read_claims(spark, args), args.path)


def screen(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Screen CSV files by their own headers; store the scored claims and the broken records."""
    by_header = functools.partial(screen_claim_files, **_csv_options(args))
    job = screen_deliveries if args.fixed_layout else by_header
    stored = job(
        spark, resolve_export_path(spark, args.files), args.output, _thresholds(args)
    )
    if broken := stored.read("rejects").count():
        print(
            f"{broken} records cannot be read; they are in the table 'rejects' of {args.output}"
        )
    return reason_summary(stored.read("scored"))


def clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge copies, repair categories by a tariff, hold incomplete claims and score the rest."""
    tariff = spark.read.parquet(args.tariff)
    stored = clean_and_screen(
        _read_claims(spark, args), tariff, args.output, _thresholds(args)
    )
    outcome = ("hold_reason", "flagged_before", "is_flagged")
    return cleaning_outcomes(stored).groupBy(*outcome).count().orderBy(*outcome)


def snapshot(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score a claims table and store it, in place of the earlier snapshot."""
    stored = refresh_snapshot(_read_claims(spark, args), args.output, _thresholds(args))
    return reason_summary(stored.read("scored"))


def dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score a claims table and store every dashboard panel."""
    filters = _build_filters(spark, args)
    stored = refresh_dashboard(
        _read_claims(spark, args), filters, args.output, _thresholds(args)
    )
    return dashboard_overview(stored)


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store every dashboard panel from what screen or snapshot stored, without scoring again."""
    scored = read_snapshot(spark, args.snapshot)
    return dashboard_overview(
        publish_dashboard(scored, _build_filters(spark, args), args.output)
    )


def review(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the reviewers' worklists and validation from a snapshot, without scoring again."""
    scored = read_snapshot(spark, args.snapshot)
    return publish_reviewer_report(
        scored, _build_filters(spark, args), args.output
    ).read("validation")


def baseline(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit provider scores and fences on a claims table, and store them for stream-verdicts."""
    Baseline.fit(_read_claims(spark, args), args.iqr_multiplier).save(args.output)


def show(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Print a table that a job last stored in a folder, such as a dashboard's worklist."""
    return CommitFolder(spark, args.folder).latest().read(args.table)


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query on a folder of tables."""
    run = named_queries()[args.name]
    if not args.output:
        return run(spark, args.data_dir)
    stores_tables = "output" in inspect.signature(run).parameters
    result = run(
        spark, args.data_dir, *([f"{args.output}/stored"] if stores_tables else [])
    )
    return CommitFolder(spark, args.output).commit({"result": result}).read("result")


def stream_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the CSV files in a folder that have not been loaded before."""
    start_file_load(spark, args.inbox, args.output, every=args.every).awaitTermination()


def stream_verdicts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Screen arriving claims against a stored baseline."""
    scoring.start_scoring(
        read_feed(spark, args.changes, "claim_changes"),
        Baseline.load(spark, args.baseline),
        args.output,
        z_threshold=args.z_threshold,
        every=args.every,
    ).awaitTermination()


def stream_adaptive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Screen arriving claims by statistics that follow recent prices."""
    adaptive.start_adaptive_scoring(
        read_feed(spark, args.changes, "claim_changes"),
        _read_claims(spark, args),
        args.output,
        thresholds=_thresholds(args),
        every=args.every,
    ).awaitTermination()


def stream_providers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep provider z-scores current while claims change."""
    current_claims.start_provider_scores(
        read_feed(spark, args.changes, "claim_changes"),
        _read_claims(spark, args),
        args.output,
        z_threshold=args.z_threshold,
        every=args.every,
    ).awaitTermination()


def stream_fences(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep each category's exact quartiles and fences current while claims change."""
    current_claims.start_category_fences(
        read_feed(spark, args.changes, "claim_changes"),
        _read_claims(spark, args),
        args.output,
        iqr_multiplier=args.iqr_multiplier,
        every=args.every,
    ).awaitTermination()


def stream_worklist(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the list of flagged claims current while claims change."""
    current_claims.start_worklist(
        read_feed(spark, args.changes, "claim_changes"),
        _read_claims(spark, args),
        args.output,
        thresholds=_thresholds(args),
        every=args.every,
    ).awaitTermination()


def stream_intake(spark: SparkSession, args: argparse.Namespace) -> None:
    """Monitor the change feed per employer, over sliding seven-day windows."""
    changes = read_feed(spark, args.changes, "claim_changes")
    intake.start_intake_windows(
        changes, args.output, every=args.every
    ).awaitTermination()


def stream_bursts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep an alert for each patient with a burst of claims."""
    burst_alerts.start_burst_alerts(
        read_feed(spark, args.claim_feed, "claims"),
        args.output,
        thresholds=_thresholds(args),
        every=args.every,
    ).awaitTermination()


def stream_audits(spark: SparkSession, args: argparse.Namespace) -> None:
    """Match audits with their claims as both arrive."""
    audit_matches.start_audit_matching(
        read_feed(spark, args.claim_feed, "claims"),
        read_feed(spark, args.audit_feed, "claim_audits"),
        args.output,
        every=args.every,
    ).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(prog="claimsieve", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, paths: str, *thresholds: str, aliases: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        sub = commands.add_parser(
            name, aliases=aliases, help=summary, description=summary
        )
        sub.set_defaults(command=command)
        for path in paths.split():
            sub.add_argument(path)
        for field in dataclasses.fields(Thresholds):
            if field.name in thresholds:
                option = f"--{field.name.replace('_', '-')}"
                sub.add_argument(
                    option, type=field.type, default=field.default, help="%(default)s"
                )
        if "claims" in paths.split():
            sub.add_argument(
                "--csv", action="store_true", help="the claims are CSV, not Parquet"
            )
            sub.add_argument("--date-format", **_DATE_FORMAT_ARG)
            sub.add_argument("--no-quoted-records", **_NO_QUOTED_RECORDS_ARG)
        if name.startswith("stream-"):
            sub.add_argument(
                "--every", help="keep running, with batches as often as '5 minutes'"
            )
        return sub

    billing = ("z_threshold", "iqr_multiplier")
    bursts = ("window_days", "min_claims")

    sizes = {
        "claims": 12_000,
        "members": 3_000,
        "providers": 40,
        "employers": 15,
        "seed": 42,
    }
    for sub in (add(generate, "output"), add(trial, "path output", *billing, *bursts)):
        for option, default in sizes.items():
            sub.add_argument(
                f"--{option}", type=int, default=default, help="%(default)s"
            )

    sub = add(screen, "files output", *billing, *bursts, aliases=["screen-files"])
    sub.add_argument("--no-quoted-records", **_NO_QUOTED_RECORDS_ARG)
    layout = sub.add_mutually_exclusive_group()
    layout.add_argument("--date-format", **_DATE_FORMAT_ARG)
    layout.add_argument(
        "--fixed-layout",
        action="store_true",
        help="ignore headers: every line has the columns of the claims table, in their order",
    )

    add(clean, "claims tariff output", *billing, *bursts)
    add(snapshot, "claims output", *billing, *bursts)
    add(baseline, "claims output", "iqr_multiplier")
    add(publish, "claims path")
    add(show, "folder table")

    for sub in (
        add(dashboard, "claims output", *billing, *bursts),
        add(report, "snapshot output"),
        add(review, "snapshot output"),
    ):
        sub.add_argument(
            "--employer", action="append", default=[], help="keep this employer"
        )
        sub.add_argument(
            "--only-flagged", action="store_true", help="keep only flagged claims"
        )
        sub.add_argument(
            "--filters", help="a Parquet table of saved filters, instead of those two"
        )

    sub = add(query, "")
    sub.add_argument(
        "name", choices=sorted(named_queries()), metavar="name", help="%(choices)s"
    )
    sub.add_argument("data_dir")
    sub.add_argument("--output", help="store the result here, as the table 'result'")

    add(stream_files, "inbox output")
    add(stream_verdicts, "changes baseline output", "z_threshold")
    add(stream_adaptive, "changes claims output", *billing)
    add(stream_providers, "changes claims output", "z_threshold")
    add(stream_fences, "changes claims output", "iqr_multiplier")
    add(stream_worklist, "changes claims output", *billing, *bursts)
    add(stream_intake, "changes output")
    add(stream_bursts, "claim_feed output", *bursts)
    add(stream_audits, "claim_feed audit_feed output")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the beginning of its result, if it has one."""
    args = build_parser().parse_args(argv)
    result = args.command(build_session(), args)
    if result is not None:
        result.show(args.rows, truncate=False)


def _read_claims(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.csv:
        return read_claims_csv(
            spark, resolve_export_path(spark, args.claims), **_csv_options(args)
        )
    return spark.read.parquet(args.claims)


def _csv_options(args: argparse.Namespace) -> dict[str, object]:
    return {"date_formats": args.date_format, "quoted_records": args.quoted_records}


def _make_synthetic_dimensions(
    spark: SparkSession, args: argparse.Namespace
) -> list[DataFrame]:
    employers = dimensions.make_employers(spark, args.employers)
    return [
        dimensions.make_members(args.members, employers, seed=args.seed),
        dimensions.make_providers(spark, args.providers),
        dimensions.default_category_costs(spark),
    ]


def _build_filters(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.filters:
        return spark.read.parquet(args.filters)
    return single_filter(spark, args.employer, args.only_flagged)


def _thresholds(args: argparse.Namespace) -> Thresholds:
    names = [field.name for field in dataclasses.fields(Thresholds)]
    return Thresholds(**{name: getattr(args, name) for name in names if name in args})

"""Ingest, validate and store customer reviews on Spark, and export them with role-based masking."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from veilhouse.jobs.backfill import backfill
from veilhouse.jobs.compaction import compact
from veilhouse.jobs.erasure import erase
from veilhouse.jobs.extract import account_details, extract, refresh_and_extract
from veilhouse.jobs.ingest import ingest
from veilhouse.jobs.purge import archive_table, purge_deliveries
from veilhouse.jobs.quality import replay_quarantine
from veilhouse.jobs.retention import sweep
from veilhouse.jobs.vault import Vault, VaultMismatchError
from veilhouse.operators.policy import UnknownRole
from veilhouse.operators.rules import RuleError
from veilhouse.operators.subjects import ErasureList
from veilhouse.plans.catalog import all_plans
from veilhouse.presets import REVIEWS
from veilhouse.session import build_session
from veilhouse.sources import files
from veilhouse.sources.day_table import SchemaMismatch
from veilhouse.sources.deliveries import (
    read_deliveries,
    restore_deliveries,
    read_delivery_stream,
)
from veilhouse.sources.exports import write_csv_parts
from veilhouse.store import Store
from veilhouse.streaming.reviews import append_valid

_USER_ERRORS = (
    UnknownRole,
    RuleError,
    SchemaMismatch,
    VaultMismatchError,
    FileExistsError,
    FileNotFoundError,
    PermissionError,
)


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_store(args: Namespace) -> Store:
    dataset = REVIEWS.with_lenient_times() if args.lenient_times else REVIEWS
    return Store(_get_spark(), args.table, args.quarantine, dataset).configured(
        args.rules, args.policy
    )


def _get_filters(args: Namespace) -> dict[str, str | None]:
    return {name: getattr(args, name) for name in REVIEWS.filters}


def _read_raw_deliveries(store: Store, args: Namespace) -> DataFrame:
    raw_df = read_deliveries(
        store.spark, args.input, store.dataset, args.loaded_at, args.check_header
    )
    if args.erasures:
        raw_df = ErasureList(store.spark.read.parquet(args.erasures)).remove_from(
            raw_df
        )
    return raw_df


def _ingest(args: Namespace) -> None:
    """Validate and cast CSV deliveries, overwrite their partition and export them for a role."""
    store = _build_store(args)
    raw_df = _read_raw_deliveries(store, args)
    ingest(
        store, raw_df, args.exports, args.role, not args.keep_versions, not args.parts
    )


def _extract(args: Namespace) -> None:
    """Export the reviews that match all given filters as CSV, masked for a role."""
    extract(
        _build_store(args), args.role, args.output, not args.parts, **_get_filters(args)
    )


def _refresh(args: Namespace) -> None:
    """Run ingest, then extract from the refreshed table to extract.csv in the exports directory."""
    store = _build_store(args)
    raw_df = _read_raw_deliveries(store, args)
    options = {"refresh": not args.if_missing, "single_file": not args.parts}
    refresh_and_extract(
        store, raw_df, args.role, args.exports, **options, **_get_filters(args)
    )


def _account(args: Namespace) -> None:
    """Export one data subject's account details as CSV, masked for a role."""
    account_details(
        _build_store(args), args.role, args.output, args.reviewer_id, args.email_address
    )


def _watch(args: Namespace) -> None:
    """Stream incoming CSV files and append their valid rows to the table exactly once."""
    store = _build_store(args)
    job = append_valid(
        read_delivery_stream(store.spark, args.input, store.dataset), store
    )
    if args.once:
        job.catch_up(args.checkpoint)
    else:
        job.start(args.checkpoint).awaitTermination()


def _restore(args: Namespace) -> None:
    """Restore archived deliveries as CSV bundles that load with their original arrival times."""
    restore_deliveries(_get_spark().read.parquet(args.archive), args.output)


def _backfill(args: Namespace) -> None:
    """Backfill daily partitions from bundles in batches. Rerun to resume after an interruption."""
    store = _build_store(args)
    backfill(
        store,
        read_deliveries(store.spark, args.input, store.dataset),
        args.days_per_step,
    )


def _replay(args: Namespace) -> None:
    """Repair the formatting of quarantined rows and add those that pass validation to the table."""
    replay_quarantine(_build_store(args))


def _erase(args: Namespace) -> None:
    """Delete all rows of data subjects who requested erasure and write a receipt per request."""
    store = _build_store(args)
    erasures_df = store.spark.read.parquet(args.erasures)
    if args.vault:
        Vault(store, args.vault).erase(erasures_df, args.receipts)
    else:
        erase(store, erasures_df, args.receipts)


def _purge(args: Namespace) -> None:
    """Remove records of data subjects who requested erasure from a delivery archive."""
    spark = _get_spark()
    purge_deliveries(
        archive_table(spark, args.archive),
        spark.read.parquet(args.erasures),
        args.report,
    )


def _tokenise(args: Namespace) -> None:
    """Copy the table with PII replaced by keyed tokens and store the original values in a vault."""
    store = _build_store(args)
    key = files.read_text(store.spark, args.key_file).strip()
    Vault(replace(store, path=args.output), args.vault).deposit(store.rows(), key)


def _detokenise(args: Namespace) -> None:
    """Export a tokenised table as CSV with plaintext values, for a role with full PII access."""
    store = _build_store(args)
    store.require_outside(args.vault, args.output)
    write_csv_parts(Vault(store, args.vault).restore(args.role), args.output)


def _sweep(args: Namespace) -> None:
    """Apply retention: permanently mask PII in old partitions and drop expired partitions."""
    sweep(_build_store(args), args.today, args.mask_after, args.drop_after)


def _compact(args: Namespace) -> None:
    """Rewrite the table, deduplicating reviews that were redelivered unchanged."""
    compact(_build_store(args))


def _list_plans(_args: Namespace) -> None:
    """List the reports and dry runs available to the run command."""
    for name, plan in all_plans().items():
        print(f"{name:29}{plan.__doc__.splitlines()[0]}")


def _run_plan(args: Namespace) -> None:
    """Run a plan on a directory of Parquet tables and write the result as Parquet."""
    all_plans()[args.plan](_get_spark(), args.data).write.parquet(args.output)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _add_table_options(parser: ArgumentParser) -> None:
    parser.add_argument("--table", required=True, help="the day-partitioned table")
    parser.add_argument(
        "--quarantine", help="where rejected rows go (default: TABLE_quarantine)"
    )
    parser.add_argument(
        "--rules", help="a JSON rule set to use instead of the bundled one"
    )
    parser.add_argument(
        "--policy", help="a JSON policy to use instead of the bundled one"
    )
    parser.add_argument(
        "--lenient-times",
        action="store_true",
        help="accept delivered times without seconds or with a fraction of one",
    )


def _add_load_options(parser: ArgumentParser) -> None:
    parser.add_argument("--input", required=True, help="a CSV file or a folder of them")
    parser.add_argument("--exports", required=True, help="a folder outside the table")
    parser.add_argument(
        "--role", default="analytics", help="whom the exports are masked for"
    )
    parser.add_argument(
        "--loaded-at",
        type=_parse_timestamp,
        help="the load's time in UTC (default: now)",
    )
    parser.add_argument(
        "--check-header", action="store_true", help="refuse unusual headers"
    )
    parser.add_argument(
        "--parts", action="store_true", help="export many files in parallel"
    )
    parser.add_argument(
        "--erasures", help="Parquet erasure requests, whose people are left out"
    )


def _add_export_options(parser: ArgumentParser) -> None:
    parser.add_argument("--role", required=True, help="whom the answer is masked for")
    parser.add_argument("--output", required=True, help="the folder of the CSV export")


def _add_filter_options(parser: ArgumentParser) -> None:
    for name in REVIEWS.filters:
        parser.add_argument(
            f"--{name.replace('_', '-')}", help="only rows with exactly this value"
        )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="veilhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, *option_groups: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    subparser = add_command("ingest", _ingest, _add_table_options, _add_load_options)
    subparser.add_argument(
        "--keep-versions", action="store_true", help="do not deduplicate"
    )

    subparser = add_command(
        "extract",
        _extract,
        _add_table_options,
        _add_export_options,
        _add_filter_options,
    )
    subparser.add_argument(
        "--parts", action="store_true", help="write many files in parallel"
    )

    subparser = add_command(
        "refresh", _refresh, _add_table_options, _add_load_options, _add_filter_options
    )
    subparser.add_argument(
        "--if-missing", action="store_true", help="load only if there is no table"
    )

    subparser = add_command(
        "account", _account, _add_table_options, _add_export_options
    )
    subject_group = subparser.add_mutually_exclusive_group(required=True)
    subject_group.add_argument("--reviewer-id")
    subject_group.add_argument("--email-address")

    subparser = add_command("watch", _watch, _add_table_options)
    subparser.add_argument(
        "--input", required=True, help="the folder in which deliveries appear"
    )
    subparser.add_argument(
        "--checkpoint", required=True, help="where the stream keeps its progress"
    )
    subparser.add_argument(
        "--once", action="store_true", help="stop when no file is waiting"
    )

    subparser = add_command("restore", _restore)
    subparser.add_argument(
        "--archive", required=True, help="Parquet with arrived_at and csv_text"
    )
    subparser.add_argument("--output", required=True, help="the folder of bundles")

    subparser = add_command("backfill", _backfill, _add_table_options)
    subparser.add_argument("--input", required=True, help="the folder of bundles")
    subparser.add_argument("--days-per-step", type=int, default=30, metavar="DAYS")

    add_command("replay", _replay, _add_table_options)

    subparser = add_command("erase", _erase, _add_table_options)
    subparser.add_argument(
        "--erasures", required=True, help="the erasure requests, as Parquet"
    )
    subparser.add_argument(
        "--receipts", required=True, help="the Parquet folder of receipts"
    )
    subparser.add_argument("--vault", help="the table's vault, if it is tokenised")

    subparser = add_command("purge", _purge)
    subparser.add_argument(
        "--archive", required=True, help="deliveries, partitioned by arrived_on"
    )
    subparser.add_argument(
        "--erasures", required=True, help="the erasure requests, as Parquet"
    )
    subparser.add_argument(
        "--report", required=True, help="a new folder for the counts per file"
    )

    subparser = add_command("tokenise", _tokenise, _add_table_options)
    subparser.add_argument("--output", required=True, help="the tokenised table")
    subparser.add_argument("--vault", required=True, help="where the clear values go")
    subparser.add_argument(
        "--key-file", required=True, help="a text file with the secret key"
    )

    subparser = add_command(
        "detokenise", _detokenise, _add_table_options, _add_export_options
    )
    subparser.add_argument("--vault", required=True, help="where the clear values are")

    subparser = add_command("sweep", _sweep, _add_table_options)
    subparser.add_argument(
        "--today", type=date.fromisoformat, default=datetime.now(UTC).date()
    )
    subparser.add_argument("--mask-after", type=int, default=30, metavar="DAYS")
    subparser.add_argument("--drop-after", type=int, default=60, metavar="DAYS")

    add_command("compact", _compact, _add_table_options)
    add_command("plans", _list_plans)

    subparser = add_command("run", _run_plan)
    subparser.add_argument("plan", choices=all_plans(), metavar="PLAN")
    subparser.add_argument(
        "--data", required=True, help="the folder of <table>.parquet inputs"
    )
    subparser.add_argument(
        "--output", required=True, help="a new folder for the result"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On a user error, exit with a message and status 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("veilhouse").setLevel(logging.INFO)
    try:
        args.job(args)
    except _USER_ERRORS as exc:
        raise SystemExit(f"veilhouse: {exc}") from exc

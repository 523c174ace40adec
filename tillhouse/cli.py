"""Run and inspect a warehouse. A failed job ends with an error, which a scheduler can act on."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from tillhouse.bronze.backfill import load_in_batches
from tillhouse.bronze.loader import LOAD_STRATEGIES, load_table, reset_table
from tillhouse.functions.dates import utc_now
from tillhouse.identity.entities import publish_golden_records
from tillhouse.identity.master import publish_master_records
from tillhouse.identity.pairs import queue_for_review, score_candidate_pairs
from tillhouse.identity.products import publish_canonical_products
from tillhouse.identity.profiles import materialise_profiles
from tillhouse.identity.verdicts import apply_verdicts, record_verdicts
from tillhouse.plans.run import resume_warehouse, run_warehouse, update_warehouse
from tillhouse.quality.cleaning import clean_order_lines
from tillhouse.quality.outliers import flag_large_payments
from tillhouse.quality.suite import CHECKS, get_applicable_checks, enforce_checks
from tillhouse.reports.catalogue import REPORT_NAMES, run_report
from tillhouse.rollups.audience import AudienceSummary
from tillhouse.rollups.revenue import RevenueSummary
from tillhouse.serving import copies
from tillhouse.serving.exports import EXPORTS
from tillhouse.session import build_session
from tillhouse.silver.star import StoredStar
from tillhouse.sources.database import Database
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.tables import Source
from tillhouse.storage.csv import CsvExport
from tillhouse.storage.warehouse import BRONZE, GOLD, SERVING, SILVER, Warehouse
from tillhouse.streaming.blocks import await_streams
from tillhouse.streaming.feeds import FEED_NAMES, Feeds


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s run %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    options.command(
        Warehouse(build_session(options.master), options.warehouse), options
    )


def run(warehouse: Warehouse, options: Namespace) -> None:
    """Load the source, and build the star schema and the KPI tables from it."""
    build = update_warehouse if options.incremental else run_warehouse
    build(warehouse, _build_source(warehouse, options), options.run_id, options.as_of)


def resume(warehouse: Warehouse, options: Namespace) -> None:
    """Rebuild a layer and those after it from what is stored."""
    resume_warehouse(warehouse, options.layer, options.run_id, options.as_of)


def backfill(warehouse: Warehouse, options: Namespace) -> None:
    """Reset a raw table and its high-water mark, and load it from scratch."""
    name = options.table
    source = _build_source(warehouse, options)
    if not options.resume and warehouse.table(BRONZE, name).current():
        reset_table(warehouse, name, options.run_id)
    if options.batch_rows:
        load_in_batches(warehouse, source, name, options.run_id, options.batch_rows)
    else:
        load_table(warehouse, source, name, options.run_id)


def rollup(warehouse: Warehouse, options: Namespace) -> None:
    """Rebuild the daily summaries, or refresh the revenue of a range of days."""
    star = StoredStar(warehouse)
    if options.days:
        RevenueSummary(warehouse).refresh(star, *options.days, options.run_id)
    else:
        RevenueSummary(warehouse).rebuild(star, options.run_id)
        AudienceSummary(warehouse).rebuild(star, options.run_id)


def serve(warehouse: Warehouse, options: Namespace) -> None:
    """Publish the analysts' copy of the star schema, and show its size."""
    copies.publish_serving_tables(warehouse, StoredStar(warehouse), options.run_id)
    _show(copies.get_table_sizes(warehouse), options)


def cluster(warehouse: Warehouse, options: Namespace) -> None:
    """Rewrite the copy's two large facts by channel and by cart status, and show their size."""
    copies.cluster_facts(warehouse, options.run_id)
    _show(
        copies.get_table_sizes(warehouse, tuple(copies.FACT_CLUSTERING_SPECS)), options
    )


def set_status(warehouse: Warehouse, options: Namespace) -> None:
    """Correct one order's status in the analysts' copy."""
    copies.set_order_status(warehouse, options.order_id, options.status, options.run_id)


def resolve(warehouse: Warehouse, options: Namespace) -> None:
    """Publish which accounts are one person, their golden records, and canonical products."""
    raw = RawLayer(warehouse)
    publish_golden_records(warehouse, materialise_profiles(raw), options.run_id)
    publish_canonical_products(warehouse, raw.read("products"), options.run_id)


def master(warehouse: Warehouse, options: Namespace) -> None:
    """Publish each person's record from the most trusted channels, and show the doubtful ones."""
    raw = RawLayer(warehouse)
    profiles = materialise_profiles(raw)
    orders = raw.read("shop_orders")
    records = publish_master_records(warehouse, profiles, orders, options.run_id)
    _show(records.where("needs_review").select("entity_id", "confidence"), options)


def review(warehouse: Warehouse, options: Namespace) -> None:
    """Show the pairs that need a steward; or, after `resolve`, apply a file of verdicts."""
    scored = score_candidate_pairs(materialise_profiles(RawLayer(warehouse)))
    queue = queue_for_review(warehouse, scored, options.run_id)
    if not options.verdicts:
        _show(queue, options)
        return
    columns = "left_id bigint, right_id bigint, verdict boolean"
    verdicts = warehouse.spark.read.csv(
        options.verdicts, columns, header=True, mode="FAILFAST"
    )
    record_verdicts(warehouse, verdicts, options.run_id)
    _show(
        apply_verdicts(warehouse, options.run_id).where("entity_id != auto_entity_id"),
        options,
    )


def stream(warehouse: Warehouse, options: Namespace) -> None:
    """Feed new extract files into a table, going on from where the stream last stopped."""
    feeds = Feeds(
        warehouse, Extracts(warehouse.spark, options.extracts), options.interval
    )
    await_streams(getattr(feeds, options.feed)())


def screen(warehouse: Warehouse, options: Namespace) -> None:
    """Quarantine order lines that break a rule, clean the others, and flag large payments."""
    raw = RawLayer(warehouse)
    clean_order_lines(warehouse, raw, options.run_id)
    _show(flag_large_payments(warehouse, raw.read("payments"), options.run_id), options)


def check(warehouse: Warehouse, options: Namespace) -> None:
    """Check keys and reconcile the layers and the revenue summary."""
    star = StoredStar(warehouse)
    names = options.only or get_applicable_checks(star)
    if options.strict:
        enforce_checks(star, options.run_id, names)
        return
    for name in names:
        print(name)
        _show(CHECKS[name](star), options)


def report(warehouse: Warehouse, options: Namespace) -> None:
    """Show a report, or export all of it as CSV."""
    parameters = {name: int(value) for name, value in options.set}
    rows = run_report(StoredStar(warehouse, options.layer), options.name, **parameters)
    if options.csv:
        print(CsvExport(warehouse.spark, options.csv).write(rows))
    else:
        _show(rows, options)


def export(warehouse: Warehouse, options: Namespace) -> None:
    """Export the customers, or fingerprints of the revenue reports, as CSV."""
    print(
        EXPORTS[options.name](
            StoredStar(warehouse), CsvExport(warehouse.spark, options.folder)
        )
    )


def log(warehouse: Warehouse, options: Namespace) -> None:
    """Summarise the run log by run, layer and status."""
    _show(warehouse.log.summary().orderBy("run_id", "layer", ascending=False), options)


def history(warehouse: Warehouse, options: Namespace) -> None:
    """List a table's versions, after making an earlier one current again if asked to."""
    table = warehouse.table(options.layer, options.table)
    if options.restore:
        table.restore(options.restore)
    _show(table.history(), options)


def obsolete(warehouse: Warehouse, options: Namespace) -> None:
    """List the files that a table's latest versions no longer need."""
    print(
        *warehouse.table(options.layer, options.table).obsolete_files(options.keep),
        sep="\n",
    )


def _build_source(warehouse: Warehouse, options: Namespace) -> Source:
    if options.jdbc_url:
        settings = (
            json.loads(options.jdbc_options.read_text()) if options.jdbc_options else {}
        )
        return Database(warehouse.spark, options.jdbc_url, settings)
    extracts = Extracts(warehouse.spark, options.extracts)
    return extracts.pull(options.pull) if options.pull else extracts


def _show(rows: DataFrame, options: Namespace) -> None:
    rows.show(options.rows, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds all tables"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--run-id", default=utc_now().isoformat(), help="names the run in the log"
    )
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="the day to look up tax for",
    )
    parser.add_argument("--rows", type=int, default=50, help="how many rows to print")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable[[Warehouse, Namespace], None]) -> ArgumentParser:
        name = action.__name__.replace("_", "-")
        summary = action.__doc__
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=action)
        return subparser

    runs = _add_source_arguments(command(run))
    runs.add_argument(
        "--incremental", action="store_true", help="rebuild only what changed"
    )
    command(resume).add_argument("layer", choices=(SILVER, GOLD))
    backfills = _add_source_arguments(command(backfill))
    backfills.add_argument("table", choices=LOAD_STRATEGIES)
    backfills.add_argument(
        "--batch-rows", type=int, help="save the mark after so many rows"
    )
    backfills.add_argument(
        "--resume", action="store_true", help="go on from the saved mark"
    )
    command(review).add_argument(
        "--verdicts", metavar="CSV", help="left_id, right_id, verdict"
    )
    command(rollup).add_argument(
        "--days", nargs=2, type=date.fromisoformat, help="first and last"
    )
    for plain in (serve, cluster, resolve, master, screen, log):
        command(plain)
    corrections = command(set_status)
    corrections.add_argument("order_id", type=int)
    corrections.add_argument("status")
    checks = command(check)
    checks.add_argument("--only", nargs="+", choices=CHECKS)
    checks.add_argument(
        "--strict", action="store_true", help="store all mismatches, then fail"
    )
    reports = command(report)
    reports.add_argument("name", choices=REPORT_NAMES)
    reports.add_argument(
        "--set", nargs=2, action="append", default=[], metavar=("NAME", "NUMBER")
    )
    reports.add_argument("--layer", choices=(SILVER, SERVING), default=SILVER)
    reports.add_argument("--csv", metavar="FOLDER")
    exports = command(export)
    exports.add_argument("name", choices=EXPORTS)
    exports.add_argument("folder")
    streams = command(stream)
    streams.add_argument("feed", choices=FEED_NAMES)
    streams.add_argument("--extracts", required=True, metavar="FOLDER")
    streams.add_argument(
        "--interval", help="keep looking for files, such as every '1 minute'"
    )
    _add_table_arguments(command(history)).add_argument(
        "--restore", type=int, metavar="VERSION"
    )
    _add_table_arguments(command(obsolete)).add_argument(
        "--keep", type=int, default=2, metavar="VERSIONS"
    )
    return parser


def _add_table_arguments(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument("layer")
    parser.add_argument("table")
    return parser


def _add_source_arguments(parser: ArgumentParser) -> ArgumentParser:
    origin = parser.add_mutually_exclusive_group(required=True)
    origin.add_argument(
        "--extracts", metavar="FOLDER", help="Parquet extracts of the shop"
    )
    origin.add_argument("--jdbc-url", help="the shop's live database")
    parser.add_argument("--pull", type=int, help="take only this pull of the extracts")
    parser.add_argument("--jdbc-options", type=Path, help="a JSON file of JDBC options")
    return parser

"""Run the warehouse's jobs and queries from the command line."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reelmart.plans import build, end_to_end, ingest, publish, reports
from reelmart.quality.warehouse import (
    PARTICIPATION_FOREIGN_KEYS,
    RATING_FOREIGN_KEYS,
    count_orphans,
    validate,
)
from reelmart.registry import QUERIES
from reelmart.session import get_session
from reelmart.sources.tables import TableFolder, open_catalog
from reelmart.sources.targets import (
    BATCH_SIZE,
    CatalogTarget,
    Declaration,
    JdbcTarget,
    Target,
)
from reelmart.sources.text_files import open_lines
from reelmart.streaming.credits import CollaborationCounts, CreditLoader
from reelmart.streaming.inbox import Inbox
from reelmart.streaming.ratings import MonthlySnapshot, RatingFact
from reelmart.updates import queries as updates

REPORTS = {
    "participation": reports.write_participation_report,
    "collaboration": reports.write_collaboration_report,
    "market": reports.write_market_report,
}
UPDATES = {
    "titles": updates.merge_title_updates,
    "history": updates.dim_title_history,
    "withdrawals": updates.cascade_title_deletes,
    "ratings": updates.upsert_ratings,
    "seasons": updates.refresh_series_performance,
}
STREAMS = {
    "credits": lambda catalog, root: CreditLoader(catalog.spark, root),
    "collaborations": CollaborationCounts,
    "ratings": RatingFact,
    "months": MonthlySnapshot,
}


def _read_json(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _create_target(spark: SparkSession, args: Namespace) -> Target:
    if args.jdbc_url is None:
        return CatalogTarget(spark, args.database, args.location)
    properties = _read_json(args.jdbc_properties) if args.jdbc_properties else {}
    tables = _read_json(args.jdbc_tables) if args.jdbc_tables else {}
    declarations = {
        table: Declaration(**declared) for table, declared in tables.items()
    }
    return JdbcTarget(
        spark,
        args.jdbc_url,
        properties,
        args.database,
        args.batch_size,
        declarations=declarations,
    )


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load raw export files into typed bronze tables."""
    load = ingest.load_checked if args.checked else ingest.load_typed
    return ingest.profile(load(open_lines(spark, args.raw), args.bronze))


def _build(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the star schema from catalog or bronze tables."""
    return build.describe_tables(
        spark, build.build_silver(spark, args.catalog, args.silver)
    )


def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check the keys of a stored star schema."""
    if args.foreign_keys:
        found = count_orphans(
            spark, args.silver, PARTICIPATION_FOREIGN_KEYS + RATING_FOREIGN_KEYS
        )
        TableFolder(spark, args.report).write("foreign_keys", found).show(
            args.rows, truncate=False
        )
    return validate(spark, args.silver, args.report)


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load silver tables into a database and list its tables."""
    target = _create_target(spark, args)
    manifest = _read_json(args.manifest) if args.manifest else publish.FULL_MANIFEST
    publish.publish(args.silver, target, manifest, args.mode).show(
        len(manifest), truncate=False
    )
    return publish.get_table_row_counts(target)


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Take raw export files all the way to published tables."""
    target = _create_target(spark, args)
    end_to_end.load_warehouse(args.raw, args.work, target)
    return publish.get_table_row_counts(target)


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a report's gold outputs from a stored star schema."""
    return REPORTS[args.name](spark, args.silver, args.gold)


def _update(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply the catalog's update feeds to the tables in a work folder."""
    return UPDATES[args.name](spark, args.catalog, args.work)


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep a table in a work folder current as files arrive in an inbox."""
    job = STREAMS[args.name](open_catalog(spark, args.catalog), args.work)
    job.start(Inbox(args.inbox, interval=args.interval)).awaitTermination()
    return job.read()


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer one query from a folder of catalog tables."""
    result = QUERIES[args.name](spark, args.catalog)
    if args.output is None:
        return result
    result.write.parquet(args.output)
    return spark.read.parquet(args.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="reelmart", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=40, help="how many result rows to print"
    )
    commands = parser.add_subparsers(required=True)

    def command(
        run: Callable, *paths: str, names: Sequence[str] = ()
    ) -> ArgumentParser:
        sub = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        sub.set_defaults(run=run)
        if names:
            sub.add_argument(
                "name", choices=names, metavar="name", help=", ".join(names)
            )
        for path in paths:
            sub.add_argument(path, help=f"the {path} folder")
        return sub

    def with_target(sub: ArgumentParser) -> ArgumentParser:
        sub.add_argument(
            "database", help="a database of Spark's catalog, or the JDBC schema"
        )
        sub.add_argument(
            "--location", help="where a new catalog database keeps its tables"
        )
        sub.add_argument(
            "--jdbc-url", help="publish over JDBC instead of to Spark's catalog"
        )
        sub.add_argument(
            "--jdbc-properties", help="a JSON file of connection properties"
        )
        sub.add_argument(
            "--jdbc-tables", help="a JSON file of each table's column types and key"
        )
        sub.add_argument(
            "--batch-size", type=int, default=BATCH_SIZE, help="rows per JDBC batch"
        )
        return sub

    command(_ingest, "raw", "bronze").add_argument(
        "--checked",
        action="store_true",
        help="also enforce required columns, ranges and keys",
    )
    command(_build, "catalog", "silver")
    command(_validate, "silver", "report").add_argument(
        "--foreign-keys",
        action="store_true",
        help="also look for values without a parent",
    )
    loading = with_target(command(_publish, "silver"))
    loading.add_argument(
        "--manifest", help="a JSON file that maps silver tables to target tables"
    )
    loading.add_argument("--mode", choices=["append", "replace"], default="append")
    with_target(command(_run, "raw", "work"))
    command(_report, "silver", "gold", names=list(REPORTS))
    command(_update, "catalog", "work", names=list(UPDATES))
    command(_stream, "catalog", "inbox", "work", names=list(STREAMS)).add_argument(
        "--interval",
        help="keep running and look for files this often, such as '1 minute'",
    )
    command(_query, "catalog", names=sorted(QUERIES)).add_argument(
        "--output", help="a new folder to write the result to, as Parquet"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command and print the first rows of its result."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelmart").setLevel(logging.INFO)
    args.run(get_session(), args).show(args.rows, truncate=False)

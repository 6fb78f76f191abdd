"""Command line for the sales star: ``python -m starmart COMMAND --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import sales
from starmart.plans.extracts import copy_above_mark
from starmart.plans.serving import create_wide_view, publish_star
from starmart.plans.star import Star
from starmart.sales.loads.intake import SALES_QUALITY_GATE
from starmart.sales.model import (
    SALES_STAR,
    SOURCE_HEADERS,
    SOURCE_SCHEMA,
    standardize_column_names,
)
from starmart.session import build_session
from starmart.sources.csv import HeaderCheck
from starmart.sources.jdbc import Database
from starmart.sources.store import Store
from starmart.specs import LOAD_NO, RAW
from starmart.streaming.ingest import ingest_csv

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take new CSV extracts from a landing folder into a raw layer."""
    store = Store(spark, args.raw)
    headers = HeaderCheck(SOURCE_HEADERS) if args.check_headers else None
    ingest_csv(store, args.landing, SOURCE_SCHEMA, headers=headers)
    for name in store.current.tables:
        print(f"{name}: {store.read(name).count()} rows")


def extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the rows of a database table that lie above the stored watermark into a raw layer."""
    source = standardize_column_names(
        Database(args.jdbc_url).read_table(spark, args.table, args.split_by)
    )
    store = Store(spark, args.raw)
    load_no = store.next_number
    numbered = source.withColumn(LOAD_NO, F.lit(load_no))
    copy_above_mark(store, numbered, args.watermark, load_no, args.evolve)
    print(
        f"load {load_no}: {store.scan(store.current.tables[RAW].newest_part()).count()} rows"
    )


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the loads of a raw layer that the star still lacks."""
    raw = _read_raw(spark, args.raw)
    loaded = _build_star(spark, args).load(
        raw, together=args.together, evolve=args.evolve
    )
    print(f"loaded: {loaded}")


def rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the star with one built from the whole raw layer as a single load."""
    _build_star(spark, args).rebuild(_read_raw(spark, args.raw))


def withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Undo one load and apply the later ones again."""
    _load_existing_star(spark, args).withdraw(args.load_no)


def status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the star's loads and the sizes of its tables."""
    star = _load_existing_star(spark, args)
    print(f"finished loads: {star.log.finished}")
    print(f"withdrawn loads: {list(star.log.withdrawn)}")
    for name, rows in star.current().tables.items():
        print(f"{name}: {rows.count()} rows")


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Query the star's tables and its wide view, PREFIX_curated.sales_star."""
    create_wide_view(_load_existing_star(spark, args).layers, SALES_STAR, "sales_star")
    return spark.sql(args.query)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage the star in a SQL database, and switch all its tables at once."""
    publish_star(_load_existing_star(spark, args).current(), Database(args.jdbc_url))


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the sales jobs on a folder of input tables."""
    job = getattr(sales, args.job)
    given = {
        name: getattr(args, name)
        for name in ("location", "prefix")
        if getattr(args, name)
    }
    if unknown := given.keys() - inspect.signature(job).parameters.keys():
        raise ValueError(f"{args.job} takes no {' or '.join(sorted(unknown))}")
    return job(spark, args.data_dir, **given)


def _build_star(spark: SparkSession, args: argparse.Namespace) -> Star:
    return Star(
        spark,
        SALES_STAR,
        args.star,
        args.prefix,
        SALES_QUALITY_GATE if args.gate else None,
    )


def _load_existing_star(spark: SparkSession, args: argparse.Namespace) -> Star:
    if not Store(spark, args.star).current.tables:
        raise ValueError(f"there is no star at {args.star}")
    return _build_star(spark, args)


def _read_raw(spark: SparkSession, location: str) -> DataFrame:
    """The raw layer that ``ingest`` keeps at ``location``, or else the Parquet files there."""
    store = Store(spark, location)
    is_store = RAW in store.current.tables
    return (
        store.read(RAW)
        if is_store
        else standardize_column_names(spark.read.parquet(location))
    )


def _format_job_list() -> str:
    purposes = {
        name: inspect.getdoc(getattr(sales, name)).splitlines()[0]
        for name in sales.__all__
    }
    return "jobs:\n" + "\n".join(
        f"  {name:28}{purpose}" for name, purpose in purposes.items()
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starmart", description="Build and query a sales star."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *arguments: str, **options: object
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            **options,
        )
        added.set_defaults(command=command, gate=False)
        for argument in arguments:
            added.add_argument(argument)
        if "star" in arguments:
            added.add_argument(
                "--prefix", default="sales", help="of the catalog's schemas"
            )
        return added

    def add_switch(name: str, purpose: str, *parsers: argparse.ArgumentParser) -> None:
        for one in parsers:
            one.add_argument(name, action="store_true", help=purpose)

    landing = add(ingest, "landing", "raw")
    copy = add(extract, "jdbc_url", "table", "raw")
    copy.add_argument(
        "--split-by", required=True, help="integer column to read in ranges of"
    )
    copy.add_argument(
        "--watermark", default="date_id", help="column that grows with time"
    )
    loading = add(load, "raw", "star")
    rebuilding = add(rebuild, "raw", "star")
    add_switch(
        "--check-headers", "hold back files with other columns than expected", landing
    )
    add_switch("--together", "catch up on several loads in one merge", loading)
    add_switch(
        "--gate", "cleanse sales and quarantine faulty ones", loading, rebuilding
    )
    add_switch("--evolve", "admit added columns and wider types", copy, loading)
    add(withdraw, "star").add_argument("load_no", type=int)
    add(status, "star")
    add(publish, "star", "jdbc_url")
    query = add(sql, "star", "query")
    job = add(
        run,
        epilog=_format_job_list(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    job.add_argument("job", choices=sales.__all__, metavar="job")
    job.add_argument("data_dir")
    job.add_argument("--location", help="where the job keeps its tables")
    job.add_argument("--prefix", help="of the catalog's schemas")
    for with_result in (query, job):
        with_result.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    try:
        result = args.command(SparkSession.getActiveSession() or build_session(), args)
    except (ValueError, AnalysisException) as error:
        parser.exit(1, f"starmart: {error}\n")
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)

"""CSV extract ingestion, file audits and the end-to-end dashboard pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numbers import row_count, sums
from starmart.operators.quality import (
    cleanse,
    find_duplicate_groups,
    require_equal_totals,
)
from starmart.plans.star import Star
from starmart.sales.data import read_table
from starmart.sales.model import (
    DEALER,
    MEASURES,
    MODEL,
    SALES_STAR,
    SOURCE_COLUMNS,
    SOURCE_SCHEMA,
)
from starmart.sources.csv import (
    BAD_NUMBER,
    BAD_SHAPE,
    REASON,
    HeaderCheck,
    is_blank_line,
    parse_lines,
)
from starmart.sources.store import Store
from starmart.specs import RAW
from starmart.streaming.ingest import LANDED_FILES, ingest_csv
from starmart.streaming.replay import (
    CSV_LINE_END,
    archived_file_id,
    land_once,
    write_csv_files,
)
from starmart.workspace import work_folder


def ingest_extracts(
    store: Store, landing_dir: str, validator: HeaderCheck | None = None
) -> None:
    """Ingest archived extracts written by ``write_csv_files``, identifying each by ``file_id``."""
    ingest_csv(
        store,
        landing_dir,
        SOURCE_SCHEMA,
        line_end=CSV_LINE_END,
        headers=validator,
        identify=archived_file_id,
    )


def ingest_with_header_check(
    lines: DataFrame, location: str | None = None
) -> DataFrame:
    """Land archived ``lines`` as files, and ingest only those with the expected header.

    Missing, extra or reordered columns would put values into the wrong fields, so the entire file
    is rejected. Returns each file's validation result and its data and rejected line counts.
    """
    store = Store(lines.sparkSession, location)
    landing_dir = f"{store.location}/landing"
    land_once(lines, landing_dir, write_csv_files)
    ingest_extracts(store, landing_dir, HeaderCheck())
    rejected_lines_sql = "if(verdict = 'ok', 0, data_lines) AS held_lines"
    return store.read(LANDED_FILES).selectExpr(
        "file_id", "verdict", "first_mismatch", "data_lines", rejected_lines_sql
    )


def csv_ingest(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Ingest the CSV extracts into the raw layer as typed Parquet, and return the accepted sales.

    Malformed lines are quarantined with their source file and rejection reason. Reruns at the same
    ``location`` skip files that have already been ingested.
    """
    store = Store(spark, location)
    landing_dir = f"{store.location}/landing"
    land_once(
        read_table(spark, data_dir, "extract_lines"), landing_dir, write_csv_files
    )
    ingest_extracts(store, landing_dir)
    return store.read(RAW).select(*SOURCE_COLUMNS)


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals for each extract: line counts by outcome, and accepted revenue.

    ``copy_of`` identifies the first earlier file with identical lines, so that duplicate
    deliveries can be detected.
    """
    lines = read_table(spark, data_dir, "extract_lines")
    is_skipped = (F.col("line_no") == 1) | is_blank_line()
    outcome = F.when(is_skipped, "skipped").otherwise(
        F.coalesce(REASON, F.lit("accepted"))
    )
    outcome_counts = [
        F.count_if(F.col("outcome") == name).alias(name)
        for name in ("skipped", BAD_SHAPE, BAD_NUMBER, "accepted")
    ]
    metrics = (
        parse_lines(lines, SOURCE_SCHEMA)
        .withColumn("outcome", outcome)
        .groupBy("file_id")
        .agg(
            row_count("line_count"),
            *outcome_counts,
            F.expr("sum(revenue) FILTER (WHERE outcome = 'accepted') AS revenue"),
        )
    )
    return metrics.join(
        find_duplicate_groups(lines, "file_id", "line_no", "line_text"),
        "file_id",
        "left",
    )


def refresh_dashboard(
    spark: SparkSession,
    landing_dir: str,
    location: str,
    prefix: str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Run the pipeline from landed CSV files to totals by dealer and model family.

    New files are appended to the raw layer, which is cleansed and loaded into the star schema as
    one batch. The report is computed from the stored star after reconciling it with the raw totals.
    """
    extract_store = Store(spark, f"{location}/extracts")
    ingest_csv(extract_store, landing_dir, SOURCE_SCHEMA, line_end=line_end)
    raw_sales = extract_store.read(RAW).select(*SOURCE_COLUMNS)

    star = Star(spark, SALES_STAR, f"{location}/star", prefix)
    star.load(cleanse(raw_sales, " \t").select(*SOURCE_COLUMNS))
    tables = star.current()
    require_equal_totals(tables.fact, raw_sales, MEASURES)
    return (
        tables.widen(DEALER, MODEL)
        .groupBy("dealer_id", "model_name", "dealer_name")
        .agg(row_count("fact_rows"), *sums(*MEASURES))
    )


def extract_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Land the archived extracts as CSV files and run the ``refresh_dashboard`` pipeline."""
    location = location or work_folder(spark, "dashboard")
    landing_dir = f"{location}/landing"
    land_once(
        read_table(spark, data_dir, "extract_lines"), landing_dir, write_csv_files
    )
    return refresh_dashboard(spark, landing_dir, location, prefix, CSV_LINE_END)

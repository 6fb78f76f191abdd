"""Streaming dashboard tables. Each function processes the raw sales available in the stream."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import row_count, sums
from starmart.operators.quality import violation_counts
from starmart.sales.model import (
    DATE_PARTS,
    ID_COLUMNS,
    MEASURES,
    sale_date,
    sales_rules,
)
from starmart.sources.store import Store
from starmart.streaming.tables import stream_totals

DAILY_SALES = "daily_sales"
REGIONAL_WINDOWS = "regional_windows"
DAILY_QUALITY = "daily_quality"

# Raw columns required by each table. Spark cannot prune columns once a micro-batch is formed.
INPUT_COLUMNS = {
    DAILY_SALES: (*DATE_PARTS, "product_name", *MEASURES, "received_at"),
    REGIONAL_WINDOWS: ("branch_id", *MEASURES, "received_at"),
    DAILY_QUALITY: (*ID_COLUMNS, *MEASURES, *DATE_PARTS, "received_at"),
}

_SUM_AGGREGATES = {"sale_rows": F.sum, "revenue": F.sum, "units_sold": F.sum}


def update_daily_sales(stream: DataFrame, store: Store) -> None:
    """Update totals by sale date and make; late-arriving rows count toward their sale date."""

    def aggregate(batch: DataFrame) -> DataFrame:
        return batch.groupBy(sale_date().alias("sale_date"), "product_name").agg(
            row_count("sale_rows"),
            *sums(*MEASURES),
            F.max("received_at").alias("last_received_at"),
        )

    combine = {**_SUM_AGGREGATES, "last_received_at": F.max}
    stream_totals(
        stream.select(*INPUT_COLUMNS[DAILY_SALES]),
        store,
        DAILY_SALES,
        aggregate,
        combine,
    )


def update_regional_windows(
    stream: DataFrame, store: Store, branch_regions: DataFrame, window_days: int = 7
) -> None:
    """Update regional totals in arrival-time windows of ``window_days``, sliding each midnight."""

    def aggregate(batch: DataFrame) -> DataFrame:
        # Pre-aggregate by day so the join sees one row per branch and day, and only regional
        # daily totals are replicated across the overlapping windows.
        return (
            batch.groupBy(
                "branch_id", F.to_date("received_at").cast("timestamp_ntz").alias("day")
            )
            .agg(row_count("sale_rows"), *sums(*MEASURES))
            .join(branch_regions, "branch_id", "left")
            .groupBy("region_id", "day")
            .agg(*sums(*_SUM_AGGREGATES))
            .withColumn("span", F.window("day", f"{window_days} days", "1 day"))
            .select("span.*", "region_id", *_SUM_AGGREGATES)
            .withColumnsRenamed({"start": "window_start", "end": "window_end"})
        )

    projected_stream = stream.select(*INPUT_COLUMNS[REGIONAL_WINDOWS])
    stream_totals(projected_stream, store, REGIONAL_WINDOWS, aggregate, _SUM_AGGREGATES)


def keep_daily_quality(stream: DataFrame, store: Store, alert_percent: int = 5) -> None:
    """Update daily invalid row counts and flag days whose error rate exceeds ``alert_percent``."""
    rules = sales_rules()
    violations = {
        "missing_ids": rules["missing_id"],
        "bad_measures": rules["missing_measure"]
        | rules["bad_units"]
        | rules["bad_revenue"],
        "bad_dates": rules["bad_date"],
    }
    violations["bad_rows"] = reduce(or_, violations.values())

    def aggregate(batch: DataFrame) -> DataFrame:
        by_date = batch.groupBy(F.to_date("received_at").alias("received_date"))
        return by_date.agg(row_count("sale_rows"), *violation_counts(violations))

    combine = dict.fromkeys(["sale_rows", *violations], F.sum)
    alert = {"alert": f"bad_rows * 100 > sale_rows * {alert_percent}"}
    projected_stream = stream.select(*INPUT_COLUMNS[DAILY_QUALITY])
    stream_totals(projected_stream, store, DAILY_QUALITY, aggregate, combine, alert)

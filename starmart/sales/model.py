"""Star schema for vehicle sales: the single definition of columns, dimensions and quality rules."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from starmart.functions.dates import try_make_date
from starmart.specs import ChangeFeed, Dimension, Fact, StarSchema

SOURCE_SCHEMA = (
    StructType()
    .add("branch_id", StringType())
    .add("dealer_id", StringType())
    .add("model_id", StringType())
    .add("revenue", LongType())
    .add("units_sold", LongType())
    .add("date_id", StringType())
    .add("sale_day", IntegerType())
    .add("sale_month", IntegerType())
    .add("sale_year", IntegerType())
    .add("branch_name", StringType())
    .add("dealer_name", StringType())
    .add("product_name", StringType())
)
SOURCE_COLUMNS = tuple(SOURCE_SCHEMA.names)

# Source system headers that differ from the standard column names by more than case.
SOURCE_HEADERS = {
    "Day": "sale_day",
    "Month": "sale_month",
    "Year": "sale_year",
    "BranchName": "branch_name",
    "DealerName": "dealer_name",
}

# A sale has no ID of its own; these four columns form the composite key of its fact row.
ID_COLUMNS = ("branch_id", "dealer_id", "model_id", "date_id")
MEASURES = ("revenue", "units_sold")
DATE_PARTS = ("sale_year", "sale_month", "sale_day")

# The model family is the ID prefix ("Avr" in "Avr-M104"), not the make in product_name.
MODEL_FAMILY = {"model_name": "substring_index(model_id, '-', 1)"}
UNIT_PRICE = {"revperunit": "try_divide(double(revenue), units_sold)"}

# Columns of the denormalized view, where facts are joined to their dimensions.
NAME_COLUMNS = ("branch_name", "dealer_name")
WIDE_COLUMNS = (*ID_COLUMNS, *NAME_COLUMNS, *MODEL_FAMILY, *MEASURES, *UNIT_PRICE)

BRANCH = Dimension(
    "branch", "branch_id", "dim_branch_key", ("branch_name",), recency=("date_id",)
)
DEALER = Dimension(
    "dealer", "dealer_id", "dim_dealer_key", ("dealer_name",), recency=("date_id",)
)
MODEL = Dimension("model", "model_id", "dim_mod_key", derived=MODEL_FAMILY)
DATE = Dimension("date", "date_id", "dim_date_key")

FACT = Fact(
    "factsales",
    MEASURES,
    DATE.surrogate_key,
    derived=UNIT_PRICE,
    revision="revision_id",
    details=("sales_channel", "extras", "remark"),
)

SALES_STAR = StarSchema(
    conformed_table="sales",
    dimensions=(BRANCH, DEALER, MODEL, DATE),
    fact=FACT,
    conformed_columns={**MODEL_FAMILY, **UNIT_PRICE},
)

DEALER_FEED = ChangeFeed(
    key="dealer_id",
    changed_at="changed_at",
    sequence="change_id",
    attributes=("dealer_name", "tier"),
    is_delete="change_type = 'D'",
)


def standardize_column_names(raw_df: DataFrame) -> DataFrame:
    """Rename raw sales columns to the standard names, leaving already standard ones unchanged."""
    return raw_df.toDF(
        *(SOURCE_HEADERS.get(name, name.lower()) for name in raw_df.columns)
    )


def sale_date() -> Column:
    """Return the sale date, or null if the year, month and day do not form a valid date."""
    return try_make_date(*DATE_PARTS)


def _collect_calendar_days(sales: DataFrame) -> DataFrame:
    return sales.groupBy("date_id").agg(
        F.sort_array(F.collect_set(sale_date())).alias("days")
    )


def _merge_calendar_days(stored: Column, new: Column) -> Column:
    return F.sort_array(F.array_union(F.coalesce(stored, new), new))


# A date_id is opaque and may map to several dates. Distinct dates accumulate across loads (the
# array is bounded by the calendar), and the calendar attributes are derived from the latest.
CALENDAR = replace(
    DATE,
    attributes=("days",),
    describe=_collect_calendar_days,
    combine=_merge_calendar_days,
    derived={
        "calendar_date": "array_max(days)",
        "calendar_year": "year(array_max(days))",
        "calendar_quarter": "quarter(array_max(days))",
        "calendar_month": "month(array_max(days))",
        "iso_weekday": "weekday(array_max(days)) + 1",
        "dates_seen": "bigint(array_size(days))",
    },
)


def sales_rules() -> dict[str, Column]:
    """Return the violation condition for each data quality rule, in reporting order."""
    return {
        "missing_id": F.expr(
            " OR ".join(f"coalesce(trim({name}), '') = ''" for name in ID_COLUMNS)
        ),
        "missing_measure": F.expr("revenue IS NULL OR units_sold IS NULL"),
        "bad_units": F.expr("units_sold <= 0"),
        "bad_revenue": F.expr("revenue < 0"),
        "bad_date": F.isnull(sale_date()),
    }

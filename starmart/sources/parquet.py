"""Helpers for reading Parquet folders by path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_parquet(
    spark: SparkSession, schema: StructType | str, *paths: str
) -> DataFrame:
    """Read Parquet folders with an explicit schema to avoid a schema inference job."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_table(spark, schema)
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a typed DataFrame that the optimizer knows is empty, so it can eliminate joins."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .limit(0)
        .select(F.lit(None).cast(struct).alias("row"))
        .select("row.*")
    )


def sql_on_path(
    spark: SparkSession, path: str, query: str = "SELECT * FROM {files}"
) -> DataFrame:
    """Run SQL on a Parquet folder without a catalog table; ``{files}`` is its placeholder."""
    escaped_path = path.replace("`", "``")
    return spark.sql(query.replace("{files}", f"parquet.`{escaped_path}`"))

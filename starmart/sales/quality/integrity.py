"""Audit and repair integrity violations left in the stored star schema by faulty loads."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.integrity import audit_star, repair_star
from starmart.sales.data import read_stored_star
from starmart.sales.model import FACT
from starmart.sources.store import Store


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and duplicate IDs, unused members, and null, orphaned and duplicate fact keys."""
    return audit_star(read_stored_star(spark, data_dir))


def duplicate_member_repair(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Deduplicate dimension members and fact keys, and return the repaired fact table.

    The five repaired tables are stored together with the mapping from dropped to surviving keys.
    """
    store = Store(spark, location)
    store.save(repair_star(read_stored_star(spark, data_dir)))
    return store.read(FACT.table)

"""Data quality gate for a star schema: validate rows, quarantine failures and reconcile counts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import sums_or_zero
from starmart.operators.merge import union_all
from starmart.operators.quality import (
    REASONS,
    Rules,
    TotalsMismatchError,
    cleanse,
    split_by_rules,
)
from starmart.sources.catalog import CONFORMED
from starmart.sources.store import Store, Table
from starmart.specs import LOAD_NO

QUARANTINE = f"{CONFORMED}.quarantine"
GATE_LOG = f"{CONFORMED}.gate_log"
_COUNT_COLUMNS = ("input_rows", "passed_rows", "quarantined_rows")


@dataclass(frozen=True)
class Gate:
    """Optional cleansing and validation applied before the conformed layer.

    Attributes:
        cleanse: Whether to trim all strings and convert blanks to nulls before validation.
        rules: Factory for the validation rules. Rows that fail any rule are quarantined.
    """

    cleanse: bool = False
    rules: Callable[[], Rules] = dict

    def split(self, raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the valid rows, and the invalid rows with original values and all ``reasons``."""
        df = raw_df.withColumn("_original", F.struct(*raw_df.columns))
        valid_df, invalid_df = split_by_rules(
            cleanse(df) if self.cleanse else df, self.rules()
        )
        return valid_df.select(*raw_df.columns), invalid_df.select(
            "_original.*", REASONS
        )

    def account(
        self, store: Store, raw_df: DataFrame, valid_df: DataFrame, append: bool = False
    ) -> tuple[list[int], dict[str, Table]]:
        """Return the load numbers in ``raw_df`` and the unpublished quarantine and gate log tables.

        ``valid_df`` holds the rows of ``raw_df`` that were stored. For each load, the valid and
        quarantined counts must sum to the input count. Existing records for the same loads are
        overwritten unless ``append`` is set.
        """
        quarantine = store.write_partitions(
            QUARANTINE, self.split(raw_df)[1], LOAD_NO, cluster=False
        )
        indicator_dfs = (
            df.select(LOAD_NO, F.lit(1).alias(name))
            for name, df in zip(
                _COUNT_COLUMNS, (raw_df, valid_df, store.scan(quarantine))
            )
        )
        counts = (
            union_all(indicator_dfs)
            .groupBy(LOAD_NO)
            .agg(*sums_or_zero(*_COUNT_COLUMNS))
            .toArrow()
        )
        for load_counts in counts.to_pylist():
            if (
                load_counts["passed_rows"] + load_counts["quarantined_rows"]
                != load_counts["input_rows"]
            ):
                raise TotalsMismatchError(
                    f"rows were lost or doubled at the gate: {load_counts}"
                )

        loads = sorted(counts[LOAD_NO].to_pylist())
        log = store.spark.createDataFrame(counts)
        if existing_quarantine := store.current.tables.get(QUARANTINE):
            overlapping = existing_quarantine.only(loads)
            existing_log = store.read(GATE_LOG)
            if append and overlapping.folders:
                combined = union_all([store.scan(quarantine), store.scan(overlapping)])
                quarantine = store.write_partitions(
                    QUARANTINE, combined, LOAD_NO, cluster=False
                )
            quarantine = quarantine.over(
                existing_quarantine.only(existing_quarantine.folders.keys() - loads)
            )
            log = log.unionByName(
                existing_log
                if append
                else existing_log.where(~F.col(LOAD_NO).isin(loads))
            )
        log = log.groupBy(LOAD_NO).agg(*sums_or_zero(*_COUNT_COLUMNS))
        return loads, {QUARANTINE: quarantine, GATE_LOG: store.write(GATE_LOG, log)}

"""Load recovery: restart, rollback and full refresh of the star schema."""

from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numbers import row_count, sums
from starmart.operators.dimensions import new_members
from starmart.operators.facts import StarTables
from starmart.operators.integrity import flag_orphan_facts
from starmart.operators.key_filters import split_by_keys
from starmart.operators.merge import union_all
from starmart.operators.skew import join_on
from starmart.plans.star import Star
from starmart.sales.data import raw_sales, read_stored_star
from starmart.sales.model import FACT, ID_COLUMNS, SALES_STAR
from starmart.specs import Dimension
from starmart.workspace import is_small, materialize


class SimulatedLoadFailure(RuntimeError):
    """Raised to deliberately interrupt a load."""


class FaultInjectingStar(Star):
    """A ``Star`` that fails between the dimension and fact steps of one load, to test recovery."""

    def __init__(self, *args, stop_in_load: int | None, **kwargs):
        super().__init__(*args, **kwargs)
        self.stop_in_load = stop_in_load

    def load_fact(self) -> None:
        if self.log.latest.load_no == self.stop_in_load:
            raise SimulatedLoadFailure(
                f"stopped before the fact of load {self.stop_in_load}"
            )
        super().load_fact()


def star_load_restart(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Test recovery by failing the last load before its fact step, then resuming and replaying it.

    Returns reader-visible metrics at the ``stopped``, ``resumed`` and ``replayed`` stages: row
    counts, plus measure totals and the orphan row count for the fact table.
    """
    sales = raw_sales(spark, data_dir)
    last_load = sales.agg(F.max("load_no")).first()[0]
    failing_star = FaultInjectingStar(
        spark, SALES_STAR, location, prefix, stop_in_load=last_load
    )
    with suppress(SimulatedLoadFailure):
        failing_star.load(sales)

    star = Star(
        spark, SALES_STAR, failing_star.store.location, failing_star.layers.prefix
    )
    stopped_state, metrics = star.current(), []
    for stage, replay in (("resumed", False), ("replayed", True)):
        star.load(sales, replay=replay)
        tables = star.current()
        metrics.append(_fact_metrics(stage, tables))
        metrics += [
            _aggregate_with_labels(tables.members(dimension), stage, dimension.table)
            for dimension in SALES_STAR.dimensions
        ]
    # A failure during the first load leaves no fact table, so default to an empty one.
    stopped_state = StarTables(
        SALES_STAR, {FACT.table: tables.fact.limit(0), **stopped_state.tables}
    )
    return union_all([_fact_metrics("stopped", stopped_state), *metrics])


def _fact_metrics(stage: str, tables: StarTables) -> DataFrame:
    orphan_count = F.count_if("broken_link").alias("broken_links")
    totals = [*sums(*FACT.measures), orphan_count]
    return _aggregate_with_labels(flag_orphan_facts(tables), stage, FACT.table, *totals)


def _aggregate_with_labels(
    df: DataFrame, stage: str, table: str, *aggregates: Column
) -> DataFrame:
    labels = F.lit(stage).alias("moment"), F.lit(table).alias("table_name")
    return df.agg(*labels, row_count("row_count"), *aggregates)


def withdraw_bad_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    prefix: str | None = None,
    load_no: int | None = None,
) -> DataFrame:
    """Run all loads, roll back ``load_no`` (by default the second to last), and return its facts.

    A fact's ``outcome`` is ``superseded`` if a later load also contains it, ``restored`` if it
    reverted to an earlier load's measures, and ``removed`` if it was deleted. Reruns at the same
    ``location`` are idempotent and return the same result.
    """
    star = Star(spark, SALES_STAR, location, prefix)
    star.load(raw_sales(spark, data_dir))
    rollbacks = star.store.current.notes.get("withdrawals", [])
    if load_no is None:
        default_loads = [number for number, _ in rollbacks] or star.log.finished[-2:-1]
        load_no = default_loads[-1] if default_loads else None

    before = star.current()
    batch = star.store.scan(star.conformed).limit(0)
    if load_no is not None:
        snapshot_no = dict(rollbacks).get(load_no, star.store.current.number)
        if load_no not in dict(rollbacks):
            if load_no not in star.log.finished:
                raise ValueError(
                    f"load {load_no} is not among the finished {star.log.finished}"
                )
            star.store.publish({}, withdrawals=[*rollbacks, [load_no, snapshot_no]])
        star.withdraw(load_no)
        before = star.at_snapshot(snapshot_no)
        batch = star.conformed_history(snapshot_no).where(F.col("load_no") == load_no)

    old_facts = _get_candidate_facts(batch, before).selectExpr(
        *ID_COLUMNS, "revenue AS revenue_before"
    )
    old_facts = join_on(
        old_facts,
        batch.select(*ID_COLUMNS).distinct(),
        ID_COLUMNS,
        "left_semi",
        nulls_match=True,
    )
    # Join on natural keys: members added by the rolled-back or later loads have new surrogate keys.
    new_facts = _get_candidate_facts(batch, star.current()).select(
        *ID_COLUMNS, "load_no", *FACT.measures
    )
    outcome = (
        F.when(F.isnull("load_no"), "removed")
        .when(F.col("load_no") > F.lit(load_no), "superseded")
        .otherwise("restored")
    )
    return join_on(old_facts, new_facts, ID_COLUMNS, nulls_match=True).select(
        *ID_COLUMNS,
        outcome.alias("outcome"),
        "revenue_before",
        F.col("revenue").alias("revenue_after"),
        F.col("units_sold").alias("units_after"),
    )


def _get_candidate_facts(sales: DataFrame, star: StarTables) -> DataFrame:
    """Return a denormalized superset of the facts for ``sales``, pre-filtering a large table."""
    if is_small(star.fact):
        return star.widen()
    keys = star.schema.surrogate_keys
    sales_keys = materialize(
        star.resolve_keys(sales.select(*ID_COLUMNS)).select(*keys).distinct()
    )
    candidates, _ = split_by_keys(star.fact, sales_keys, keys)
    return star.widen(
        facts=join_on(candidates, sales_keys, keys, "left_semi", nulls_match=True)
    )


def star_full_refresh(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Rebuild the stored star from the raw sales alone, and compare each table before and after.

    Dimensions report their dropped ID count and minimum key; the fact table reports its revenue.
    """
    star = Star(spark, SALES_STAR, location, prefix)
    star.adopt(read_stored_star(spark, data_dir).tables)
    before = star.current()
    star.rebuild(raw_sales(spark, data_dir))
    after = star.current()

    def compare_table(table: str, *aggregates: Column) -> DataFrame:
        rows_before = (
            before.tables[table].select(F.count("*")).scalar().alias("rows_before")
        )
        totals = after.tables[table].agg(row_count("rows_after"), *aggregates)
        return totals.select(F.lit(table).alias("table_name"), rows_before, "*")

    def compare_dimension(dimension: Dimension) -> DataFrame:
        dropped = new_members(
            before.members(dimension), after.members(dimension), dimension
        )
        diff = compare_table(
            dimension.table, F.min(dimension.surrogate_key).alias("first_key")
        )
        return diff.withColumn("ids_dropped", dropped.select(F.count("*")).scalar())

    diffs = [
        *map(compare_dimension, SALES_STAR.dimensions),
        compare_table(FACT.table, *sums("revenue")),
    ]
    return union_all(diffs).select(
        "table_name", "rows_before", "rows_after", "ids_dropped", "first_key", "revenue"
    )

"""A persisted star schema and its incremental load pipeline.

A load has three steps, each published on completion: the conformed layer, the dimensions, then
the fact table. Dimension members are never removed, so the fact table's foreign keys always
resolve for readers. A load is finished only once the fact table is published, and every step is
idempotent, so a failed load can be retried with the same call.

Dimensions do not depend on the fact table. When several loads are pending, the next load's
dimensions are therefore written in parallel with the current fact merge, and published in order.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.dimensions import merge_dimension
from starmart.operators.facts import (
    StarTables,
    aggregate_batch_facts,
    select_fact_columns,
)
from starmart.operators.merge import union_all
from starmart.operators.schema import derive_columns
from starmart.plans.fact_table import merge_facts, write_facts
from starmart.plans.gate import GATE_LOG, QUARANTINE, Gate
from starmart.plans.layouts import enforce_batch_schema
from starmart.plans.load_log import LoadLog, Run
from starmart.sources.catalog import CONFORMED, CatalogLayers, curated
from starmart.sources.store import Snapshot, Store, Table
from starmart.specs import LOAD_NO, Batch, Dimension, StarSchema
from starmart.workspace import distinct_values, run_in_parallel, scratch

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class _StagedBatch:
    """Staged conformed rows for ``loads``, with their quality gate tables and snapshot metadata."""

    conformed: Table
    loads: Sequence[int]
    records: Mapping[str, Table]
    notes: Mapping[str, object]


class Star:
    """A star ``schema`` stored at ``location`` and registered in the catalog under ``prefix``.

    Initialization creates the layers and registers any tables stored by earlier sessions. If a
    quality ``gate`` is given, it validates every load first; see ``Gate``.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: StarSchema,
        location: str | None = None,
        prefix: str | None = None,
        gate: Gate | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.gate = gate
        self.store = Store(spark, location)
        self.layers = CatalogLayers(self.store, prefix)
        self._conformed_name = f"{CONFORMED}.{schema.conformed_table}"
        self._own_names = [self._conformed_name, *map(curated, schema.tables)]
        self._fact_names = [
            curated(table.table) for table in (schema.fact, *schema.summaries)
        ]
        self._register()

    @property
    def log(self) -> LoadLog:
        """The log of finished, withdrawn and in-progress loads."""
        return _read_load_log(self.store.current)

    @property
    def conformed(self) -> Table:
        """The conformed layer, which holds the latest batch."""
        return self.store.current.tables[self._conformed_name]

    def current(self) -> StarTables:
        """Return the curated tables at the current snapshot, unaffected by later loads."""
        return self._scan(self.store.current.tables)

    def registered(self) -> StarTables:
        """Read the curated tables through the catalog, as downstream jobs do."""
        table_names = [
            name
            for name in self.schema.tables
            if curated(name) in self.store.current.tables
        ]
        return StarTables(
            self.schema,
            {name: self.layers.table(curated(name)) for name in table_names},
        )

    def at_snapshot(self, snapshot: int) -> StarTables:
        """Return the curated tables at the given store snapshot."""
        return self._scan(self._tables_at(snapshot))

    def as_of(self, load_no: int) -> StarTables:
        """Return the curated tables as of the last load numbered ``load_no`` or lower.

        If that load was merged together with later ones, it has no snapshot and its state is
        recomputed. The members it inserted may then get surrogate keys other than their current ones.
        """
        if (run := self.log.unsaved_part(load_no)) is None:
            return self.at_snapshot(self.log.snapshot_as_of(load_no))
        base = self.store.snapshot(run.before)
        return self._scan(
            self._merge_all(self._batch(self._conformed_for(run), run.load_no), base)
        )

    def conformed_history(self, snapshot: int | None = None) -> DataFrame:
        """Return the conformed rows of all finished loads, optionally as of ``snapshot``.

        For a replayed load, only the rows from its latest run are returned.
        """
        log = (
            self.log
            if snapshot is None
            else _read_load_log(self.store.snapshot(snapshot))
        )
        batches = [self.store.scan(self.conformed).limit(0)]
        seen_loads = set()
        for run in reversed(log.runs):
            if loads := set(run.loads) - seen_loads:
                batch_df = _fill_load_no(
                    self.store.scan(self._conformed_for(run)), run.load_no
                )
                batches.append(batch_df.where(F.col(LOAD_NO).isin(loads)))
                seen_loads |= loads
        return union_all(batches)

    def load(
        self,
        raw_df: DataFrame,
        *,
        together: bool = False,
        replay: bool = False,
        evolve: bool = False,
    ) -> list[int]:
        """Run the loads above the high-water mark in ascending order and return their numbers.

        ``raw_df`` holds the full raw history or only the latest loads. Its ``load_no`` column
        identifies each row's load, and each load must be complete. Without that column, it runs as
        a single load with the next number. Use ``deliver`` for rows that may be late-arriving.

        Args:
            together: Run all pending loads in a single merge, producing the same facts and members.
                Each load can still be withdrawn. Ignored if the star has an SCD Type 2 dimension.
            replay: Also rerun the last finished load.
            evolve: Allow schema evolution; see ``layouts.enforce_batch_schema``.
        """
        if LOAD_NO not in raw_df.columns:
            return [self.load_as_one(raw_df, evolve=evolve)]
        self._apply_waiting()
        log = self.log
        if log.mark is not None:
            is_replayed = (
                F.col(LOAD_NO).isin(log.finished[-1:]) if replay else F.lit(False)
            )
            raw_df = raw_df.where(
                (F.col(LOAD_NO) > log.mark) | F.isnull(LOAD_NO) | is_replayed
            )
        staged = self._stage_each(raw_df, evolve)
        self._record(staged)
        self._run_each(staged.conformed, staged.loads, together)
        return list(staged.loads)

    def deliver(
        self, rows: DataFrame, delivery_no: int, *, evolve: bool = False
    ) -> None:
        """Ingest new rows for any load, including late-arriving rows.

        Late rows are backfilled into their finished load: the star rolls back to before that load,
        then replays the amended load and all later ones. Rows of a withdrawn load are excluded,
        and rows of a skipped load are rejected. Delivery numbers must be ascending, and repeating
        a delivery is idempotent.
        """
        if delivery_no <= self.store.current.notes.get("delivery_no", delivery_no - 1):
            self.load(rows, together=True, evolve=evolve)
            return
        self._apply_waiting()
        log, staged = self.log, self._stage_each(rows, evolve, adding=True)
        notes = {**staged.notes, "delivery_no": delivery_no}
        pending_loads = [
            load_no
            for load_no in staged.loads
            if log.mark is None or load_no > log.mark
        ]
        if withdrawn_loads := set(staged.loads).intersection(log.withdrawn):
            logger.warning(
                "left out new rows of the withdrawn loads %s", sorted(withdrawn_loads)
            )
        if late_loads := set(staged.loads).difference(pending_loads, withdrawn_loads):
            log, snapshot = log.reopen(late_loads)
            notes |= {
                "log": asdict(log),
                "late_rows": asdict(staged.conformed.only(late_loads)),
            }
            self._switch_to({**self._tables_at(snapshot), **staged.records}, **notes)
            self._apply_waiting()
        else:
            self._record(replace(staged, notes=notes))
        self._run_each(staged.conformed, pending_loads, together=True)

    def load_as_one(self, raw_df: DataFrame, *, evolve: bool = False) -> int:
        """Run all of ``raw_df`` as a single load, summing rows with the same dimension members."""
        load_no = self.load_conformed(raw_df, evolve=evolve)
        self.load_dimensions()
        self.load_fact()
        return load_no

    def load_conformed(self, raw_df: DataFrame, *, evolve: bool = False) -> int:
        """Step 1: overwrite the conformed layer with ``raw_df`` as one load; return its number."""
        self._apply_waiting()
        staged = self._stage_as_one(raw_df, evolve)
        self._record(staged)
        self._start(staged.loads, staged.conformed)
        return staged.loads[-1]

    def load_dimensions(self, *dimensions: Dimension) -> None:
        """Step 2: merge the conformed batch into the given dimensions (all by default)."""
        dimensions = dimensions or self.schema.dimensions
        self._publish(
            self._merge_dimensions(dimensions, self._latest_batch(), self.store.current)
        )

    def load_fact(self) -> None:
        """Step 3: merge the conformed batch into the fact table and mark the load finished."""
        batch = self._latest_batch()
        dim_dfs = {
            d.table: self.layers.table(curated(d.table)) for d in self.schema.dimensions
        }
        star = StarTables(self.schema, dim_dfs)
        tables = self._merge_facts(star, batch, self.store.current)
        self._publish(tables, log=asdict(self.log.finish(self.store.next_number)))
        logger.info("finished load %d at %s", batch.load_no, self.store.location)

    def adopt(self, tables: Mapping[str, DataFrame]) -> None:
        """Import externally built dimensions and, optionally, their fact table.

        Rows and keys are preserved; only the derived columns and partitions that later loads
        rely on are added. Tables that already exist in the star are ignored.
        """
        new_tables = [
            name for name in tables if curated(name) not in self.store.current.tables
        ]
        if not new_tables:
            return
        dimensions = [
            dimension
            for dimension in self.schema.dimensions
            if dimension.table in new_tables
        ]
        dim_dfs = {
            curated(d.table): derive_columns(tables[d.table], d.derived)
            for d in dimensions
        }
        tasks = {"members": partial(self.store.write_all, dim_dfs)}
        if self.schema.fact.table in new_tables:
            star = StarTables(self.schema, tables)
            keys = self.schema.surrogate_keys
            fact_df = select_fact_columns(star.fact, self.schema)
            tasks["facts"] = partial(write_facts, self.store, star, fact_df)
            # Facts may have orphaned foreign keys. Reserve them so new members cannot reuse them.
            max_keys_df = fact_df.selectExpr(
                *(f"greatest(max({k}), 0) AS {k}" for k in keys)
            )
            tasks["notes"] = lambda: {"reserved_keys": max_keys_df.first().asDict()}
        results = run_in_parallel(self.spark, tasks)
        self._switch_to(
            results["members"] | results.get("facts", {}), **results.get("notes", {})
        )

    def rebuild(self, raw_df: DataFrame) -> None:
        """Run a full refresh from ``raw_df`` as a single load. Surrogate keys restart at 1.

        All tables are replaced in one snapshot, so old facts are never joined to new keys.
        """
        staged = self._stage_as_one(raw_df, evolve=True)
        self._record(staged)
        is_empty = self.store.scan(staged.conformed).isEmpty()
        self._build_afresh(staged.conformed, () if is_empty else staged.loads)

    def withdraw(self, load_no: int) -> None:
        """Roll the star back to before a load, then replay the later loads.

        Later loads, and any that were merged together with this one, are replayed from their
        stored conformed batches. The withdrawal is logged, so the load is not ingested again while
        it remains in the raw layer.
        """
        self._apply_waiting()
        if load_no not in self.log.withdrawn:
            log, snapshot = self.log.withdraw(load_no)
            self._switch_to(self._tables_at(snapshot), log=asdict(log), late_rows=None)
            logger.info("withdrew load %d at %s", load_no, self.store.location)
            self._apply_waiting()

    def _conform(self, raw_df: DataFrame) -> DataFrame:
        valid_df = self.gate.split(raw_df)[0] if self.gate else raw_df
        return derive_columns(valid_df, self.schema.conformed_columns)

    def _stage_each(
        self, raw_df: DataFrame, evolve: bool, adding: bool = False
    ) -> _StagedBatch:
        """Conform and stage all loads in ``raw_df`` in one pass, with one folder per load."""
        name = self._conformed_name
        raw_df, notes = enforce_batch_schema(self.store, name, raw_df, evolve)
        table = self.store.write_apart(name, self._conform(raw_df), LOAD_NO)
        if self.gate is None:
            return _StagedBatch(table, sorted(table.folders), {}, notes)
        loads, gate_tables = self.gate.account(
            self.store, raw_df, self.store.scan(table), adding
        )
        return _StagedBatch(table, loads, gate_tables, notes)

    def _stage_as_one(self, raw_df: DataFrame, evolve: bool) -> _StagedBatch:
        """Conform and stage ``raw_df`` as one batch, under its highest load number or else the next."""
        raw_df, notes = enforce_batch_schema(
            self.store, self._conformed_name, raw_df, evolve
        )
        log = self.log
        has_load_no = LOAD_NO in raw_df.columns
        if has_load_no and log.withdrawn:
            raw_df = raw_df.where(
                ~F.col(LOAD_NO).isin(*log.withdrawn) | F.isnull(LOAD_NO)
            )
        table = self.store.write(self._conformed_name, self._conform(raw_df))
        conformed_df, loads, gate_tables = (
            self.store.scan(table),
            [(log.mark or 0) + 1],
            {},
        )
        if has_load_no:
            batch_loads = distinct_values(
                raw_df if self.gate else conformed_df, LOAD_NO
            ) - {None} or {0}
            loads = sorted({*batch_loads, max(batch_loads.union(log.finished))})
        if self.gate:
            numbered_dfs = (
                _fill_load_no(df, loads[-1]) for df in (raw_df, conformed_df)
            )
            _, gate_tables = self.gate.account(self.store, *numbered_dfs)
        return _StagedBatch(table, loads, gate_tables, notes)

    def _record(self, staged: _StagedBatch) -> None:
        if staged.records or staged.notes:
            self._publish(staged.records, **staged.notes)

    def _publish(self, tables: Mapping[str, Table], **notes: object) -> None:
        self.store.publish(tables, **notes)
        self.layers.register(*tables)

    def _run_each(self, conformed: Table, loads: Sequence[int], together: bool) -> None:
        if together and loads and not self.schema.versioned:
            self._run(loads, conformed.only(loads))
        else:
            self._run_in_turn(conformed, loads)
        if curated(self.schema.fact.table) not in self.store.current.tables:
            self._build_afresh(conformed, loads=())

    def _run(self, loads: Sequence[int], conformed: Table) -> None:
        self._start(loads, _build_conformed_layer(loads, conformed))
        self.load_dimensions()
        self.load_fact()

    def _run_in_turn(self, conformed: Table, loads: Sequence[int]) -> None:
        """Run loads sequentially, writing the next load's dimensions during each fact merge."""
        layers = {n: _build_conformed_layer([n], conformed.only([n])) for n in loads}
        merge_dims = partial(self._merge_dimensions, self.schema.dimensions)
        dim_tables = None
        for load_no, next_load_no in zip_longest(loads, loads[1:]):
            self._start([load_no], layers[load_no])
            if dim_tables is None:
                self.load_dimensions()
            else:
                self._publish(dim_tables)
            tasks = {"fact": self.load_fact}
            if next_load_no is not None:
                batch = self._batch(layers[next_load_no], next_load_no)
                tasks["members"] = partial(merge_dims, batch, self.store.current)
            dim_tables = run_in_parallel(self.spark, tasks).get("members")

    def _apply_waiting(self) -> None:
        late_metadata = self.store.current.notes.get("late_rows")
        for run in self.log.waiting:
            self._run(
                run.loads,
                self._conformed_for(
                    run, late_metadata and Table.from_dict(late_metadata)
                ),
            )

    def _conformed_for(self, run: Run, late_rows: Table | None = None) -> Table:
        """Return a finished run's batch; if amended, add ``late_rows`` and filter to its loads."""
        name = self._conformed_name
        table = self.store.snapshot(run.after).tables[name]
        if not run.amended:
            return table
        batch_df = union_all(
            self.store.scan(source) for source in (table, late_rows) if source
        )
        batch_df = batch_df.where(F.col(LOAD_NO).isin(*run.loads) | F.isnull(LOAD_NO))
        if table.partitioned_by:
            return self.store.write_partitions(name, batch_df, LOAD_NO, cluster=False)
        return self.store.write(name, batch_df)

    def _start(self, loads: Sequence[int], conformed: Table) -> None:
        log = self.log.start(loads, self.store.current.number)
        self._publish({self._conformed_name: conformed}, log=asdict(log))

    def _batch(self, conformed: Table, load_no: int) -> Batch:
        return Batch(
            self.store.scan(conformed), load_no, conformed.partitioned_by == LOAD_NO
        )

    def _latest_batch(self) -> Batch:
        if self.log.latest is None:
            raise ValueError("no load has started; write the conformed layer first")
        return self._batch(self.conformed, self.log.latest.load_no)

    @scratch()
    def _merge_dimensions(
        self, dimensions: Sequence[Dimension], batch: Batch, base: Snapshot
    ) -> dict[str, Table]:
        def merge_and_write(dimension: Dimension) -> Table:
            name = curated(dimension.table)
            existing_df = (
                self.store.scan(base.tables[name]) if name in base.tables else None
            )
            max_reserved_key = base.notes.get("reserved_keys", {}).get(
                dimension.surrogate_key, 0
            )
            return self.store.write(
                name, merge_dimension(existing_df, batch, dimension, max_reserved_key)
            )

        return run_in_parallel(
            self.spark,
            {curated(d.table): partial(merge_and_write, d) for d in dimensions},
        )

    @scratch()
    def _merge_facts(
        self, star: StarTables, batch: Batch, base: Snapshot
    ) -> dict[str, Table]:
        return merge_facts(self.store, base, star, aggregate_batch_facts(batch, star))

    def _merge_all(self, batch: Batch, base: Snapshot) -> dict[str, Table]:
        dim_tables = self._merge_dimensions(self.schema.dimensions, batch, base)
        return {**dim_tables, **self._merge_facts(self._scan(dim_tables), batch, base)}

    def _build_afresh(self, conformed: Table, loads: Sequence[int]) -> None:
        """Rebuild every table from one batch and reset the log's finished loads to ``loads``."""
        tables = self._merge_all(
            self._batch(conformed, max(loads, default=0)), Snapshot()
        )
        log = LoadLog(withdrawn=self.log.withdrawn)
        if loads:
            log = log.start(loads, snapshot=0).finish(self.store.next_number)
        self._switch_to({self._conformed_name: conformed, **tables}, log=asdict(log))

    def _switch_to(self, tables: Mapping[str, Table], **notes: object) -> None:
        """Publish tables whose surrogate keys may differ from those of the tables they replace."""
        # Catalog updates are not atomic across tables, so unregister the facts until their
        # dimensions are registered.
        self.layers.unregister(*self._fact_names)
        self.store.publish(tables, **notes)
        self._register()

    def _register(self) -> None:
        self.layers.register(*self._own_names, QUARANTINE, GATE_LOG)

    def _tables_at(self, snapshot: int) -> dict[str, Table]:
        """Return the star's tables at a snapshot; tables that did not exist yet are empty."""
        snapshot_tables = self.store.snapshot(snapshot).tables
        current_tables = self.store.current.tables
        names = [name for name in self._own_names if name in current_tables]
        return {
            name: snapshot_tables.get(name) or replace(current_tables[name], folders={})
            for name in names
        }

    def _scan(self, tables: Mapping[str, Table]) -> StarTables:
        table_names = [name for name in self.schema.tables if curated(name) in tables]
        return StarTables(
            self.schema, {n: self.store.scan(tables[curated(n)]) for n in table_names}
        )


def _read_load_log(snapshot: Snapshot) -> LoadLog:
    log_dict = snapshot.notes.get("log")
    return LoadLog.from_dict(log_dict) if log_dict else LoadLog()


def _build_conformed_layer(loads: Sequence[int], conformed: Table) -> Table:
    """Return the conformed table for ``loads``; a single load needs no partitioning."""
    return (
        conformed.newest_part()
        if len(loads) == len(conformed.folders) == 1
        else conformed
    )


def _fill_load_no(rows: DataFrame, load_no: int) -> DataFrame:
    """Fill null load numbers with ``load_no``, adding the column if it is missing."""
    existing_cols = [LOAD_NO] if LOAD_NO in rows.columns else []
    return rows.withColumn(LOAD_NO, F.coalesce(*existing_cols, F.lit(load_no)))

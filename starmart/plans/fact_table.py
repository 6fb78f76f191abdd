"""Write a fact table, range-partitioned on one key, together with its summaries.

Each key range has one folder per load that added to it, and each folder is a partition of the stored
table. A partition is rewritten only when one of its facts is replaced, or when its range has enough
partitions that compaction would speed up reads.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.facts import (
    MAX_FACT_RANGES,
    StarTables,
    fact_range_sql,
    refresh_summary,
)
from starmart.operators.key_filters import split_by_keys
from starmart.operators.schema import align_to_schema, merge_schemas
from starmart.operators.skew import join_on
from starmart.sources.catalog import curated
from starmart.sources.store import Snapshot, Store, Table
from starmart.specs import Fact, Summary
from starmart.workspace import distinct_values, run_in_parallel, is_small, materialize

MOST_FOLDERS_PER_RANGE = 8
MAX_FILES_PER_RANGE = 16
# A range's partition IDs are range, range + _PARTITION_STRIDE, and so on. Null keys use range -1.
_PARTITION_STRIDE = MAX_FACT_RANGES + 1


def write_facts(store: Store, star: StarTables, facts: DataFrame) -> dict[str, Table]:
    """Write ``facts`` as the full fact table and rebuild its summaries, without publishing."""
    fact_table = _write_ranges(store, star.schema.fact, facts)
    summaries = _build_summaries(store, star, fact_table, star.schema.summaries)
    return {curated(star.schema.fact.table): fact_table, **summaries}


def merge_facts(
    store: Store, base_snapshot: Snapshot, star: StarTables, facts: DataFrame
) -> dict[str, Table]:
    """Upsert ``aggregate_batch_facts`` output into the snapshot's fact table, without publishing.

    Only the key ranges of the incoming facts are read, insert-only loads rewrite no files except for
    compaction, and summaries are updated incrementally. Added or widened columns need no rewrite.
    Retained facts are copied without a shuffle until their file count grows too large.
    """
    fact = star.schema.fact
    keys = star.schema.surrogate_keys
    table_name = curated(fact.table)
    target = base_snapshot.tables.get(table_name)
    if target is None or not target.folders:
        return write_facts(store, star, facts)
    target = replace(
        target, schema=merge_schemas(target.schema, facts.schema.toNullable().toDDL())
    )
    if target.partitioned_by != fact_range_sql(fact):
        target = _write_ranges(store, fact, store.scan(target))

    facts = materialize(align_to_schema(facts, target.schema))
    incoming_ranges = distinct_values(facts, fact_range_sql(fact))
    affected = target.only(
        number
        for number in target.folders
        if _partition_range(number) in incoming_ranges
    )
    replaced, stale_partitions = _find_replaced_facts(store, star, affected, facts)
    partitions_per_range = Counter(map(_partition_range, affected.folders))
    to_compact = {
        n
        for n in affected.folders
        if partitions_per_range[_partition_range(n)] >= MOST_FOLDERS_PER_RANGE
    }
    stale_partitions |= to_compact
    stale_ranges = set(map(_partition_range, stale_partitions))

    def merge_fact_table() -> Table:
        to_rewrite = store.scan(target.only(stale_partitions))
        candidates, unaffected = split_by_keys(to_rewrite, replaced, keys)
        retained = join_on(
            candidates, replaced.select(*keys), keys, "left_anti", nulls_match=True
        )
        to_shuffle = retained.unionByName(facts)
        max_files = MAX_FILES_PER_RANGE * len(stale_ranges)
        if (
            to_compact
            or is_small(to_rewrite)
            or len(to_rewrite.inputFiles()) > max_files
        ):
            written = _write_ranges(store, fact, to_shuffle.unionByName(unaffected))
        elif is_small(replaced):
            written = _write_ranges(
                store, fact, facts, retained.unionByName(unaffected)
            )
        else:
            written = _write_ranges(store, fact, to_shuffle, unaffected)
        return _append_partitions(
            target.only(target.folders.keys() - stale_partitions), written
        )

    def update_summary(summary: Summary) -> Table:
        previous = store.scan(base_snapshot.tables[curated(summary.table)])
        refreshed = refresh_summary(previous, facts, replaced, star, summary)
        return store.write(curated(summary.table), refreshed)

    existing_summaries = [
        s for s in star.schema.summaries if curated(s.table) in base_snapshot.tables
    ]
    new_summaries = [s for s in star.schema.summaries if s not in existing_summaries]
    writes = {
        table_name: merge_fact_table,
        **{curated(s.table): partial(update_summary, s) for s in existing_summaries},
    }
    tables = run_in_parallel(store.spark, writes)
    return {
        **tables,
        **_build_summaries(store, star, tables[table_name], new_summaries),
    }


def _write_ranges(
    store: Store, fact: Fact, facts: DataFrame, gathered: DataFrame | None = None
) -> Table:
    table_name = curated(fact.table)
    sort_columns = [fact.partition_key]
    return store.write_partitions(
        table_name, facts, fact_range_sql(fact), sort_by=sort_columns, gathered=gathered
    )


def _partition_range(number: int) -> int:
    return (number + 1) % _PARTITION_STRIDE - 1


def _append_partitions(target: Table, written: Table) -> Table:
    """Add the partitions of ``written`` to ``target``, each with its range's lowest unused ID."""
    folders = {
        next(
            number
            for number in count(key_range, _PARTITION_STRIDE)
            if number not in target.folders
        ): folder
        for key_range, folder in written.folders.items()
    }
    return replace(written, folders=folders).over(target)


def _prefilter_by_keys(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose keys may appear in ``other_df``, without a shuffle."""
    if is_small(other_df):
        return join_on(
            rows, F.broadcast(other_df.select(*keys)), keys, "semi", nulls_match=True
        )
    return split_by_keys(rows, other_df, keys)[0]


def _find_replaced_facts(
    store: Store, star: StarTables, affected: Table, facts: DataFrame
) -> tuple[DataFrame, set[int]]:
    """Return the existing facts superseded by ``facts`` and the IDs of their partitions."""
    existing = store.scan(affected)
    grain = star.schema.grain
    if not affected.folders:
        return star.with_grain(existing), set()
    folder = F.regexp_extract("file_path", "([^/]+/[^/]+)/[^/]+$", 1)
    stable_keys = [key for key in star.schema.surrogate_keys if key in grain]
    candidates = existing.select("*", "_metadata.file_path")
    if stable_keys and not is_small(existing):
        candidates = materialize(_prefilter_by_keys(candidates, facts, stable_keys))
        facts = _prefilter_by_keys(facts, candidates, stable_keys)
    candidates_with_grain = star.with_grain(candidates)
    incoming_keys = star.with_grain(facts).select(*grain)
    matched = join_on(
        candidates_with_grain, incoming_keys, grain, "left_semi", nulls_match=True
    )
    replaced = materialize(matched.withColumn("_folder", folder).drop("file_path"))
    partition_ids = {
        "/".join(path.split("/")[-2:]): number
        for number, path in affected.folders.items()
    }
    return replaced, {
        partition_ids[path] for path in distinct_values(replaced, "_folder")
    }


def _build_summaries(
    store: Store, star: StarTables, fact: Table, summaries: Sequence[Summary]
) -> dict[str, Table]:
    if not summaries:
        return {}
    facts = store.scan(fact)
    return store.write_all(
        {
            curated(s.table): refresh_summary(None, facts, facts.limit(0), star, s)
            for s in summaries
        }
    )

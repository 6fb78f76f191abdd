"""Schema enforcement for source batches: allow explicit evolution and reject silent drift."""

from pyspark.sql import DataFrame

from starmart.operators.schema import SchemaError, align_to_schema, merge_schemas
from starmart.sources.store import Store
from starmart.specs import LOAD_NO


def enforce_batch_schema(
    store: Store, table_name: str, batch: DataFrame, evolve: bool
) -> tuple[DataFrame, dict]:
    """Return the batch aligned to the table's merged schema, and the metadata to publish with it.

    The first schema is always accepted, as is any previously accepted one. Any other schema requires
    ``evolve`` and may then add, omit or widen columns. Batches are rejected before any write. The
    comparison ignores column order and the ``load_no`` column.
    """
    note_key = f"{table_name} layouts"
    batch_schema = batch.schema.toNullable().toDDL()
    columns = sorted(
        f"{column} {dtype}" for column, dtype in batch.dtypes if column != LOAD_NO
    )
    schema_history = store.current.notes.get(
        note_key, {"admitted": [], "widest": batch_schema}
    )
    is_new = columns not in schema_history["admitted"]
    if is_new and schema_history["admitted"] and not evolve:
        schema_diff = sorted(set(columns) ^ set(schema_history["admitted"][-1]))
        raise SchemaError(
            f"{table_name} differs in {schema_diff}; ask for evolution to allow that"
        )

    merged_schema = merge_schemas(schema_history["widest"], batch_schema)
    aligned = align_to_schema(batch, merged_schema)
    notes = (
        {
            note_key: {
                "admitted": [*schema_history["admitted"], columns],
                "widest": merged_schema,
            }
        }
        if is_new
        else {}
    )
    return aligned if LOAD_NO in batch.columns else aligned.drop(LOAD_NO), notes

"""What the sales jobs leave at their location, and what a second run there does."""

from collections import Counter
from functools import partial

import pytest

from starmart import Store, sales
from starmart.operators.facts import StarTables
from starmart.operators.integrity import KEY_MAPPING, audit_star
from starmart.sales.data import raw_sales, read_table, read_stored_star
from starmart.sales.model import SALES_STAR, SOURCE_SCHEMA
from starmart.workspace import run_in_parallel
from tests.awkward_data import write_edge_case_data
from tests.support import bag

RERUN_JOBS = [
    sales.calendar_dimension_load,
    sales.conformed_sales_load,
    sales.csv_ingest,
    sales.dealer_changes_apply,
    sales.dim_dealer_load,
    sales.evolve_schema,
    sales.extract_to_dashboard,
    sales.fact_sales_load,
    sales.stream_daily_sales,
    sales.watermark_extract,
    sales.withdraw_bad_load,
]


@pytest.fixture(scope="module")
def data_dir(data_root, tmp_path_factory) -> str:
    return write_edge_case_data(data_root / "sf0.001", tmp_path_factory.mktemp("in"))


def test_a_second_run_gives_the_same_rows(spark, data_dir, tmp_path):
    def agrees(job) -> bool:
        location = str(tmp_path / job.__name__)
        return bag(job(spark, data_dir, location)) == bag(
            job(spark, data_dir, location)
        )

    verdicts = run_in_parallel(
        spark, {job.__name__: partial(agrees, job) for job in RERUN_JOBS}
    )
    assert verdicts == dict.fromkeys(verdicts, True)


def test_passed_and_quarantined_sales_are_all_sales(spark, data_dir, tmp_path):
    quarantined = sales.quarantine_bad_sales(spark, data_dir, str(tmp_path))
    store = Store(spark, str(tmp_path))
    reasons = [
        name
        for (names,) in quarantined.select("reasons").collect()
        for name in names.split(",")
    ]

    everything = bag(store.read("passed_sales")) + bag(quarantined.drop("reasons"))
    assert everything == bag(raw_sales(spark, data_dir))
    assert dict(store.read("violations").collect()) == Counter(reasons)


def test_rejected_rows_keep_their_text_and_accepted_ones_get_the_declared_types(
    spark, data_dir, tmp_path
):
    sales.enforce_schema(spark, data_dir, str(tmp_path))
    store = Store(spark, str(tmp_path))
    batch = read_table(spark, data_dir, "untyped_sales")
    rejected = bag(store.read("quarantine").select(*batch.columns))

    assert store.read("typed_sales").drop("row_id").schema == SOURCE_SCHEMA
    assert rejected and rejected <= bag(batch)


def test_a_repaired_star_passes_its_audit_and_accounts_for_every_key(
    spark, data_dir, tmp_path
):
    sales.duplicate_member_repair(spark, data_dir, str(tmp_path))
    store = Store(spark, str(tmp_path))
    damaged = read_stored_star(spark, data_dir)
    repaired = StarTables(
        SALES_STAR, {name: store.read(name) for name in SALES_STAR.tables}
    )

    remaining = {
        row.check_name for row in audit_star(repaired).where("findings > 0").collect()
    }
    assert remaining <= {"null_keys", "unused_members"}
    dropped = Counter(row.dimension for row in store.read(KEY_MAPPING).collect())
    for dimension in SALES_STAR.dimensions:
        lost = damaged.members(dimension).count() - repaired.members(dimension).count()
        assert dropped[dimension.name] == lost

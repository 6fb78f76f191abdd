"""End-to-end CLI tests, from CSV ingestion to SQL queries on the star schema."""

import pytest

from starmart.cli import main
from starmart.sales.model import SOURCE_COLUMNS, standardize_column_names
from starmart.sources.jdbc import Database
from tests.support import bag, raw, make_sale, table

# The column names as the source system exports them.
HEADER = (
    "Branch_ID,Dealer_ID,Model_ID,Revenue,Units_Sold,Date_ID,Day,Month,Year,"
    "BranchName,DealerName,Product_Name"
)


def test_extracts_are_ingested_loaded_queried_and_rolled_back(spark, tmp_path, capsys):
    landing_dir, raw_dir, star_dir = (
        str(tmp_path / name) for name in ("landing", "raw", "star")
    )
    (tmp_path / "landing").mkdir()

    def ingest_and_load(filename: str, revenue: int) -> None:
        line = f'B1,D1,Avr-M1,{revenue},2,DT01,28,5,2020,North,"Alpha, Ltd",Avrenna'
        (tmp_path / "landing" / filename).write_text(f"{HEADER}\n{line}\n")
        main(["ingest", landing_dir, raw_dir])
        main(["load", raw_dir, star_dir])

    def run_query(output: str):
        sql = "SELECT dealer_name, model_name, revperunit FROM sales_curated.sales_star"
        main(["sql", star_dir, sql, "--output", str(tmp_path / output)])
        return bag(spark.read.parquet(str(tmp_path / output)))

    ingest_and_load("first.csv", 100)
    ingest_and_load("second.csv", 900)
    assert run_query("restated") == bag([("Alpha, Ltd", "Avr", 450.0)])
    main(["withdraw", star_dir, "2"])
    assert run_query("restored") == bag([("Alpha, Ltd", "Avr", 50.0)])
    main(["status", star_dir])
    assert "finished loads: [1]\nwithdrawn loads: [2]" in capsys.readouterr().out


def test_jdbc_table_is_extracted_loaded_and_published(spark, tmp_path, capsys):
    url = "jdbc:derby:memory:cli;create=true"
    source = Database(url, {"createTableColumnTypes": "Date_ID VARCHAR(10)"})
    raw_dir = str(tmp_path / "raw")
    star_dir = str(tmp_path / "star")
    for date_ids in (["DT01"], ["DT01", "DT02", "DT03"]):
        df = raw(spark, *(make_sale(date_id=date_id) for date_id in date_ids)).select(
            *SOURCE_COLUMNS
        )
        source.replace_table("exported", df.toDF(*HEADER.split(",")))
        main(["extract", url, "exported", raw_dir, "--split-by", "Revenue"])
    main(["load", raw_dir, star_dir, "--together", "--prefix", "copied"])
    main(["publish", star_dir, url, "--prefix", "copied"])

    assert "load 1: 1 rows\nload 2: 2 rows\nloaded: [1, 2]" in capsys.readouterr().out
    assert Database(url).read_table(spark, "factsales", "dim_date_key").count() == 3


def test_runs_job_by_name(spark, data_root, capsys):
    main(["run", "units_by_year_branch", str(data_root / "sf0.001")])
    assert "total_units_sold" in capsys.readouterr().out


def test_missing_star_exits_with_clear_error(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["status", str(tmp_path / "nothing")])
    assert "there is no star at" in capsys.readouterr().err


def test_standardizes_source_system_headers(spark):
    exported = table(spark, HEADER.replace(",", " STRING, ") + " STRING", [])
    assert tuple(standardize_column_names(exported).columns) == SOURCE_COLUMNS

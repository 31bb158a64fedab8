"""Streaming jobs: drained results equal the batch reports, across restarts.

Landing folders are built from the small tables, split into several files
so that copies of a sale_id and late lines arrive in different micro-batches.
"""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from storeledger.plans import reports
from storeledger.sources import schemas as S
from storeledger.sources.tables import read_tables
from storeledger.streaming import core
from storeledger.streaming import jobs as streams
from storeledger.streaming import reports as sr
from tests.conftest import data_root
from tests.oracle import assert_same_frames

SMALL = "odd"


def small_dir():
    return os.path.join(data_root(), SMALL)


def split_table(name: str, landing: str, parts: int, key: str) -> list[str]:
    """Write the table as ``parts`` files by key modulo, plus a file replaying part 0."""
    table = pq.read_table(os.path.join(small_dir(), f"{name}.parquet"))
    files = []
    for k in range(parts):
        mask = pc.equal(pc.divide(pc.subtract(table[key], pc.multiply(
            pc.divide(table[key], parts), parts)), 1), k)
        path = os.path.join(landing, f"{name}-{k}.parquet")
        pq.write_table(table.filter(mask), path)
        files.append(path)
    return files


def stage(files: list[str], landing: str) -> None:
    """Move prepared files into the watched folder."""
    for f in files:
        os.rename(f, os.path.join(landing, os.path.basename(f)))


REPORTS = ["daily_store_sales", "monthly_sales", "promo_effectiveness", "running_revenue",
           "avg_receipt_by_city", "top_products_by_city", "oversold_stock", "duplicate_sales"]


@pytest.fixture(scope="module")
def folder_tables(tmp_path_factory):
    """The small tables again, the large ones as folders of three files."""
    folder = tmp_path_factory.mktemp("folders")
    for name in os.listdir(small_dir()):
        source = os.path.join(small_dir(), name)
        if name in ("retail_sales.parquet", "inventory_snapshots.parquet", "sales_intake.parquet"):
            table = pq.read_table(source)
            (folder / name).mkdir()
            for i in range(3):
                # Every third row, so that delivery batches are spread over the files.
                pq.write_table(table.take(list(range(i, len(table), 3))), folder / name / f"part-{i}.parquet")
        else:
            os.symlink(source, folder / name)
    return str(folder)


@pytest.mark.parametrize("name", [*REPORTS, "low_stock_alerts", "sales_violations", "ingest_sales_intake"])
def test_stream_reads_tables_stored_as_folders(spark, folder_tables, name):
    stream = getattr(streams, f"stream_{name}")
    assert_same_frames(stream(spark, folder_tables), stream(spark, small_dir()))


@pytest.mark.parametrize("name", ["daily_store_sales", "monthly_sales", "promo_effectiveness", "running_revenue",
                                  "avg_receipt_by_city", "top_products_by_city"])
def test_lines_are_summed_before_they_meet_a_dimension(spark, name):
    """Best sellers and large stores are thus never gathered line by line for a join."""
    lines = core.read_stream(spark, os.path.join(small_dir(), "retail_sales.parquet"), S.SALES)
    report = getattr(sr, name)(lines, read_tables(spark, small_dir()))
    assert "Join" not in report.aggregate._jdf.queryExecution().analyzed().toString()


def test_micro_batch_stores_only_changed_groups(spark, scratch):
    """A late line for one month leaves the stored groups of all other months alone."""
    landing, run = os.path.join(scratch, "landing"), os.path.join(scratch, "run")
    dims = read_tables(spark, small_dir())
    table = pq.read_table(os.path.join(small_dir(), "retail_sales.parquet"))
    os.makedirs(landing)
    for i, part in enumerate((table, table.slice(0, 1).set_column(
            table.schema.get_field_index("sale_id"), "sale_id", [[10 ** 12]]))):
        pq.write_table(part, os.path.join(landing, f"{i}.parquet"))
        core.drain(sr.monthly_sales(core.read_stream(spark, landing, S.SALES), dims), run)
    sizes = {row.micro_batch: row["count"] for row in
             spark.read.parquet(f"{run}/out").groupBy("micro_batch").count().collect()}
    assert sizes[0] > 1 and sizes[1] == 1


@pytest.mark.parametrize("name", ["stock_position", "monthly_sales", "duplicate_sales", "oversold_stock",
                                  "running_revenue", "top_products_by_city", "daily_store_sales"])
def test_state_holds_sale_ids_alone(spark, scratch, name):
    """Groups are summed in stored files, so that no micro-batch looks each of them up in state."""
    tables = {"sales": ("retail_sales", S.SALES), "counts": ("inventory_snapshots", S.INVENTORY_SNAPSHOTS)}
    streams_of = {k: core.read_stream(spark, os.path.join(small_dir(), f"{t}.parquet"), schema)
                  for k, (t, schema) in tables.items()}
    others = {"duplicate_sales": [], "oversold_stock": [streams_of["counts"]], "stock_position": [streams_of["counts"]]}
    core.drain(getattr(sr, name)(streams_of["sales"], *others.get(name, [read_tables(spark, small_dir())])), scratch)
    assert os.listdir(os.path.join(scratch, "checkpoint", "state")) == ["0"]

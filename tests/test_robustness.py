"""Changed inputs, stopped jobs and odd values."""

import datetime
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from larder.operators.baskets import pair_counts
from larder.operators.ranking import rank_below
from larder.operators.rows import update_from_join
from larder.plans import jobs, store
from larder.plans import lines as ln
from larder.plans import reports as rp
from larder.sources.extracts import read_csv, split_csv
from larder.sources.schemas import RAW_SCHEMAS
from larder.streaming import jobs as streams
from tests.conftest import data_dir


@pytest.fixture
def extracts(tmp_path):
    """A copy of the smallest extracts that a test may change."""
    folder = tmp_path / "extracts"
    folder.mkdir()
    for name in RAW_SCHEMAS:
        shutil.copy(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), folder)
    return folder


def test_reports_follow_changed_extracts_and_reuse_unchanged_ones(spark, extracts, monkeypatch):
    root = str(extracts)
    before = store.stored_tables(spark, root)["lines"].count()
    lines = pq.read_table(f"{root}/order_lines.parquet")
    os.chmod(f"{root}/order_lines.parquet", 0o644)
    pq.write_table(lines.slice(0, len(lines) // 2), f"{root}/order_lines.parquet")
    after = store.stored_tables(spark, root)["lines"].count()
    assert 0 < after < before
    monkeypatch.setattr(store.runs, "build_warehouse", None)  # a second build would fail
    assert store.stored_tables(spark, root)["lines"].count() == after


def test_a_build_that_stopped_is_not_read(spark, extracts, monkeypatch):
    root, publish = str(extracts), store.runs.publish

    def stop(spark, df, source, *path, **options):
        if path[-1] == "enriched_lines":
            raise InterruptedError
        return publish(spark, df, source, *path, **options)

    monkeypatch.setattr(store.runs, "publish", stop)
    with pytest.raises(InterruptedError):
        store.stored_tables(spark, root)
    monkeypatch.undo()
    tables = store.stored_tables(spark, root)
    assert tables["enriched_lines"].count() == tables["lines"].count() > 0


def test_daily_sales_stream_resumes_after_a_stop_between_merge_and_refresh(spark, extracts, tmp_path, monkeypatch):
    landing = {}
    for name in ("order_headers", "order_lines"):
        landing[name] = str(tmp_path / name)
        spark.read.parquet(f"{extracts}/{name}.parquet").write.parquet(landing[name])
    arguments = (spark, landing["order_headers"], landing["order_lines"], str(extracts), str(tmp_path / "state"))
    monkeypatch.setattr(streams.IncrementalWarehouse, "current_enriched", lambda *a, **b: 1 / 0)
    with pytest.raises(Exception):
        streams.streaming_daily_sales(*arguments)
    monkeypatch.undo()
    got = {(r.order_date, r.orders, r.sales) for r in streams.streaming_daily_sales(*arguments).collect()}
    daily = jobs.daily_sales(spark, str(extracts)).select("order_date", "orders", "sales").collect()
    assert got == {(r.order_date, r.orders, r.sales) for r in daily}


def test_amounts_beyond_the_money_type_are_quarantined(spark):
    columns = "line_id long, order_id long, product_id long, quantity double, product_price double, total_price double, cost double, tax double, discount_each double"
    rows = [(n, 1, 1, 1.0, 1.0, price, 1.0, 0.0, 0.0) for n, price in enumerate([5.0, 2_000_000.0, None])]
    lines, orders = spark.createDataFrame(rows, columns), spark.createDataFrame([(1, "10")], "order_id long, customer_id string")
    assert {(r.line_id, r.reason) for r in ln.quarantined_lines(lines, orders).collect()} == {(1, "amount_out_of_range"), (2, "missing_amount")}
    assert ln.unstandard_lines(lines.union(lines.where("line_id = 0"))).select("line_id", "reason").collect() == [(0, "repeated_row")]


def test_pairs_have_no_limit_of_items(spark):
    baskets = spark.range(10_000).select(F.col("id").alias("product_id"), F.floor(F.col("id") / 2).alias("order_id"))
    pairs = pair_counts(baskets, baskets.select("product_id").distinct())
    assert pairs.count() == 5000
    assert pairs.where("product_a <> product_b - 1 or pair_orders <> 1").count() == 0


def test_an_update_source_with_repeated_keys_is_rejected(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    source = spark.createDataFrame([(1, "x"), (1, "y")], "k int, w string")
    with pytest.raises(Exception, match="repeats a key"):
        update_from_join(target, source, ["k"], {"v": "w"}).collect()
    assert sorted(update_from_join(target, source.limit(1), ["k"], {"v": "w"}).collect()) == [(1, "x"), (2, "b")]


def test_empty_inputs(spark, sf001):
    sales = jobs.stored_tables(spark, sf001)["enriched_lines"].where("false")
    (total,) = rp.annual_summary(sales).collect()
    assert total.is_total and total.transaction_line_count == 0
    assert rank_below(spark.createDataFrame([], "x int"), "x", "below").count() == 0


def test_csv_headers_are_checked_and_malformed_rows_set_apart(spark, tmp_path):
    schema = spark.createDataFrame([], "a int, b int, day date").schema
    good = tmp_path / "good.csv"
    good.write_text("a,b,day\n1,2,2020-01-01\n1,x,2020-01-01\n3,4\n5,6,\n")
    rows, malformed = split_csv(spark, str(good), schema)
    assert sorted(rows.collect()) == [(1, 2, datetime.date(2020, 1, 1)), (5, 6, None)]
    assert rows.select("a").count() == 2
    assert {r.malformed for r in malformed.collect()} == {"1,x,2020-01-01", "3,4"}
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv(spark, str(good), schema).collect()
    swapped = tmp_path / "swapped.csv"
    swapped.write_text("b,a,day\n1,2,2020-01-01\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, str(swapped), schema).collect()

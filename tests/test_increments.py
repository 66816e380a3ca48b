"""Merges into a stored warehouse cost what their batch costs."""

from glob import glob

from pyspark.sql import functions as F

from larder.sources.extracts import read_raw_table
from larder.streaming import jobs
from larder.streaming.engine import IncrementalWarehouse
from tests.conftest import data_dir


def test_a_merge_writes_only_the_orders_of_its_batch(spark, tmp_path):
    root, state = data_dir("sf0.001"), str(tmp_path / "state")
    headers, lines = (read_raw_table(spark, root, name) for name in ("order_headers", "order_lines"))
    regular = headers.where("customer_id is not null").groupBy("customer_id").agg(F.countDistinct("order_id").alias("n"), F.max("order_id").alias("last"))
    n, last = regular.orderBy(F.desc("n")).select("n", "last").first()
    assert n > 1
    warehouse = IncrementalWarehouse(spark, state, root)
    warehouse.merge("history", *(t.where(F.col("order_id") != last) for t in (headers, lines)))
    seq = warehouse.merge("one more order", *(t.where(F.col("order_id") == last) for t in (headers, lines)))
    written = [spark.read.parquet(part) for part in glob(f"{state}/**/batch_seq={seq}", recursive=True)]
    orders = [{row.order_id for row in part.select("order_id").collect()} for part in written if "order_id" in part.columns]
    assert len(orders) > 2 and set.union(*orders) == {last}


def test_late_lines_are_stored_once_and_rewrite_no_order(spark, tmp_path):
    root, state = data_dir("sf0.001"), str(tmp_path / "state")
    headers, lines = (read_raw_table(spark, root, name) for name in ("order_headers", "order_lines"))
    order = lines.where("total_price is not null").join(headers.where("order_date is not null"), "order_id", "left_semi").agg(F.max("order_id")).first()[0]
    warehouse = IncrementalWarehouse(spark, state, root)
    warehouse.merge("history", headers, lines.where(F.col("order_id") != order))
    seq = warehouse.merge("late lines", None, lines.where(F.col("order_id") == order))
    parts = {part.split("/")[-2]: spark.read.parquet(part) for part in glob(f"{state}/**/batch_seq={seq}", recursive=True)}
    assert [name for name, part in parts.items() if "order_id" in part.columns and part.count()] == ["order_lines"]
    day = headers.where(F.col("order_id") == order).first().order_date
    assert [row.order_date for row in warehouse.touched_days(seq).collect()] == [day]
    added = warehouse.current_lines().where(F.col("order_id") == order)
    assert added.count() == lines.where((F.col("order_id") == order) & F.col("total_price").isNotNull()).select("line_id").distinct().count()


def test_daily_sales_read_the_lines_once_for_an_update(spark, tmp_path, monkeypatch):
    root, landing = data_dir("sf0.001"), {name: str(tmp_path / name) for name in ("order_headers", "order_lines")}
    for name, folder in landing.items():
        read_raw_table(spark, root, name).write.parquet(folder)
    read, enriched = spark.sparkContext.accumulator(0), IncrementalWarehouse.current_enriched

    def counted(*args, **options):
        count = F.udf(lambda line: read.add(1) or line, "long").asNondeterministic()
        return enriched(*args, **options).withColumn("order_id", count("order_id"))

    monkeypatch.setattr(IncrementalWarehouse, "current_enriched", counted)
    days = jobs.streaming_daily_sales(spark, *landing.values(), root, str(tmp_path / "state"))
    assert days.count() > 0
    monkeypatch.undo()
    warehouse = IncrementalWarehouse(spark, str(tmp_path / "state" / "warehouse"), root)
    assert read.value == warehouse.current_enriched().where("order_date is not null").count()

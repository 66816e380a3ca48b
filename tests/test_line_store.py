"""The line table in ranges: equal to a full build, whatever the batches and stops."""

import pytest
from pyspark.sql import functions as F

from larder.operators import rows
from larder.plans import jobs
from larder.sources.extracts import read_raw_table
from larder.streaming.line_store import LineStore
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def extracts(spark):
    root = data_dir("sf0.001")
    return read_raw_table(spark, root, "order_headers").cache(), read_raw_table(spark, root, "order_lines").cache(), {tuple(r) for r in jobs.ingest_line_extracts(spark, root).collect()}


def test_batches_with_a_stop_end_in_the_full_table(spark, extracts, tmp_path, monkeypatch):
    headers, lines, expected = extracts
    half = headers.approxQuantile("order_id", [0.5], 0)[0]
    early, odd = F.coalesce(F.col("order_id") < half, F.lit(True)), F.pmod(F.xxhash64("order_id"), F.lit(7)) == 0
    store = LineStore(spark, str(tmp_path / "store"), width=300)
    assert store.lines().count() == 0
    store.merge("lines first", None, lines.where(early))
    assert store.lines().count() == 0
    store.merge("their headers", headers.where(early & ~odd), None)
    before = sorted(store.lines().collect())
    assert before and {tuple(r) for r in before} < expected

    with monkeypatch.context() as stopped:
        stopped.setattr(spark, "createDataFrame", lambda *a, **b: 1 / 0)  # just before the merge is published
        with pytest.raises(ZeroDivisionError):
            store.merge("the rest", headers.where(~early | odd), lines.where(~early))
    assert sorted(store.lines().collect()) == before
    for _ in range(2):
        store.merge("the rest", headers.where(~early | odd | F.col("order_id").isNull()), lines.where(~early))
        got = [tuple(r) for r in store.lines().collect()]
        assert len(got) == len(expected) and {*got} == expected


def test_a_merge_reads_and_writes_only_touched_ranges(spark, extracts, tmp_path, capsys):
    headers, lines, _ = extracts
    store = LineStore(spark, str(tmp_path / "store"), width=200)
    every = store.merge("all", headers, lines)
    order = headers.where("order_id is not null").orderBy(F.desc("order_id")).limit(1)
    assert len(every) > 3 and store.merge("again", order, None) == [every[-1]]
    store.raw_rows("order_lines", lines.schema, [every[-1]]).explain()
    assert f"PartitionFilters: [isnotnull(orders" in capsys.readouterr().out


def test_a_later_header_takes_lines_out_and_brings_them_back(spark, extracts, tmp_path):
    headers, lines, expected = extracts
    store = LineStore(spark, str(tmp_path / "store"))
    store.merge("all", headers, lines)
    order_id = min(row[1] for row in expected)
    # Two made-up versions of one order that were sent at the same time contradict each other.
    last = headers.where(F.col("order_id") == order_id).orderBy(F.desc("synced_at")).limit(1)
    later = lambda hours, customer: last.withColumns({"synced_at": F.col("synced_at") + F.expr(f"interval {hours} hours"), "customer_id": F.lit(customer)})
    store.merge("contradiction", later(1, "11111111").union(later(1, "22222222")), None)
    assert {tuple(r) for r in store.lines().collect()} == {r for r in expected if r[1] != order_id}
    store.merge("correction", later(2, "11111111"), None)
    assert {tuple(r) for r in store.lines().collect()} == expected


def test_large_ranges_are_written_by_several_tasks(spark, extracts, tmp_path, monkeypatch):
    headers, lines, expected = extracts
    monkeypatch.setattr(rows, "TASK_ROWS", 200)
    store = LineStore(spark, str(tmp_path / "store"))
    store.merge("all", headers, lines)
    written = store.lines()
    assert written.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] < len(expected) / 2
    assert {tuple(r) for r in written.collect()} == expected

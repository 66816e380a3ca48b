"""Steps whose memory must not grow with the tables."""

import re

import pytest
from pyspark.sql import functions as F

from larder.llm.common import PIECE, map_rows
from larder.operators import rows
from larder.operators.cubes import cube_by_member
from larder.plans import jobs, product_analytics, reports, retention
from larder.plans.warehouse import load_warehouse


def most_in_a_task(df):
    return df.groupBy(F.spark_partition_id().alias("task")).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("table", ["orders_std", "lines_std"])
def test_large_extracts_are_dealt_to_more_tasks(spark, sf001, monkeypatch, table):
    whole = getattr(load_warehouse(spark, sf001), table)
    monkeypatch.setattr(rows, "TASK_ROWS", 500)
    dealt = getattr(load_warehouse(spark, sf001), table)
    assert most_in_a_task(dealt) <= 2 * 500
    digest = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    assert digest(dealt) == digest(whole)


def test_cube_counts_members_once_per_choice(spark):
    cells = spark.createDataFrame([(1, "x", "ann", 2), (1, "y", "ann", 3), (None, "x", "bob", 5), (2, None, None, 7)], "a int, b string, member string, n long")
    got = cube_by_member(cells, ["a", "b"], {"n": "n"}, "member").select("a", "b", "left_out", "n", "members")
    expected = cells.cube("a", "b").agg(F.grouping_id().alias("left_out"), F.sum("n").alias("n"), F.countDistinct("member").alias("members"))
    assert sorted(got.collect(), key=str) == sorted(expected.collect(), key=str)


REPORTS = {
    "product_recommendations": lambda t: retention.product_recommendations(t["enriched_lines"], t["products"]),
    "dashboard_extract": lambda t: reports.dashboard_extract(t["enriched_lines"]),
    "price_change_effect": lambda t: product_analytics.price_change_effect(t["lines"], t["orders"], product_analytics.product_price_history(t["enriched_lines"])),
}


@pytest.mark.parametrize("name", REPORTS)
def test_reports_deal_large_tables_to_more_tasks(spark, sf001, monkeypatch, name, capsys):
    tables = jobs.stored_tables(spark, sf001)
    whole = REPORTS[name](tables)
    monkeypatch.setattr(rows, "TASK_ROWS", 2000)
    dealt = REPORTS[name](tables)
    dealt.explain()
    parts = [int(n) for n in re.findall(r"hashpartitioning\([^)]*, (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)]
    assert parts and min(parts) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Sums of floating-point numbers depend on their order in the last digits.
    rounded = lambda df: sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in df.collect()), key=str)
    assert rounded(dealt) == rounded(whole)


def test_python_values_are_made_piece_by_piece(spark):
    size = lambda piece: {"id": piece["id"], "n": [len(piece["id"])] * len(piece["id"])}
    got = map_rows(spark.range(5 * PIECE + 1).coalesce(1), size, "id long, n long").collect()
    assert sorted(row.id for row in got) == list(range(5 * PIECE + 1))
    assert max(row.n for row in got) == PIECE

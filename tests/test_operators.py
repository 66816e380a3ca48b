"""Operators on small tables built in the test, and plan properties."""

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from larder.operators import rows as rw
from larder.operators.integrity import carry_key_change, delete_descendants
from larder.operators.ranking import running_total, top_k_with_totals
from larder.plans import jobs
from larder.plans import quality as qa
from larder.plans import reports as rp
from larder.plans.catalog import _merged_category, pricing_type, revise_subcategories
from larder.plans.rules import StoreRules
from larder.sources.extracts import stack_extracts, table_path
from larder.sources.schemas import ORDER_LINES


def test_delete_where_keeps_null_predicates(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "x int")
    out = rw.delete_where(df, F.col("x") > 2)
    assert sorted((r.x for r in out.collect()), key=lambda v: (v is not None, v)) == [None, 1]


def test_update_where_reads_old_values(spark):
    df = spark.createDataFrame([(1, 10), (2, 20)], "a int, b int")
    out = rw.update_where(df, {"a": F.col("b"), "b": F.col("a")}, F.col("a") == 1)
    assert sorted(tuple(r) for r in out.collect()) == [(2, 20), (10, 1)]


def test_update_from_join_keeps_unmatched(spark):
    df = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    src = spark.createDataFrame([(2, "z")], "k int, w string")
    out = rw.update_from_join(df, src, ["k"], {"v": "w"})
    assert sorted(tuple(r) for r in out.collect()) == [(1, "x"), (2, "z")]


def test_ordered_category_merges(spark):
    subs = spark.createDataFrame(
        [(1, 8), (2, 11), (51, 8), (55, 7), (9, 7), (10, None), (63, 4)], "subcategory_id bigint, category_id bigint"
    )
    out = {r.subcategory_id: r.category_id for r in
           subs.withColumn("category_id", _merged_category(StoreRules().category_merges)).collect()}
    assert out == {1: 3, 2: 3, 51: 5, 55: 16, 9: 6, 10: None, 63: 16}


def test_cascade_delete_matches_brute_force(spark, sf001):
    tables = jobs.stored_tables(spark, sf001)
    doomed_categories, doomed_orders = [3], [r.order_id for r in tables["orders"].limit(5).collect()]
    remaining = qa.cascade_delete(tables, doomed_categories, doomed_orders)
    got = {r.line_id for r in remaining["lines"].collect()}
    con = duckdb.connect()
    for name in ("lines", "products", "subcategories"):
        con.register(name, tables[name].toPandas())
    expected = {
        r[0]
        for r in con.execute(
            f"""SELECT l.line_id FROM lines l
                LEFT JOIN products p ON l.product_id = p.product_id
                LEFT JOIN subcategories s ON p.subcategory_id = s.subcategory_id
                WHERE l.order_id NOT IN ({",".join(map(str, doomed_orders))})
                  AND (s.category_id IS NULL OR s.category_id NOT IN (3))"""
        ).fetchall()
    }
    assert got == expected


def test_cascade_update_keeps_category_paths(spark, sf001):
    tables = jobs.stored_tables(spark, sf001)
    before = tables["products"].join(tables["subcategories"], "subcategory_id", "left").select("product_id", "category_id")
    changed = qa.cascade_update(tables, {1: 501, 2: 502})
    after = changed["products"].join(changed["subcategories"], "subcategory_id", "left").select("product_id", "category_id")
    assert sorted(map(tuple, before.collect()), key=str) == sorted(map(tuple, after.collect()), key=str)
    assert changed["products"].where(F.col("subcategory_id").isin(1, 2)).count() == 0


def test_delete_and_renumber_primitives(spark):
    child = spark.createDataFrame([(1, 10), (2, None), (3, 20)], "id int, k int")
    gone = spark.createDataFrame([(10,)], "k int")
    assert sorted(r.id for r in delete_descendants(child, "k", gone).collect()) == [2, 3]
    mapping = spark.createDataFrame([(20, 200)], "old int, new int")
    assert sorted((r.id, r.k) for r in carry_key_change(child, "k", mapping).collect() if r.k) == [(1, 10), (3, 200)]


def test_stack_extracts_is_split_independent(spark, sf001):
    lines = spark.read.schema(ORDER_LINES).parquet(table_path(sf001, "order_lines"))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = lines.randomSplit([0.4, 0.6], seed=7)
    paths = []
    for i, part in enumerate(parts + [parts[0]]):
        path = os.path.join(folder, f"extract-{i}")
        part.write.parquet(path)
        paths.append(path)
    stacked = stack_extracts(spark, list(reversed(paths)))
    assert stacked.count() == lines.distinct().count()
    assert stacked.exceptAll(lines.distinct()).count() == 0


PLAN_REPORTS = ["annual_summary", "monthly_sales", "category_share", "top_products", "weekday_profile",
                "customer_type_summary", "lifetime_revenue_retail_cohort"]


@pytest.mark.parametrize("name", PLAN_REPORTS)
def test_report_plans_stay_in_the_jvm(spark, sf001, name, capsys):
    getattr(jobs, name)(spark, sf001).explain(mode="formatted")
    plan = capsys.readouterr().out
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_results_do_not_depend_on_partition_count(spark, sf001):
    E = jobs.enrich_sales_lines(spark, sf001)
    first = sorted(map(tuple, rp.monthly_sales(E).collect()), key=str)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = sorted(map(tuple, rp.monthly_sales(E.repartition(5)).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second


def test_enrichment_keeps_every_line_and_amount(spark, sf001):
    lines = jobs.ingest_line_extracts(spark, sf001)
    E = jobs.enrich_sales_lines(spark, sf001)
    assert E.count() == lines.count() == E.select("line_id").distinct().count()
    total = lambda df: df.agg(F.sum("sale_amount")).first()[0]
    assert total(E) == total(lines)


def test_quarantine_accounts_for_every_raw_row(spark, sf001):
    raw_h = spark.read.parquet(table_path(sf001, "order_headers")).count()
    raw_l = spark.read.parquet(table_path(sf001, "order_lines")).count()
    q = {(r.table_name, r.reason): r.rows for r in jobs.quarantine_summary(spark, sf001).collect()}
    dropped_h = sum(v for (t, _), v in q.items() if t == "order_headers")
    dropped_l = sum(v for (t, _), v in q.items() if t == "order_lines")
    assert jobs.standardize_orders(spark, sf001).count() + dropped_h == raw_h
    assert jobs.ingest_line_extracts(spark, sf001).count() + dropped_l == raw_l


def test_report_run_writes_each_report(spark, sf001):
    from larder.plans.output import table_dir
    from tests.compare import assert_same_rows, spark_rows

    summary = {r.report: r.rows for r in jobs.exploration_report_run(spark, sf001).collect()}
    assert set(rp.EXPLORATION_REPORTS) <= set(summary) and "sales_per_sqft" in summary
    for name in ("monthly_sales", "category_share", "weekday_profile"):
        written = spark.read.parquet(table_dir(spark, sf001, "exploration", name))
        direct = getattr(jobs, name)(spark, sf001)
        assert summary[name] == written.count()
        assert_same_rows(spark_rows(written, direct.columns), spark_rows(direct, direct.columns), label=name)


def test_reports_read_only_the_columns_they_use(spark, sf001, capsys):
    jobs.monthly_sales(spark, sf001).explain(mode="formatted")
    plan = capsys.readouterr().out
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas, plan
    fact = [s for s in schemas if "sale_amount" in s]
    assert fact and all("product_name" not in s and "category" not in s for s in fact)


@pytest.mark.parametrize(
    "report",
    [
        rp.category_share,
        rp.top_subcategories,
        rp.top_products,
        rp.top_products_by_weight,
        rp.customer_type_summary,
        rp.loyalty_mix,
    ],
)
def test_shares_need_one_read_of_the_fact(spark, sf001, capsys, report):
    report(jobs.enrich_sales_lines(spark, sf001)).explain("simple")
    assert capsys.readouterr().out.count("FileScan parquet") == 1


def test_top_rows_carry_sums_over_all_rows(spark):
    rows = [(k, k * 7 % 50, k % 3 > 0) for k in range(500)] + [(500, None, True), (501, 99, None)]
    groups = spark.createDataFrame(rows, "k int, v int, fits boolean")
    order = [F.col("v").desc_nulls_last(), F.col("k").asc()]
    top = top_k_with_totals(groups, 40, order, F.col("fits"), ["v"]).collect()
    best = sorted((-v, k) for k, v, fits in rows if fits and v is not None)[:40]
    assert [(-r.v, r.k) for r in top] == best
    assert {r.all_v for r in top} == {sum(v or 0 for _, v, _ in rows)}


def test_subcategories_are_renamed_and_products_priced_by_range(spark):
    subs = spark.createDataFrame([(1, "Oils", 1), (2, "Salt", 1)], "subcategory_id bigint, subcategory string, category_id bigint")
    products = spark.createDataFrame([(k, f"item {k}", 1) for k in range(1, 7)], "product_id bigint, product_name string, subcategory_id bigint")
    categories = spark.createDataFrame([(1, "Grocery")], "category_id bigint, category string")
    rules = StoreRules(subcategory_renames=((2, "Salts"),), each_product_ranges=((2, 3), (5, 5)))
    subs, products = revise_subcategories(subs, products, rules)
    assert {r.subcategory_id: r.subcategory for r in subs.collect()} == {1: "Oils", 2: "Salts"}
    priced = pricing_type(products, subs, categories, rules)
    assert {r.product_id for r in priced.where("pricing_type = 'Each'").collect()} == {2, 3, 5}


def test_running_totals_over_many_ranges(spark):
    rows = [(n, n * 7919 % 50 - 5) for n in range(1000)]
    df = running_total(spark.createDataFrame(rows, "id int, v int").repartition(7), "v", [F.col("v").desc(), F.col("id")])
    total = 0
    for rank, (row, (n, v)) in enumerate(zip(df.orderBy("rank").collect(), sorted(rows, key=lambda r: (-r[1], r[0]))), 1):
        total += v
        assert tuple(row) == (n, v, rank, total)


def test_annual_summary_reads_the_fact_once(spark, sf001, capsys):
    E = jobs.stored_tables(spark, sf001)["enriched_lines"]
    rp.annual_summary(E).explain()
    assert capsys.readouterr().out.count("FileScan parquet") == 1


def test_products_are_not_ranked_in_one_task(spark, sf001, capsys):
    jobs.product_abc_class(spark, sf001).explain()
    plan = capsys.readouterr().out
    assert "row_number() windowspecdefinition(__range" in plan and "row_number() windowspecdefinition(sales" not in plan

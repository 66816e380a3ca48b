"""The stored warehouse that reports read.

Reports do not rebuild the warehouse from the extracts. The first report
builds every table once and later reports, of any application, scan the
stored tables, with column pruning and predicate pushdown into Parquet.

A build belongs to its inputs: the rules and the names, sizes and times of
the extract files. Changed extracts get a build of their own. Each build has a
new folder and is published, by a marker that names the folder, when its last
table is written. A build that stopped part way is therefore never read, and
running reports keep the tables they opened.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from larder.plans import reports as rp
from larder.plans import runs
from larder.plans.output import publish, table_dir
from larder.plans.rules import StoreRules
from larder.sources.extracts import table_path
from larder.sources.schemas import RAW_SCHEMAS
from larder.sources.tables import literal_table

TABLES = (
    "orders",
    "lines",
    "customers",
    "products",
    "subcategories",
    "categories",
    "locations",
    "enriched_lines",
)

_build_lock = threading.Lock()
# Reports of one run submitted to Spark at the same time.
REPORT_THREADS = 4


def _build_key(spark: SparkSession, root: str, rules: StoreRules) -> str:
    """Digest of the rules and of every extract file's path, size and time."""
    files, fs = [], spark._jvm.org.apache.hadoop.fs
    for name in RAW_SCHEMAS:
        path = fs.Path(table_path(root, name))
        found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
        while found.hasNext():
            file = found.next()
            files.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha1("\n".join([repr(rules), *sorted(files)]).encode()).hexdigest()[:20]


def _published(spark: SparkSession, root: str, key: str) -> str | None:
    """Folder of the finished build of these inputs, if there is one."""
    try:
        rows = spark.read.schema("build string").parquet(table_dir(spark, root, "published", key)).collect()
    except AnalysisException:
        return None
    return rows[0]["build"] if rows else None


def rebuild(spark: SparkSession, root: str, rules: StoreRules = StoreRules()) -> DataFrame:
    """Build every table from the extracts and mark the build current.

    Returns one row per written table with its row count.
    """
    with _build_lock:
        return _rebuild(spark, root, rules)


def _rebuild(spark: SparkSession, root: str, rules: StoreRules) -> DataFrame:
    key = _build_key(spark, root, rules)
    build = f"{key}-{uuid.uuid4().hex[:8]}"
    summary = runs.build_warehouse(spark, root, rules, folder=("builds", build))
    marker = literal_table(spark, [(build,)], "build string").coalesce(1)
    marker.write.mode("overwrite").parquet(table_dir(spark, root, "published", key))
    return summary


class StoredTables(Mapping):
    """The stored tables by name, each opened on first use."""

    def __init__(self, spark: SparkSession, root: str, build: str):
        self._spark, self._root, self._build, self._open = spark, root, build, {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise KeyError(name)
        if name not in self._open:
            self._open[name] = self._spark.read.parquet(table_dir(self._spark, self._root, "builds", self._build, name))
        return self._open[name]

    def __iter__(self):
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)


def stored_tables(spark: SparkSession, root: str, rules: StoreRules = StoreRules()) -> StoredTables:
    """The warehouse tables of ``root``, built if these extracts and rules have no build yet."""
    with _build_lock:
        key = _build_key(spark, root, rules)
        build = _published(spark, root, key)
        if build is None:
            _rebuild(spark, root, rules)
            build = _published(spark, root, key)
        return StoredTables(spark, root, build)


def run_reports(
    spark: SparkSession,
    root: str,
    reports: Mapping[str, Callable[[Mapping[str, DataFrame]], DataFrame]],
    folder: str,
    rules: StoreRules = StoreRules(),
) -> DataFrame:
    """Run reports over the stored warehouse, writing each as its own table.

    Reports are independent jobs over the same stored fact; a few are
    submitted at a time so that their small stages share the executors.
    Returns one row per report with its row count.
    """
    tables = stored_tables(spark, root, rules)

    def run(item: tuple[str, Callable[[Mapping[str, DataFrame]], DataFrame]]) -> tuple[str, int]:
        name, report = item
        return name, publish(spark, report(tables), root, folder, name).count()

    with ThreadPoolExecutor(max_workers=REPORT_THREADS) as pool:
        counts = dict(pool.map(run, reports.items()))
    return literal_table(spark, list(counts.items()), "report string, rows bigint")


def exploration_report_run(spark: SparkSession, root: str, rules: StoreRules = StoreRules()) -> DataFrame:
    """All exploration reports in one job, each written as its own table."""
    reports = {name: (lambda t, f=f: f(t["enriched_lines"])) for name, f in rp.EXPLORATION_REPORTS.items()}
    reports["sales_per_sqft"] = lambda t: rp.sales_per_sqft(t["enriched_lines"], t["locations"])
    return run_reports(spark, root, reports, "exploration", rules)


def lifetime_revenue_report_run(spark: SparkSession, root: str, rules: StoreRules = StoreRules()) -> DataFrame:
    """The four lifetime revenue reports in one job, each written as its own table."""
    reports = {name: (lambda t, f=f: f(t["enriched_lines"])) for name, f in rp.LIFETIME_REPORTS.items()}
    return run_reports(spark, root, reports, "lifetime_revenue", rules)

"""Helpers that the document operators share."""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larder.session import cut_lineage, shared_dir


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


#: Rows that are turned into Python values at a time.
PIECE = 500


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``PIECE`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, PIECE):
            yield batch.slice(start, PIECE)


def map_rows(df: DataFrame, rows: Callable[[dict[str, list]], Iterator[dict[str, list]] | dict[str, list]], schema: str) -> DataFrame:
    """Run ``rows`` on every Arrow batch of ``df``, as lists by column name.

    Batches are passed on in pieces of at most ``PIECE`` rows, and ``rows`` returns
    the output columns of its piece. Nothing is kept between them, so Python values
    take the memory of one piece.
    """
    columns = [part.split()[0] for part in schema.split(",")]
    target = df.sparkSession.createDataFrame([], schema).schema
    arrow = arrow_schema(target)

    def run(batches):
        for piece in pieces(batches):
            out = rows(piece.to_pydict())
            yield pa.RecordBatch.from_arrays([pa.array(out[c], arrow.field(c).type) for c in columns], schema=arrow)

    return df.mapInArrow(run, target)


def arrow_schema(schema) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    )


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    Later steps then start from files that every executor reaches. The folder
    is new for each call and removed when the application ends.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    atexit.register(_remove, spark, path)
    return spark.read.schema(df.schema).parquet(path)


def _remove(spark: SparkSession, path: str) -> None:
    if spark.sparkContext._jsc is None:
        return
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def running_total(df: DataFrame, key: str, value: str, total: str) -> DataFrame:
    """Add ``total``: the sum of ``value`` over all rows with a smaller ``key``.

    ``df`` should be narrow, as it is checkpointed; keys are unique integers.
    Rows are range-partitioned by key; each partition sums its own rows and the
    sums of the partitions before it are added, so no task sees all rows.
    """
    ranged = df.repartitionByRange(F.col(key)).withColumn("_block", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = ranged.groupBy("_block").agg(F.sum(value).alias("_sum")).select(
        "_block", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")
    )
    within = Window.partitionBy("_block").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.join(blocks, "_block")
        .withColumn(total, (F.col("_before") + F.coalesce(F.sum(value).over(within), F.lit(0))).cast("long"))
        .drop("_block", "_before")
    )


#: Bytes up to which a table may be sent to every executor.
BROADCAST_BYTES = 32 << 20


def small_side(df: DataFrame, row_bytes: int) -> DataFrame:
    """``df``, marked for broadcast if its rows of about ``row_bytes`` are small altogether.

    Larger tables stay as they are, and Spark joins them by shuffling.
    """
    df = cut_lineage(df)
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


def map_groups(df: DataFrame, key: str, groups: Callable[[pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    """Run ``groups`` on tables that hold all rows of each of their integer keys, sorted by key.

    Memory is bounded by a batch and the largest group, so split large groups before.
    """

    def run(batches):
        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table]).combine_chunks()
            keys = table[key].to_numpy()
            # The last key may go on in the next batch.
            done = int(keys.searchsorted(keys[-1]))
            if done:
                yield groups(table.slice(0, done))
            rest = table.slice(done)
        if rest is not None:
            yield groups(rest)

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)

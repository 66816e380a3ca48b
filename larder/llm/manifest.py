"""A Merkle manifest of a table: one digest for all rows, and a proof for each.

Rows are leaves. The leaves of a part, such as a source, are hashed in runs
until one digest stands for the part, and the parts' digests likewise until one
is left. Whoever holds that root can check any row by its proof alone.

A tree is built level by level: every node joins its siblings, whose places
follow from its own, and the first of each run becomes the parent. Proofs then
grow from the root down, so that the rows themselves are joined only once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larder.llm.common import stored

STEP = "struct<left:string,right:string>"


def digest(*columns: Column) -> Column:
    """SHA-256 of the values, each written with its size in bytes; ``-`` stands for null."""
    written = [F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")) for c in columns]
    return F.sha2(F.concat(*(F.coalesce(w, F.lit("-")) for w in written)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and the siblings on its way up."""
    return F.aggregate(proof, leaf, lambda own, s: F.sha2(F.concat(s.left, own, s.right), 256))


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``at``, the place within the row's ``part``, and ``n``, the part's size.

    Rows are sorted over all tasks at once, so that a large part is spread over
    several; rows of a part in earlier tasks are counted, not read again.
    """
    ranged = rows.repartitionByRange("part", *order).sortWithinPartitions("part", *order)
    ranged = stored(ranged.withColumn("_row", F.monotonically_increasing_id()), "ordered-leaves")
    task = F.shiftright("_row", 33).alias("_task")
    before = Window.partitionBy("part").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy("part", task).agg(F.min("_row").alias("_first"), F.count("*").alias("_n")).select(
        "part", "_task", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(Window.partitionBy("part")).alias("n"),
    )
    placed = ranged.withColumn("_task", task).join(counts, ["part", "_task"])
    return placed.withColumn("at", F.col("_row") + F.col("_shift")).drop("_row", "_task", "_shift")


def _beside_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add ``step``: the digests of the other nodes of a run, before and after the node."""
    slot, own = F.col("at") % arity, nodes.select("part", "at", "digest")
    before, after = [], []
    for k in range(1, arity):
        place, found = f"_at{k}", f"_digest{k}"
        nodes = nodes.withColumn(place, F.col("at") - slot + (slot + k) % arity)
        nodes = nodes.join(own.select("part", F.col("at").alias(place), F.col("digest").alias(found)), ["part", place], "left")
        before.append(F.when(F.col(place) < F.col("at"), F.col(found)))
        after.append(F.when(F.col(place) > F.col("at"), F.col(found)))
    step = F.struct(F.concat_ws("", *before).alias("left"), F.concat_ws("", *after).alias("right"))
    return nodes.withColumn("step", step).drop(*(f"_{name}{k}" for k in range(1, arity) for name in ("at", "digest")))


def _levels(leaves: DataFrame, arity: int) -> list[DataFrame]:
    """Nodes of every level, from ``part``, ``at``, ``n`` and ``digest`` of the lowest.

    A part's last node stands alone, with ``n`` = 1 and an empty ``step``.
    """
    levels, nodes = [], leaves
    largest = leaves.agg(F.max("n")).first()[0] or 1
    while largest > 1:
        levels.append(stored(_beside_siblings(nodes, arity), "manifest-level"))
        parents = levels[-1].where((F.col("at") % arity == 0) & (F.col("n") > 1))
        nodes = parents.select(
            "part", (F.col("at") / arity).cast("long").alias("at"), F.ceil(F.col("n") / arity).alias("n"),
            F.sha2(F.concat("digest", "step.right"), 256).alias("digest"),
        )
        largest = -(-largest // arity)
    return [*levels, nodes.withColumn("step", F.lit(None).cast(STEP))]


def _proofs(levels: list[DataFrame], tops: DataFrame, arity: int) -> DataFrame:
    """The lowest level's rows with their ``proof``, which ends with the one that ``tops`` has for their part."""
    above = None
    for nodes in reversed(levels):
        top = nodes.where("n = 1").join(tops, "part")
        if above is not None:
            # A written level keeps the plan of the next one short.
            parents = stored(above.select("part", F.col("at").alias("_above"), "top", F.col("proof").alias("_proof")), "manifest-proofs")
            lower = nodes.where("n > 1").withColumn("_above", (F.col("at") / arity).cast("long")).join(parents, ["part", "_above"])
            lower = lower.withColumn("proof", F.concat(F.array("step"), "_proof")).drop("_above", "_proof")
            top = lower.unionByName(top)
        above = top
    return above


def manifest(rows: DataFrame, part: str, key: str, values: list[str], arity: int = 3, **copies: Column) -> DataFrame:
    """Digests and proofs of all rows.

    Leaves are digests of ``values``. They ascend by ``key`` within their
    ``part``, and parts by name, null first; every ``arity`` consecutive nodes
    are hashed together, also if the last run is shorter. Returns ``key``,
    ``leaf``, ``subroot`` (of the part), ``root`` and ``proof``: the digests left
    and right of the row's own on each level. ``copies`` are further columns to
    compute from the rows, such as digests of other versions to ``fold``.

    Nulls count as values of their own, null keys come first, and equal rows are
    leaves of their own. An empty table has no root and gives an empty result.
    """
    # Names that no column of the rows can clash with, and no part but the null one is empty.
    named = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))
    hashed = rows.select(named.alias("part"), F.col(key).alias("_key"), digest(*map(F.col, values)).alias("digest"), F.struct(F.lit(0), *(c.alias(name) for name, c in copies.items())).alias("_copies"))
    levels = _levels(_placed(stored(hashed, "leaves"), "_key", "digest"), arity)

    subroots = reduce(DataFrame.unionByName, (nodes.where("n = 1").select("part", "digest") for nodes in levels))
    subroots = subroots.select(F.lit("").alias("part"), F.col("part").alias("name"), "digest", F.col("digest").alias("subroot"))
    upper = _levels(_placed(stored(subroots, "subroots"), "name"), arity)
    root = upper[-1].select("part", F.struct(F.lit("").alias("subroot"), F.col("digest").alias("root")).alias("top"), F.array().cast(f"array<{STEP}>").alias("proof"))
    tops = _proofs(upper, root, arity).select(F.col("name").alias("part"), F.struct("subroot", "top.root").alias("top"), "proof")
    tops = stored(tops, "subroot-proofs")
    return _proofs(levels, tops, arity).select(
        F.col("_key").alias(key), F.col("digest").alias("leaf"), "top.subroot", "top.root", "proof", *(F.col(f"_copies.{name}").alias(name) for name in copies)
    )

"""Remove long passages that occur more than once, in the same document or in another.

Every byte is removed that a repeated string of a given length covers. Strings
that start next to each other mostly share an anchor, the smallest hash of a
short piece inside them, and equal strings have equal anchors. So not every
string is sent over the network, but every run of strings with one anchor:

1. Runs that occur twice as a whole are repeated.
2. Runs that share an anchor with a different run may be repeated in part. Their
   bytes are gathered by anchor, and their strings compared one by one.
3. Each document joins its repeated starts and drops the bytes they cover.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.common import arrow_schema, map_groups, read_documents, stored
from larder.llm.rolling import anchored_runs, substring_hashes

LENGTH = 200
#: Different runs of one anchor that are compared in one task; beyond, their strings are shuffled.
VARIANTS = 5000


def _bytes(text) -> bytes:
    return (text.as_py() or "").encode()


def _runs(documents: DataFrame, length: int) -> DataFrame:
    """``anchor``, ``whole``, ``doc_id``, ``start`` and ``size`` of every run."""

    def run(batches):
        for batch in batches:
            docs, found = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found.append(anchored_runs(_bytes(text), length))
                docs.append(np.full(len(found[-1][0]), doc_id, np.int64))
            if docs:
                anchor, whole, start, size = map(np.concatenate, zip(*found))
                columns = anchor.view(np.int64), whole.view(np.int64), np.concatenate(docs), start.astype(np.int32), size.astype(np.int32)
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["anchor", "whole", "doc_id", "start", "size"])

    return documents.mapInArrow(run, "anchor long, whole long, doc_id long, start int, size int")


def _marked_runs(documents: DataFrame, length: int) -> DataFrame:
    """Runs that occur again (``again``), and those to compare with ``variants`` of their anchor."""
    runs = _runs(documents, length)
    wholes = runs.groupBy("anchor", "whole").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_doc"))
    anchors = wholes.groupBy("anchor").agg(F.sum("n").alias("total"), F.count("*").alias("variants")).where("total > 1")
    marks = wholes.join(anchors, "anchor").select("anchor", "whole", (F.col("n") > 1).alias("again"), "first_doc", "variants")
    # Of runs that occur again, the first document's will do for comparing.
    compared = F.when((F.col("variants") > 1) & (F.col("doc_id") == F.col("first_doc")), F.col("variants")).otherwise(0)
    return runs.join(marks, ["anchor", "whole"]).select("doc_id", "start", "size", "again", "anchor", compared.alias("variants"))


def _run_bytes(documents: DataFrame, marked: DataFrame, length: int) -> DataFrame:
    """Bytes of the runs to compare."""
    lists = marked.where("variants > 0").groupBy("doc_id").agg(F.collect_list(F.struct("start", "size", "again", "anchor", "variants")).alias("runs"))
    target = documents.sparkSession.createDataFrame([], "anchor long, variants long, again boolean, doc_id long, start int, data binary").schema
    arrow = arrow_schema(target)

    def run(batches):
        for batch in batches:
            rows = []
            for doc_id, text, runs in zip(batch["doc_id"].to_pylist(), batch["text"], batch["runs"].to_pylist()):
                data, seen = _bytes(text), set()
                for r in runs:
                    own = data[r["start"] : r["start"] + r["size"] + length - 1]
                    if not (r["again"] and own in seen):
                        rows.append((r["anchor"], r["variants"], r["again"], doc_id, r["start"], own))
                        seen.add(own)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)] if rows else [pa.array([], f.type) for f in arrow], schema=arrow)

    return documents.join(lists, "doc_id").select("doc_id", "text", "runs").mapInArrow(run, target)


def _strings(table: pa.Table | pa.RecordBatch, length: int) -> tuple[np.ndarray, ...]:
    """Hash, document, start and known repetition of every string in the given runs."""
    hashes = [substring_hashes(data.as_py(), length) for data in table["data"]]
    sizes = np.array([len(h) for h in hashes], np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    column = lambda name: table[name].to_numpy(zero_copy_only=False) if isinstance(table, pa.RecordBatch) else table[name].to_numpy()
    return np.concatenate(hashes), column("doc_id")[row], column("start")[row] + place, column("again")[row]


def _repeated_starts(gathered: DataFrame, length: int, variants: int) -> DataFrame:
    """``doc_id``, ``start`` and ``size`` of repeated strings' starts in runs that occur once."""

    def compare(table):
        hashes, docs, starts, again = _strings(table, length)
        _, which, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        known = np.bincount(which, again) > 0
        found = ~again & ((counts > 1) | known)[which]
        docs, starts = docs[found], starts[found]
        # Neighbouring starts become one row.
        first = np.flatnonzero((np.diff(starts, prepend=-9) != 1) | (np.diff(docs, prepend=-9) != 0))
        columns = docs[first], starts[first].astype(np.int32), np.diff(first, append=len(docs)).astype(np.int32)
        return pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["doc_id", "start", "size"])

    def spread(batches):
        for batch in batches:
            if batch.num_rows:
                hashes, docs, starts, again = _strings(batch, length)
                columns = hashes.view(np.int64), docs, starts.astype(np.int32), again
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["hash", "doc_id", "start", "again"])

    near = map_groups(gathered.where(F.col("variants") <= variants), "anchor", compare, "doc_id long, start int, size int")
    strings = gathered.where(F.col("variants") > variants).mapInArrow(spread, "hash long, doc_id long, start int, again boolean")
    repeated = strings.groupBy("hash").agg(F.count("*").alias("n"), F.max("again").alias("known")).where("n > 1 or known")
    far = strings.where("not again").join(repeated, "hash").select("doc_id", "start", F.lit(1).alias("size"))
    return near.unionByName(far)


def repeated_passages(documents: DataFrame, length: int = LENGTH, variants: int = VARIANTS) -> DataFrame:
    """``doc_id`` and ``passages`` (``start``, ``end``) of documents with bytes to remove.

    Texts are UTF-8 bytes; a string of ``length`` bytes is repeated if it starts
    anywhere else too. Passages are maximal and in order. Null, empty and short
    texts have none; other columns are ignored.
    """
    documents = documents.select("doc_id", "text")
    marked = stored(_marked_runs(documents, length), "marked-runs")
    partial = _repeated_starts(stored(_run_bytes(documents, marked, length), "run-bytes"), length, variants)
    starts = marked.where("again").select("doc_id", "start", "size").unionByName(partial)
    ordered = F.array_sort(F.collect_list(F.struct("start", (F.col("start") + F.col("size") + length - 1).alias("end"))))
    return starts.groupBy("doc_id").agg(ordered.alias("passages"))


def without_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of every document."""
    target = documents.sparkSession.createDataFrame([], "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary").schema
    arrow = arrow_schema(target)

    def run(batches):
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch["doc_id"].to_pylist(), batch["text"], batch["passages"].to_pylist()):
                data, kept, at, spans = _bytes(text), [], 0, 0
                for passage in found or ():
                    if passage["start"] > at or not spans:
                        kept.append(data[at : passage["start"]])
                        spans += 1
                    at = max(at, passage["end"])
                kept = b"".join([*kept, data[at:]])
                rows.append((doc_id, len(data), len(data) - len(kept), spans, kept))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    joined = documents.select("doc_id", "text").join(passages, "doc_id", "left")
    return joined.select("doc_id", "text", "passages").mapInArrow(run, target)


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages of 200 bytes and more from a folder's ``documents``."""
    documents = read_documents(spark, folder)
    kept = without_passages(documents, repeated_passages(documents))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

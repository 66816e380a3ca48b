"""Compressed token files: one Huffman code for the whole corpus, blocks that decode alone.

``write_token_files`` stores the ids of all documents in ascending ``doc_id``
order. A folder holds two Parquet tables:

* ``codes``: the length in bits of each id's code. Codes are canonical, so the
  lengths define them.
* ``blocks``: runs of whole documents with about 262,000 ids each. ``bits`` is
  their ids' codes, most significant bit first. ``checkpoints`` has the bit
  where every 256th id begins, so that a reader decodes all stretches side by
  side; ``doc_ids`` and ``lengths`` say whose ids they are.
"""

from __future__ import annotations

import os
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.common import arrow_schema, read_documents, running_total, stored
from larder.llm.encoding import encoder
from larder.session import shared_dir

BLOCK_IDS = 1 << 18
STRETCH = 256
MAX_BITS = 20


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Bits per symbol of the best prefix code with no code longer than ``limit``.

    Symbols that never occur get 0. Package-merge: pairs of the cheapest items
    of one level compete with single symbols on the next.
    """
    lengths = np.zeros(len(counts), np.uint8)
    order = np.argsort(counts, kind="stable")
    order = order[counts[order] > 0]
    weights, n = counts[order].astype(np.int64), len(order)
    if n > 1 << limit:
        raise ValueError(f"{n} symbols don't fit codes of {limit} bits")
    if n < 2:
        lengths[order] = 1
        return lengths
    items, levels = weights, [np.ones(n, bool)]
    for _ in range(limit - 1):
        pairs = items[: len(items) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([weights, pairs])
        rank = np.argsort(both, kind="stable")
        items = both[rank]
        levels.append(rank < n)
    taken, depth = 2 * (n - 1), np.zeros(n, np.uint8)
    for single in reversed(levels):
        leaves = int(single[:taken].sum())
        depth[:leaves] += 1
        taken = 2 * (taken - leaves)
    lengths[order] = depth
    return lengths


@lru_cache(maxsize=4)
def code_tables(lengths: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes by symbol, and the symbol and bits for every value of the next ``MAX_BITS`` bits."""
    bits = np.frombuffer(lengths, np.uint8)
    order = np.lexsort((np.arange(len(bits)), bits))
    order = order[bits[order] > 0]
    spans = np.uint64(1) << (np.uint64(MAX_BITS) - bits[order].astype(np.uint64))
    starts = np.cumsum(spans) - spans
    codes = np.zeros(len(bits), np.uint64)
    codes[order] = starts >> (np.uint64(MAX_BITS) - bits[order].astype(np.uint64))
    symbols = np.zeros(1 << MAX_BITS, np.uint32)
    filled = np.repeat(order.astype(np.uint32), spans.astype(np.int64))
    symbols[: len(filled)] = filled
    return codes, symbols, bits[symbols].astype(np.int64)


def encode_block(ids: np.ndarray, lengths: bytes) -> tuple[bytes, np.ndarray]:
    """The ids' codes as bytes, and the bit at which each stretch of ids begins."""
    bits = np.frombuffer(lengths, np.uint8)[ids].astype(np.uint64)
    codes = code_tables(lengths)[0][ids]
    ends = np.cumsum(bits)
    starts = ends - bits
    word, offset = (starts >> np.uint64(6)).astype(np.int64), starts & np.uint64(63)
    words = np.zeros(int(ends[-1]) // 64 + 2, np.uint64)
    new = np.flatnonzero(np.diff(word, prepend=-1))
    words[word[new]] = np.add.reduceat(codes << (np.uint64(64) - bits) >> offset, new)
    over = np.flatnonzero(offset + bits > 64)
    words[word[over] + 1] += codes[over] << (np.uint64(128) - offset[over] - bits[over])
    return words.astype(">u8").tobytes(), starts[::STRETCH].astype(np.int64)


def decode_block(data: bytes, checkpoints: np.ndarray, n: int, lengths: bytes) -> np.ndarray:
    """The ``n`` ids of a block; every stretch advances by one id at a time."""
    _, symbols, bits = code_tables(lengths)
    words = np.frombuffer(data, ">u8").astype(np.uint64)
    last = len(words) - 2
    at = np.array(checkpoints, np.int64)
    out = np.empty((STRETCH, len(at)), np.uint32)
    for k in range(STRETCH):
        word, offset = np.minimum(at >> 6, last), (at & 63).astype(np.uint64)
        ahead = words[word] << offset | words[word + 1] >> np.uint64(1) >> (np.uint64(63) - offset)
        value = (ahead >> np.uint64(64 - MAX_BITS)).astype(np.int64)
        out[k] = symbols[value]
        at += bits[value]
    return out.T.reshape(-1)[:n]


def _blocks_of_ids(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Token ids in ascending ``doc_id`` order, many documents to a row.

    Each task ends with a row that has its ``counts`` of every id alone.
    """
    schema = "doc_ids array<long>, lengths array<long>, ids binary, counts binary"
    target = documents.sparkSession.createDataFrame([], schema).schema
    arrow, end, size = arrow_schema(target), end_id.to_bytes(4, "little"), _vocabulary(tokenizer)
    kind = _id_type(size)

    def row(docs, lengths, ids, counts):
        return pa.RecordBatch.from_pydict({"doc_ids": [docs], "lengths": [lengths], "ids": [ids], "counts": [counts]}, arrow)

    def run(batches):
        encode, counts = encoder(tokenizer), np.zeros(size, np.int64)
        docs, lengths, texts, n = [], [], [], 0

        def block():
            ids = np.frombuffer(b"".join(texts), np.uint32)
            counts[:] += np.bincount(ids, minlength=size)
            return row(docs, lengths, ids.astype(kind).tobytes(), None)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                own = encode(text.as_py()) + end
                docs.append(doc_id)
                lengths.append(len(own) // 4)
                texts.append(own)
                n += lengths[-1]
                if n >= BLOCK_IDS:
                    yield block()
                    docs, lengths, texts, n = [], [], [], 0
        if docs:
            yield block()
        yield row(None, None, None, counts.tobytes())

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(run, target)


def _id_type(size: int) -> type:
    return np.uint16 if size <= 1 << 16 else np.uint32


@lru_cache(maxsize=4)
def _vocabulary(tokenizer: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer).get_vocab_size()


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode every text, append ``end_id`` to each document and write the files below ``path``.

    Null and empty texts are the end id alone. Other columns are ignored.
    """
    spark, size = documents.sparkSession, _vocabulary(tokenizer)
    kind = _id_type(size)
    written = stored(_blocks_of_ids(documents, tokenizer, end_id), "token-ids", compression="zstd")

    def add_up(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            for own in batch["counts"]:
                total += np.frombuffer(own.as_buffer(), np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["id", "n"])

    counts = np.zeros(size, np.int64)  # as large as the vocabulary, not the corpus
    by_task = written.where("counts is not null").select("counts")
    for row in by_task.mapInArrow(add_up, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row.id] = row.n
    blocks = written.where("ids is not null").select("doc_ids", "lengths", "ids")
    bits = code_lengths(counts)
    codes = [(int(i), int(bits[i])) for i in np.flatnonzero(bits)]
    spark.createDataFrame(codes, "id int, bits int").coalesce(1).write.parquet(f"{path}/codes")

    schema = "doc_ids array<long>, lengths array<long>, checkpoints array<long>, bits binary"
    target = spark.createDataFrame([], schema).schema
    arrow, packed = arrow_schema(target), bits.tobytes()

    def encode(batches):
        for batch in batches:
            for k, ids in enumerate(batch["ids"]):
                data, checkpoints = encode_block(np.frombuffer(ids.as_buffer(), kind), packed)
                own = batch.slice(k, 1)
                yield pa.RecordBatch.from_arrays(
                    [own["doc_ids"], own["lengths"], pa.array([checkpoints], arrow.field(2).type), pa.array([data], pa.binary())], schema=arrow
                )

    blocks.mapInArrow(encode, target).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    32-bit numbers.
    """
    codes = spark.read.parquet(f"{path}/codes").collect()
    bits = np.zeros(max((row.id for row in codes), default=0) + 1, np.uint8)
    for row in codes:
        bits[row.id] = row.bits
    packed = bits.tobytes()
    blocks = spark.read.parquet(f"{path}/blocks").withColumn("first", F.col("doc_ids")[0])
    sizes = blocks.select("first", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    placed = blocks.join(running_total(sizes, "first", "n", "start").drop("n"), "first")
    target = spark.createDataFrame([], "doc_id long, start long, n_tokens long, ids binary").schema
    arrow = arrow_schema(target)

    def decode(batches):
        for batch in batches:
            for row in zip(*(batch[c] for c in ("start", "bits", "doc_ids", "lengths", "checkpoints"))):
                docs, lengths, checkpoints = (x.values.to_numpy() for x in row[2:])
                ends = np.cumsum(lengths)
                ids = decode_block(row[1].as_buffer(), checkpoints, int(ends[-1]), packed)
                places = pa.py_buffer(np.concatenate([[0], 4 * ends]).astype(np.int32))
                data = pa.Array.from_buffers(pa.binary(), len(docs), [None, places, pa.py_buffer(np.ascontiguousarray(ids))])
                starts = pa.array(row[0].as_py() + ends - lengths)
                yield pa.RecordBatch.from_arrays([pa.array(docs), starts, pa.array(lengths), data], schema=arrow)

    return placed.select("start", "bits", "doc_ids", "lengths", "checkpoints").mapInArrow(decode, target)


def token_file_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write a folder's documents as token files, read them back and sum up each document's ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = f"{shared_dir(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(read_documents(spark, folder), path, tokenizer)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

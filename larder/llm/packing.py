"""Pack documents into fixed-length training sequences, wasting little space.

Only a histogram of lengths reaches the driver: best fit runs over counts of
equally long pieces instead of over pieces. The resulting plan says which ranks
within each length go to which sequences, and every piece finds its place by
joining on its rank. The plan's size depends on the sequence length alone.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larder.llm.common import map_rows, read_documents
from larder.llm.encoding import encoder
from larder.session import cut_lineage

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def tokenized_pieces(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Lengths and checksums of each document's pieces of at most ``capacity`` ids.

    A document is its token ids and ``end_id``; a null or empty text is the end
    id alone. Longer documents are cut so that only the first piece is shorter.
    Other columns are ignored.
    """
    end = end_id.to_bytes(4, "little")

    def rows(batch):
        encode, out = encoder(tokenizer), []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            ids = encode(text) + end
            n = len(ids) // 4
            cuts = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
            out += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        return dict(zip(("doc_id", "piece", "start", "length", "ids_crc32"), zip(*out) if out else [()] * 5))

    return map_rows(documents.select("doc_id", "text"), rows, PIECES)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best fit, longest first, over ``counts`` of pieces by length.

    Returns runs ``(length, first_rank, n, first_sequence, offset)``: the pieces
    of that length with ranks from ``first_rank`` on go to ``n`` consecutive
    sequences, each at ``offset``.
    """
    runs, sequences = [], 0
    open_by_room: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        for room in [*sorted(r for r, groups in open_by_room.items() if r >= length and groups), capacity]:
            each = room // length
            while left and (open_by_room[room] or room == capacity):
                if open_by_room[room]:
                    first, n = open_by_room[room].pop()
                else:
                    first, n = sequences, -(-left // each)
                    sequences += n
                # Whole sequences take as many pieces as fit; a last one takes the rest.
                full = min(n, left // each)
                per, used = (each, full) if full else (left, 1)
                for k in range(per):
                    runs.append((length, rank, used, first, capacity - room + k * length))
                    rank += used
                left -= per * used
                open_by_room[room - per * length].append((first, used))
                if n > used:
                    open_by_room[room].append((first + used, n - used))
    return runs


def ranked(pieces: DataFrame) -> DataFrame:
    """Add ``rank``, from 0 within each length, without gathering a length in one task.

    Each length is dealt over shards; a piece's rank is its place in its shard
    after all pieces of the shards before.
    """
    shards = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("_shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))
    before = Window.partitionBy("length").orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "_shard").count().select(
        "length", "_shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")
    )
    place = F.row_number().over(Window.partitionBy("length", "_shard").orderBy("doc_id", "piece"))
    return (
        dealt.withColumn("_place", place)
        .join(starts, ["length", "_shard"])
        .withColumn("rank", F.col("_before") + F.col("_place") - 1)
        .drop("_shard", "_before", "_place")
    )


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` ids.

    ``pieces`` holds unique ``(doc_id, piece)`` and ``length``. Every piece is
    placed once; the pieces of a sequence follow each other without gaps. An
    empty table gives an empty result.
    """
    pieces = cut_lineage(pieces)
    spark = pieces.sparkSession
    counts = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(
        plan_sequences(counts, capacity), "length long, first_rank long, n long, first_sequence long, offset long"
    )
    inside = (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("first_rank") + F.col("n"))
    # The plan is bounded by the capacity, whatever the number of documents.
    return (
        ranked(pieces).alias("p")
        .join(F.broadcast(plan).alias("s"), (F.col("p.length") == F.col("s.length")) & inside)
        .select("p.*", (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset")
        .drop("rank")
    )


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Place every document of a folder's ``documents`` table in 2,048-token sequences."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_table(read_documents(spark, folder), tokenizer)


def pack_table(documents: DataFrame, tokenizer: str) -> DataFrame:
    packed = pack(tokenized_pieces(documents, tokenizer))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")

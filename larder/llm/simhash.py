"""Near-duplicate documents by SimHash: fingerprints that differ in a few bits are linked.

Links are found with the general pigeonhole principle. The 64 bits are grouped
into parts of correlated bits. If part thresholds add up to ``distance - parts
+ 1``, two fingerprints within ``distance`` bits agree within the threshold in
one part at least. Thresholds come from dynamic programming over the estimated
number of candidates; they change the cost, never the result.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from larder.llm.common import map_groups, map_rows, read_documents
from larder.llm.components import components, forest
from larder.session import cut_lineage

BITS = 64
#: Fingerprints from which candidate counts are estimated.
PLANNING_SAMPLE = 2048
#: Work of sending one signature, in fingerprint comparisons.
SIGNATURE_COST = 50
#: Fingerprints of one signature that are compared in one task; larger groups are split.
GROUP = 20_000
LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxh64_intdigest(b" ".join(gram), 42) for gram in grams), np.uint64)
    n = len(hashes)
    padded = np.zeros(-(-n // 255) * 255, np.uint64)
    padded[:n] = hashes
    out = 0
    for shift in range(8):
        # Each byte of a lane counts one bit over at most 255 hashes.
        lanes = (padded >> np.uint64(shift) & LANES).reshape(-1, 255).sum(1)
        counts = lanes.view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
        for byte in np.flatnonzero(2 * counts > n):
            out |= 1 << (8 * int(byte) + shift)
    return out - (1 << 64) if out >> 63 else out


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    def rows(batch):
        return {"doc_id": batch["doc_id"], "simhash": [fingerprint(text, shingle) for text in batch["text"]]}

    return map_rows(documents.select("doc_id", "text"), rows, "doc_id long, simhash long")


def correlated_parts(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Group bit positions of equal number into ``parts``, each around bits that vary together."""
    centred = bits - bits.mean(0)
    spread = np.sqrt((centred**2).sum(0)) + 1e-9
    alike = np.abs(centred.T @ centred / np.outer(spread, spread))
    free, out = list(range(BITS)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        own = [free.pop(int(np.argmax(alike[np.ix_(free, free)].sum(1))))]
        while len(own) < size:
            own.append(free.pop(int(np.argmax(alike[np.ix_(free, own)].sum(1)))))
        out.append(sorted(own))
    return out


def plan_parts(sample: np.ndarray, n: int, distance: int) -> list[tuple[list[int], int]]:
    """Parts of the fingerprint with thresholds, for the least expected work over ``n`` fingerprints."""
    if len(sample) < 2:
        return [([*range(BITS)], distance)] if distance == 0 else [(part, 0) for part in np.array_split(range(BITS), distance + 1)]
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
    agree = bits.mean(0) ** 2 + (1 - bits.mean(0)) ** 2
    best = (np.inf, [])
    for parts in range(1, distance + 2):
        groups = correlated_parts(bits, parts)
        # By budget spent: expected work and thresholds; a part with threshold -1 is not looked at.
        table = {0: (0.0, [])}
        for group in groups:
            own = bits[:, group]
            apart = (own @ (1 - own).T + (1 - own) @ own.T)[np.triu_indices(len(own), 1)]
            chance, step = np.array([1.0]), {}
            for p in agree[group]:
                chance = np.convolve(chance, [p, 1 - p])
            for used, (cost, chosen) in table.items():
                for limit in range(-1, distance - used + 1):
                    share = max(float((apart <= limit).mean()), float(chance[: limit + 1].sum())) if limit >= 0 else 0
                    sent = sum(comb(len(group), k) for k in range(limit + 1))
                    total = cost + share * n * n / 2 + sent * n * SIGNATURE_COST
                    if total < step.get(used + limit + 1, (np.inf,))[0]:
                        step[used + limit + 1] = (total, [*chosen, limit])
            table = step
        cost, limits = table.get(distance + 1, (np.inf, []))
        if cost < best[0]:
            best = (cost, [(group, limit) for group, limit in zip(groups, limits) if limit >= 0])
    return best[1]


def _masks(plan: list[tuple[list[int], int]]) -> list[tuple[int, int, int]]:
    """Part number, mask of the part and bits to flip, for every signature to send."""
    signed = lambda bits: int(np.uint64(sum(1 << int(b) for b in bits)).astype(np.int64))
    return [
        (k, signed(part), signed(flipped))
        for k, (part, limit) in enumerate(plan)
        for size in range(limit + 1)
        for flipped in combinations(part, size)
    ]


def _linked(keys: np.ndarray, prints: np.ndarray, ids: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows of equal key (sorted) within ``distance`` bits, as a forest."""
    left, found = np.arange(len(keys)), [(ids[:0], ids[:0])]
    held = 0
    for step in range(1, len(keys)):
        left = left[left + step < len(keys)]
        left = left[keys[left] == keys[left + step]]
        if not len(left):
            break
        near = left[np.bitwise_count((prints[left] ^ prints[left + step]).view(np.uint64)) <= distance]
        found.append((ids[near], ids[near + step]))
        held += len(near)
        if held > 1_000_000:
            found = [forest(*map(np.concatenate, zip(*found)))]
            held = len(found[0][0])
    return forest(*map(np.concatenate, zip(*found)))


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all ids whose fingerprints are within ``distance`` bits.

    ``prints`` has unique ``simhash`` values with an ``id`` each. Pairs that
    other links connect are left out, so a group of n near copies gives about n
    links per signature, not n squared.
    """
    n = prints.count()
    sample = prints.orderBy(F.xxhash64("simhash")).limit(PLANNING_SAMPLE).select("simhash").collect()
    plan = plan_parts(np.array([row.simhash for row in sample], np.int64).view(np.uint64), n, distance)
    signatures = F.array(*(
        F.struct(F.lit(k).alias("part"), F.col("simhash").bitwiseAND(F.lit(mask)).bitwiseXOR(F.lit(flip)).alias("value"))
        for k, mask, flip in _masks(plan)
    ))
    sent = prints.select("simhash", "id", F.explode(signatures).alias("s")).select(F.xxhash64("s.part", "s.value").alias("key"), "simhash", "id")
    # A signature with many fingerprints is split into blocks, and every pair of blocks meets in a task.
    large = sent.groupBy("key").count().where(F.col("count") > GROUP).select("key", F.ceil(F.col("count") / GROUP).alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)) - 1))
    dealt = sent.join(large, "key", "left").withColumn("block", F.coalesce(block, F.lit(0))).withColumn("other", other)
    dealt = dealt.select(F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("key"), "simhash", "id")

    def links_of(table):
        own = (table[c].to_numpy() for c in ("key", "simhash", "id"))
        a, b = _linked(*own, distance)
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return map_groups(dealt, "key", links_of, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` that links lead to. Texts without
    words, null ones too, have fingerprint zero and are linked like any other.
    Other columns are ignored.
    """
    prints = cut_lineage(fingerprints(documents, shingle))
    distinct = cut_lineage(prints.groupBy("simhash").agg(F.min("doc_id").alias("id")))
    found = components(near_links(distinct, distance))
    groups = distinct.join(found, distinct.id == found.node, "left").select("simhash", F.coalesce("component", "id").alias("component_id"))
    return prints.join(groups, "simhash").select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over a folder's ``documents`` table."""
    return near_duplicates(read_documents(spark, folder))

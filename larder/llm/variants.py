"""Group spelling variants: words one edit apart, led by the common spelling.

Every edit of every word is tried, but as a number only: hashes of edited words
follow from the word's own hash. A Bloom filter of the vocabulary, with a shard
for each word length, says which edits may be words. Only those are written out
and joined with the vocabulary, which removes the filter's false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.session import cut_lineage

#: Largest filter that is sent to the executors at once. A larger vocabulary is tried filter by filter.
FILTER_BYTES = 32 << 20
#: A block is 64 bytes, one cache line; each word sets a bit in each of its eight lanes.
LANES, WORDS_PER_BLOCK = 8, 32
#: Odd factors of the hashes, without meaning of their own.
BASE, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
POWERS = np.cumprod(np.full(1 << 12, BASE), dtype=np.uint64)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def _letters(words: list[str]) -> np.ndarray:
    """Code points of equally long words, one row per word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1).astype(np.uint64)


def _terms(letters: np.ndarray) -> np.ndarray:
    """What each letter adds to its word's hash."""
    n = letters.shape[1]
    powers = POWERS[:n] if n <= len(POWERS) else np.cumprod(np.full(n, BASE), dtype=np.uint64)
    return letters * powers


def _mixed(sums: np.ndarray) -> np.ndarray:
    x = (sums ^ sums >> np.uint64(32)) * MIX
    return x ^ x >> np.uint64(29)


def _lane_bits(mixed: np.ndarray, lane: int) -> np.ndarray:
    return mixed * MIX >> np.uint64(10 + 6 * lane) & np.uint64(63)


def _by_length(batch: pa.RecordBatch):
    """The batch's words and counts, one length at a time."""
    words, counts = np.array(batch["word"].to_pylist(), object), batch["n"].to_numpy()
    lengths = np.array([len(word) for word in words], int)
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        yield int(length), words[own], counts[own]


def _share(place: tuple[int, int, int, int], sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Those of ``sums`` that belong to a filter's share: their places, mixed hashes and blocks."""
    first, blocks, share, shares = place
    own, mixed = np.arange(len(sums)), _mixed(sums)
    if shares > 1:
        own = np.flatnonzero(mixed % np.uint64(shares) == np.uint64(share))
        mixed = mixed[own]
    return own, mixed, ((mixed >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64) + first


class Filter:
    """Blocks of some word lengths, to ask which hashes may be words.

    ``places`` has, by length, the first block, the number of blocks and which
    share of the words they hold, as a number and how many shares there are.
    """

    def __init__(self, places: dict[int, tuple[int, int, int, int]]):
        self.places = places
        self.bits = np.zeros((sum(place[1] for place in places.values()), LANES), np.uint64)

    def may_have(self, length: int, sums: np.ndarray) -> np.ndarray:
        """Places in ``sums`` whose hash may be a word's."""
        left, mixed, block = _share(self.places[length], sums)
        for lane in range(LANES):
            hit = self.bits[block, lane] >> _lane_bits(mixed, lane) & np.uint64(1) > 0
            left, mixed, block = left[hit], mixed[hit], block[hit]
        return left


def _filters(words: DataFrame, counts: dict[int, int], filter_bytes: int) -> Iterator[Filter]:
    """Filters that hold every word once, each of ``filter_bytes`` at most."""
    room = max(filter_bytes // (8 * LANES), 1)
    groups: list[dict[int, tuple[int, int, int, int]]] = [{}]
    for length, n in sorted(counts.items()):
        shares = -(-n // (room * WORDS_PER_BLOCK))
        blocks = -(-n // (shares * WORDS_PER_BLOCK))
        for share in range(shares):
            used = sum(place[1] for place in groups[-1].values())
            if length in groups[-1] or used + blocks > room:
                groups.append({})
                used = 0
            groups[-1][length] = (used, blocks, share, shares)
    names = [f"b{lane}" for lane in range(LANES)]
    for places in filter(None, groups):
        own = Filter(places)

        def bits(batches, places=places):
            for batch in batches:
                for length, strings, _ in _by_length(batch):
                    if length in places:
                        _, mixed, block = _share(places[length], _terms(_letters(strings)).sum(1))
                        lanes = [np.uint64(1) << _lane_bits(mixed, lane) for lane in range(LANES)]
                        yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (block, *lanes)], ["block", *names])

        found = words.mapInArrow(bits, "block long, " + ", ".join(f"{name} long" for name in names))
        table = found.groupBy("block").agg(*(F.bit_or(name).alias(name) for name in names)).toArrow()  # no larger than the filter
        for lane, name in enumerate(names):
            own.bits[table["block"].to_numpy(), lane] = table[name].to_numpy().view(np.uint64)
        yield own


def _possible_edits(words: DataFrame, own: Filter, alphabet: list[int]) -> DataFrame:
    """``edit``, ``word`` and ``n``: deletions and replacements that ``own`` may have.

    An insertion is the longer word's deletion. Of two words that differ in one
    letter, the one with the larger letter finds the other.
    """
    shared, letters = words.sparkSession.sparkContext.broadcast(own), np.array(sorted(alphabet), np.uint64)

    def edits(batches):
        for batch in batches:
            out = [], [], []

            def add(found, edited):
                for k in found.tolist():
                    out[0].append(edited(k))
                    out[1].append(strings[k])
                    out[2].append(counts[k])

            for length, strings, counts in _by_length(batch):
                code = _letters(strings)
                terms, sums = _terms(code), _terms(code).sum(1)
                if length - 1 in shared.value.places:
                    before, after = np.zeros(len(code), np.uint64), sums.copy()
                    for k in range(length):
                        after -= terms[:, k]
                        # Repeated letters give the same edit once.
                        fresh = np.flatnonzero(code[:, k] != code[:, k - 1]) if k else np.arange(len(code))
                        found = shared.value.may_have(length - 1, (before + after * INVERSE)[fresh])
                        add(fresh[found], lambda i, k=k: strings[i][:k] + strings[i][k + 1 :])
                        before += terms[:, k]
                if length in shared.value.places:
                    for k in range(length):
                        rank = np.searchsorted(letters, code[:, k])
                        for r, letter in enumerate(letters):
                            smaller = np.flatnonzero(rank > r)
                            if len(smaller):
                                power = terms[smaller, k] - _terms_at(letter, k)
                                found = shared.value.may_have(length, sums[smaller] - power)
                                add(smaller[found], lambda i, k=k, c=chr(int(letter)): strings[i][:k] + c + strings[i][k + 1 :])
            yield pa.RecordBatch.from_arrays([pa.array(out[0], pa.string()), pa.array(out[1], pa.string()), pa.array(out[2], pa.int64())], ["edit", "word", "n"])

    return words.mapInArrow(edits, "edit string, word string, n long")


def _terms_at(letter: np.uint64, place: int) -> np.uint64:
    with np.errstate(over="ignore"):
        return letter * (POWERS[place] if place < len(POWERS) else np.uint64(pow(int(BASE), place + 1, 1 << 64)))


def near_words(words: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Pairs of words that are one inserted, deleted or replaced letter apart.

    ``words`` holds distinct ``word`` and their ``n``. Returns ``word``, ``near`` and
    ``near_n``, every pair in both directions. Null and empty words are near nothing.
    """
    return _near_words(_counted(words), filter_bytes)


def _counted(words: DataFrame) -> DataFrame:
    return cut_lineage(words.select("word", F.col("n").cast("long").alias("n")).where("length(word) > 0"))


def _near_words(words: DataFrame, filter_bytes: int) -> DataFrame:
    counts = {row.length: row["count"] for row in words.groupBy(F.length("word").alias("length")).count().collect()}
    alphabet = [ord(row.c) for row in words.select(F.explode(F.array_distinct(F.regexp_extract_all("word", F.lit("(?s)."), F.lit(0)))).alias("c")).distinct().collect()]
    none = words.limit(0).select(F.col("word").alias("edit"), "word", "n")
    possible = reduce(DataFrame.unionByName, (_possible_edits(words, own, alphabet) for own in _filters(words, counts, filter_bytes)), none)
    pairs = possible.join(words.select(F.col("word").alias("edit"), F.col("n").alias("edit_n")), "edit")
    side = lambda word, near, n: F.struct(F.col(word).alias("word"), F.col(near).alias("near"), F.col(n).alias("near_n"))
    return pairs.select(F.inline(F.array(side("word", "edit", "edit_n"), side("edit", "word", "n"))))


def variant_groups(words: DataFrame, times: int = 10, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """The common spelling behind each word.

    ``words`` holds distinct ``word`` and their ``n``. A word's ``form`` is its most
    frequent near word (the first in code-point order of several), if that is at
    least ``times`` as frequent. Returns ``word``, ``form``, ``root`` (the last of the
    word's forms, or itself), ``n``, ``n_near`` and ``form_n``. Null and empty words
    are left out; an empty vocabulary gives an empty result.
    """
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    words = _counted(words)
    near = _near_words(words, filter_bytes).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    known = words.join(near, "word", "left")
    led = -F.col("best.less") >= times * F.col("n")
    known = cut_lineage(known.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(led, F.col("best.form")).alias("form"), F.when(led, -F.col("best.less")).alias("form_n")
    ))
    # Each form is more frequent by a factor, so chains are short; every step doubles how far a link reaches.
    links, reach, most = known.where("form is not null").select("word", F.col("form").alias("root")), 1, known.agg(F.max("n")).first()[0] or 1
    while max(times, 2) ** reach < most:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        links = cut_lineage(links.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root")))
        reach *= 2
    return known.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def word_runs(text: Column, least: int = 1) -> Column:
    """Runs of ``least`` or more Latin letters up to U+00FF, with A to Z lower-cased."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"[A-Za-zÀ-ÿ]{{{least},}}"), F.lit(0))
    return F.transform(found, lambda run: F.translate(run, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))

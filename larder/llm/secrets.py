"""Secrets in documents: known forms by pattern, unknown ones by how random they look.

Patterns find assignments, access keys and long hexadecimal strings. Any other
long token gets a battery of tests under the alphabet of its encoding: do all
symbols occur equally often (chi-squared), do kinds of characters change as
often as by chance (runs), does a symbol say something about the next (serial
correlation)? A token is reported if no test rejects randomness and if ordinary
words would hardly look like it, with the share of false reports controlled
among tokens of similar length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larder.llm.common import read_documents
from larder.session import cut_lineage

#: Kind, pattern, group that holds the value, least length of the value.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
ORDER = ("assign", "access", "hex", "random")
#: Encodings from narrow to wide, with the symbols of each in order.
ENCODINGS = (
    (r"^[0-9]+$", "0123456789"),
    (r"^[0-9a-f]+$", "0123456789abcdef"),
    (r"^[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (r"^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    (r"^[0-9A-Z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    (r"^[0-9A-Za-z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    (r"", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/-_="),
)
#: How ordinary words behave: chance that two letters are equal, and that the kind of character changes.
WORD_REPEATS, WORD_CHANGES = 0.075, 0.06
#: Standard deviations at which a test rejects randomness.
REJECT = 3.3
FALSE_SHARE = 0.01
#: Characters of a text that are looked through to cut out one of its parts.
BLOCK = 2048
SPAN = "array<struct<start:int,end:int,kind:string,value:string>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` and its lambdas refer to it."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each integer of an array combined with all before it, for sums and maxima of integers from 0.

    Long arrays are handled in runs of about the square root of their length, as
    every step of an aggregate copies what it has gathered.
    """
    start = lambda at: F.struct(at.alias("at"), F.array().cast("array<int>").alias("out"))

    def one(state: Column, value: Column) -> Column:
        return _once(combine(state.at, value), lambda at: F.struct(at.alias("at"), F.concat(state.out, F.array(at)).alias("out")))

    def run(state: Column, part: Column) -> Column:
        own = F.aggregate(part, start(state.at), one)
        return _once(own, lambda o: F.struct(o.at.alias("at"), F.concat(state.out, o.out).alias("out")))

    def whole(every: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(every))).cast("int")
        parts = F.transform(F.sequence(F.lit(1), F.size(every), size), lambda k: F.slice(every, k, size))
        return F.when(F.size(every) > 0, F.aggregate(parts, start(F.lit(0)), run, lambda state: state.out)).otherwise(F.array().cast("array<int>"))

    return _once(values, whole)


def spans(text: Column, kind: str, pattern: str, group: int = 0, least: int = 1) -> Column:
    """Leftmost matches that don't overlap, with a value of ``least`` characters or more.

    Places count code points from 0, ends are exclusive.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    # A match ends where all gaps and matches up to it do.
    steps = F.zip_with(F.split(text, pattern, -1), found, lambda gap, own: F.length(gap) + F.length(own))
    ends = running(F.filter(steps, lambda step: step.isNotNull()), lambda a, b: a + b)
    places = F.zip_with(ends, found, lambda end, own: F.struct((end - F.length(own)).alias("start"), end.alias("end")))
    all_spans = F.zip_with(places, values, lambda p, v: F.struct(p.start.alias("start"), p.end.alias("end"), F.lit(kind).alias("kind"), v.alias("value")))
    # Most texts have no match and are read once.
    return F.when(text.rlike(pattern), F.filter(all_spans, lambda s: F.length(s.value) >= least)).otherwise(F.array().cast(SPAN))


def randomness(tokens: DataFrame) -> DataFrame:
    """Add ``random`` (no test rejects it) and ``surprise`` to rows with a ``value``.

    ``surprise`` says by how many standard deviations the value differs from
    ordinary words.
    """
    value, n = F.col("value"), F.length("value")
    alphabet = F.coalesce(*(F.when(value.rlike(pattern), F.lit(symbols)) for pattern, symbols in ENCODINGS))
    kinds = F.translate(F.regexp_replace(value, r"[^0-9A-Za-z]", ""), "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", "U" * 26 + "L" * 26 + "D" * 10)
    share = lambda kind: F.length(F.regexp_replace("kinds", f"[^{kind}]", "")) / F.greatest(F.length("kinds"), F.lit(1))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    tested = tokens.withColumns({"alphabet": alphabet, "kinds": kinds, "n": n.cast("double"), "symbols": F.split(value, "")})
    tested = tested.withColumns({
        "k": F.length("alphabet").cast("double"),
        "squares": total(F.transform(F.array_distinct("symbols"), lambda c: F.pow(F.length(value) - F.length(F.replace(value, c, F.lit(""))), F.lit(2.0)))),
        "changes": F.greatest(F.length(F.regexp_replace("kinds", "U+|L+|D+", "x")) - 1, F.lit(0)).cast("double"),
        "steps": F.greatest(F.length("kinds") - 1, F.lit(1)).cast("double"),
        "by_chance": 1 - F.pow(share("U"), F.lit(2)) - F.pow(share("L"), F.lit(2)) - F.pow(share("D"), F.lit(2)),
        "places": F.transform("symbols", lambda c: F.instr(F.col("alphabet"), c).cast("double")),
    })
    tested = tested.withColumn("mean", total(F.col("places")) / F.col("n"))
    off = F.transform("places", lambda x: x - F.col("mean"))
    following = total(F.zip_with(F.slice(off, F.lit(1), n - 1), F.slice(off, F.lit(2), n - 1), lambda a, b: a * b))
    uniform = (F.col("k") * F.col("squares") / F.col("n") - F.col("n") - F.col("k") + 1) / F.sqrt(2 * (F.col("k") - 1))
    runs = (F.col("changes") - F.col("steps") * F.col("by_chance")) / F.sqrt(F.col("steps") * F.greatest(F.col("by_chance") * (1 - F.col("by_chance")), F.lit(0.05)))
    serial = F.sqrt("n") * following / F.greatest(total(F.transform(off, lambda x: x * x)), F.lit(1e-9))
    pairs = F.col("n") * (F.col("n") - 1) / 2
    repeats = (pairs * WORD_REPEATS - (F.col("squares") - F.col("n")) / 2) / F.sqrt(pairs * WORD_REPEATS)
    changes = (F.col("changes") - F.col("steps") * WORD_CHANGES) / F.sqrt(F.col("steps") * WORD_CHANGES * (1 - WORD_CHANGES))
    return tested.select(
        *tokens.columns,
        ((uniform <= REJECT) & (F.abs(runs) <= REJECT) & (F.abs(serial) <= REJECT)).alias("random"),
        ((repeats + changes) / F.sqrt(F.lit(2.0))).alias("surprise"),
    )


def discoveries(tested: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """Rows whose ``surprise`` holds after false-discovery control within their length class.

    Lengths from one power of two to the next are a class. Surprises are counted
    in steps of a tenth, up to 40, so thresholds come from a small table.
    """
    band = F.floor(F.log2(F.length("value"))).alias("band")
    level = F.least(F.floor(F.greatest("surprise", F.lit(-5.0)) * 10), F.lit(400)).alias("level")
    classed = tested.select("*", band, level)
    above = Window.partitionBy("band").orderBy(F.col("level").desc())
    z = F.col("level") / 10
    chance = 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))  # upper tail of the normal distribution
    counts = classed.groupBy("band", "level").count().withColumns({
        "reported": F.sum("count").over(above), "all": F.sum("count").over(Window.partitionBy("band")),
    })
    least = counts.where(chance * F.col("all") <= false_share * F.col("reported")).groupBy("band").agg(F.min("level").alias("least"))
    return classed.join(least, "band").where("random and level >= least").select(*tested.columns)


def _apart(known: Column, others: Column) -> Column:
    """Those of the ``others``, which don't overlap each other, that overlap no ``known`` span."""
    marked = lambda spans, other: F.transform(spans, lambda s: F.struct(s.start.alias("start"), F.lit(other).alias("other"), s.end.alias("end"), s.alias("span")))

    def free(every: Column) -> Column:
        reached = running(F.transform(every, lambda s: F.when(s.other == 0, s.end).otherwise(0)), F.greatest)
        following = F.concat(F.slice(every, F.lit(2), F.size(every)), F.array(F.lit(None)))
        # A known span that begins inside a token comes right after it.
        clear = F.zip_with(reached, following, lambda end, after: F.struct(end.alias("end"), after.start.alias("after")))
        chosen = F.zip_with(every, clear, lambda s, c: F.when((s.other == 1) & (c.end <= s.start) & (c.after.isNull() | (c.after >= s.end)), s.span))
        return F.filter(chosen, lambda span: span.isNotNull())

    return _once(F.array_sort(F.concat(marked(known, 0), marked(others, 1))), free)


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets`` of the documents that have any.

    ``secrets`` are structs ``start``, ``end``, ``kind``, sorted by start, then by
    the order of kinds. Null and empty texts have none. Other columns are
    ignored.
    """
    text = F.coalesce("text", F.lit(""))
    known = F.concat(*(spans(text, *pattern) for pattern in PATTERNS))
    looked = documents.select("doc_id", known.alias("known"), spans(text, "random", CANDIDATE).alias("others"))
    # Tokens that a pattern has found already aren't tested.
    free = F.when((F.size("known") > 0) & (F.size("others") > 0), _apart(F.col("known"), F.col("others"))).otherwise(F.col("others"))
    found = cut_lineage(looked.select("doc_id", F.explode(F.concat("known", free)).alias("s")).select("doc_id", "s.*"))
    others = discoveries(randomness(found.where("kind = 'random'"))).select("doc_id", "start", "end", "kind")
    every = found.where("kind <> 'random'").select("doc_id", "start", "end", "kind").unionByName(others)
    place = F.array_position(F.array(*map(F.lit, ORDER)), F.col("kind"))
    ordered = F.array_sort(F.collect_list(F.struct("start", place.alias("place"), "end", "kind")))
    return every.groupBy("doc_id").agg(F.transform(ordered, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))).alias("secrets"))


def _masked(blocks: Column, length: Column, found: Column, mark: str) -> Column:
    """A text, given in ``blocks`` of equal length, with ``mark`` for each run of overlapping spans."""

    def part(start: Column, end: Column) -> Column:
        first = F.floor(start / BLOCK).cast("int")
        near = F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1)
        return F.substring(F.concat_ws("", near), start - first * BLOCK + 1, end - start)

    def pieces(reached: Column) -> Column:
        before = F.concat(F.array(F.lit(0)), reached)
        shown = F.zip_with(F.slice(before, F.lit(1), F.size(found)), found, lambda at, s: F.when(s.start >= at, F.concat(part(at, s.start), F.lit(mark))))
        return F.concat(F.concat_ws("", shown), part(F.element_at(before, -1), length))

    return _once(running(F.transform(found, lambda s: s.end), F.greatest), pieces)


def redact(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``documents`` with every secret replaced by ``mark``; all other text and columns stay."""
    # The documents may have columns of these names themselves.
    found = find_secrets(documents).select(F.col("doc_id").alias("_found_id"), F.col("secrets").alias("_found"))
    clean = _once(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)), lambda blocks: _masked(blocks, F.length("text"), F.col("_found"), mark))
    joined = documents.join(found, F.col("doc_id") == F.col("_found_id"), "left")
    return joined.withColumn("text", F.when(F.col("_found").isNotNull(), clean).otherwise(F.col("text"))).select(*documents.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """List the secrets of every document in a folder's ``documents``."""
    documents = read_documents(spark, folder)
    found = documents.select("doc_id").join(find_secrets(documents), "doc_id", "left")
    found = found.withColumn("secrets", F.coalesce("secrets", F.array().cast("array<struct<start:int,end:int,kind:string>>")))
    listed = lambda secrets: F.concat_ws(",", F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s.kind != "random")
    return found.select(
        "doc_id", *(count(kind) for kind, *_ in PATTERNS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"), count("random")
    )

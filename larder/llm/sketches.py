"""Document fingerprints that compare texts of very unequal length.

A text's sketch keeps every word-shingle hash below a fixed fraction of the hash
range. Two sketches therefore keep the same shingles of what two texts share,
and the sketch of a merged text is the union of the sketches below the fraction.
Short texts would keep almost nothing, so a sketch has its smallest hashes too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
#: A sketch keeps one hash in so many.
SCALE = 8
#: Smallest hashes that are kept in any case; texts with fewer shingles are kept whole.
LEAST = 32
BOUND = -(1 << 63) + (1 << 64) // SCALE
TOP = (1 << 63) - 1


def sketch(text: Column, shingle: int = SHINGLE) -> Column:
    """Sorted hashes of a text's sketch; empty for null and for texts without words.

    Texts of fewer words than a shingle are one shingle. Case and the kind of
    white space don't matter.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), "")
    return F.transform(F.array(words), lambda w: _kept(w, shingle))[0]


def _kept(words: Column, shingle: int) -> Column:
    places = F.sequence(F.lit(0), F.greatest(F.size(words) - shingle, F.lit(0)))
    hashes = F.transform(places, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(shingle))))
    return F.when(F.size(words) > 0, F.transform(F.array(hashes), _chosen)[0]).otherwise(F.array().cast("array<bigint>"))


def _chosen(hashes: Column) -> Column:
    below = F.array_distinct(F.filter(hashes, lambda h: h < BOUND))
    smallest = F.slice(F.array_sort(F.array_distinct(hashes)), 1, LEAST)
    return F.when(F.size(below) >= LEAST, F.array_sort(below)).otherwise(smallest)


def _reach(kept: Column) -> Column:
    """The hash up to which a sketch is complete."""
    return F.when(F.size(kept) < LEAST, F.lit(TOP)).otherwise(F.greatest(F.element_at(kept, -1), F.lit(BOUND - 1)))


def _common(a: Column, b: Column) -> tuple[Column, Column, Column]:
    """Sizes of both sketches and of their intersection, up to where both are complete."""
    reach = F.least(_reach(a), _reach(b))
    size = lambda kept: F.size(F.filter(kept, lambda h: h <= reach))
    return size(a), size(b), size(F.array_intersect(a, b))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of two texts' shingles that both have (0 to 1); 1 if neither has any."""
    own, other, both = _common(a, b)
    return F.when(own + other > 0, both / (own + other - both)).otherwise(F.lit(1.0))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 if the first has none."""
    own, _, both = _common(a, b)
    return F.when(own > 0, both / own).otherwise(F.lit(1.0))


def as_text(kept: Column) -> Column:
    """A sketch as a string: 16 hexadecimal digits a hash."""
    return F.concat_ws("", F.transform(kept, lambda h: F.lpad(F.hex(h), 16, "0")))


def merged(a: Column, b: Column) -> Column:
    """The sketch of everything that two texts' sketches describe."""
    return F.transform(F.array(F.concat(a, b)), _chosen)[0]


def compare_texts(texts: DataFrame, key: str, text: str, others: list[str]) -> DataFrame:
    """Sketch the ``text`` of every row and compare it with the row's ``others``.

    Returns the key, ``fingerprint``, and for each other text ``<name>_fingerprint``,
    ``near_<name>`` (likeness) and ``contained_in_<name>``. Null and empty texts have
    an empty fingerprint and are alike.
    """
    made = texts.select(key, sketch(F.col(text)).alias("_own"), *(sketch(F.col(name)).alias(f"_{k}") for k, name in enumerate(others)))
    out = [as_text(F.col("_own")).alias("fingerprint")]
    for k, name in enumerate(others):
        other = F.col(f"_{k}")
        out += [
            as_text(other).alias(f"{name}_fingerprint"),
            likeness(F.col("_own"), other).alias(f"near_{name}"),
            containment(F.col("_own"), other).alias(f"contained_in_{name}"),
        ]
    return made.select(key, *out)

"""Products whose names differ only in spelling."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from larder.session import cut_lineage

#: Letters in a character group.
GROUP = 2


@F.pandas_udf(StringType())
def folded(names: pd.Series) -> pd.Series:
    """Lower case without accents, with one blank for every run of other signs between words."""
    plain = lambda name: "".join(c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.combining(c))
    return names.map(lambda name: None if name is None else re.sub(r"[\W_]+", " ", plain(name)).strip())


def product_name_variants(products: DataFrame, most: int = 2) -> DataFrame:
    """Pairs of products with different names that are at most ``most`` edits apart.

    Names are compared in lower case, without accents, and with one blank for other
    signs; they must hold the same numbers in the same order. An edit changes at
    most two groups of two neighbouring characters, so names that close share one of
    their rarest few groups, and only such names are compared. Names too short for
    that are compared with each other.
    """
    names = cut_lineage(products.where(F.col("product_name").isNotNull()).select("product_name").distinct().withColumn("name", folded("product_name")))
    padded = F.concat(F.lit("\n"), "name", F.lit("\n"))
    groups = F.transform(F.sequence(F.lit(1), F.length("name") + 1), lambda k: F.substring(padded, k, F.lit(GROUP)))
    each = names.select("product_name", "name", F.explode(groups).alias("group"))
    # A group that a name repeats counts as another group each time.
    numbered = each.withColumn("times", F.row_number().over(Window.partitionBy("product_name", "group").orderBy(F.lit(1))))
    counts = numbered.groupBy("group", "times").agg(F.count(F.lit(1)).alias("names"))
    rarest = Window.partitionBy("product_name").orderBy("names", "group", "times")
    keys = numbered.join(counts, ["group", "times"]).withColumn("place", F.row_number().over(rarest)).where(F.col("place") <= GROUP * most + 1)
    short = names.where(F.length("name") < GROUP * most).select("product_name", "name", F.lit("").alias("group"), F.lit(0).alias("times"))
    keys = cut_lineage(keys.select("product_name", "name", "group", "times").unionByName(short))
    others = keys.select("group", "times", F.col("product_name").alias("other"), F.col("name").alias("other_name"))
    numbers = lambda name: F.regexp_extract_all(F.col(name), F.lit(r"\p{Nd}+"), F.lit(0))
    close = (F.levenshtein("name", "other_name") <= most) & (numbers("name") == numbers("other_name"))
    pairs = keys.join(others, ["group", "times"]).where((F.col("product_name") < F.col("other")) & close)
    pairs = pairs.select("product_name", "other", F.levenshtein("name", "other_name").alias("edits")).distinct()
    own = products.select("product_name", F.col("product_id").alias("a"))
    found = pairs.join(own, "product_name").join(own.select(F.col("product_name").alias("other"), F.col("a").alias("b")), "other")
    return found.select(F.least("a", "b").alias("product_id"), F.greatest("a", "b").alias("other_product_id"), F.col("edits").cast("int"))

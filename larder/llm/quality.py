"""Document quality from text and site together, by hierarchical empirical Bayes.

A logistic classifier reads the text and says how likely it is of good quality and
not toxic. A document's site then corrects its score: every host has a mean score that is
shrunk towards the mean of all documents, and every path one that is shrunk
towards its host's. The fewer documents a site has, the more it is shrunk; how
much follows from how far sites really differ.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.common import read_documents
from larder.session import cut_lineage

#: Labelled documents that the classifiers learn from, at most.
TRAINING_ROWS = 20_000
#: Words that count: the most frequent ones, each in so many labelled documents at least.
TERMS, LEAST_DOCUMENTS = 1 << 14, 5
ROUNDS = 30


def _traits(documents: DataFrame) -> DataFrame:
    """Columns that the text features are made of; a null text is an empty one."""
    text = F.coalesce("text", F.lit(""))
    whole = F.greatest(F.length(text), F.lit(1))
    words = F.split(text, r"\s+")
    return documents.select(
        "*",
        F.lower(text).alias("_text"),
        (F.size(F.array_distinct(words)) / F.sqrt(F.size(words))).alias("_variety"),
        (F.length(F.regexp_replace(text, r"\P{Lu}+", "")) / whole).alias("_capitals"),
        (F.length(F.regexp_replace(text, r"[\p{L}\s]+", "")) / whole).alias("_symbols"),
    )


def fit(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> PipelineModel | None:
    """Learn from at most ``rows`` labelled documents, picked by hash of their id.

    Good documents have ``quality`` 1 and ``toxic`` 0. None if the labels don't
    hold both good and bad examples.
    """
    picked = labels.where("quality is not null and toxic is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    picked = picked.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("double").alias("_good"))
    tasks = documents.sparkSession.sparkContext.defaultParallelism
    known = _traits(documents.select("doc_id", "text").join(picked, "doc_id")).drop("text")
    known = cut_lineage(known.repartition(tasks))
    if known.agg(F.count_distinct("_good")).first()[0] < 2:
        return None
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"\p{L}+|[^\p{L}\s]+", gaps=False, toLowercase=False),
            CountVectorizer(inputCol="_words", outputCol="_terms", vocabSize=TERMS, minDF=LEAST_DOCUMENTS, binary=True),
            VectorAssembler(inputCols=["_terms", "_variety", "_capitals", "_symbols"], outputCol="_features"),
            LogisticRegression(featuresCol="_features", labelCol="_good", probabilityCol="_chances", regParam=0.004, elasticNetParam=1.0, maxIter=ROUNDS),
        ]
    ).fit(known)


def _logit(p: Column) -> Column:
    bounded = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(bounded / (1 - bounded))


def site_posteriors(scored: DataFrame, host: str = "host", path: str = "path") -> DataFrame:
    """Shrunken mean score of every path of every host, with the mean of all rows as ``everywhere``.

    ``scored`` has ``text_score`` from 0 to 1. Null hosts and paths are sites
    like any other.
    """
    paths = cut_lineage(scored.groupBy(host, path).agg(F.count("*").alias("n"), F.sum("text_score").alias("total")))
    hosts = paths.groupBy(host).agg(F.sum("n").alias("host_n"), F.sum("total").alias("host_total"))
    everywhere = paths.agg((F.sum("total") / F.sum("n")).alias("everywhere"))

    def strength(mean: Column, rows: Column, around: Column) -> Column:
        """Prior observations: few where sites differ much, many where they are alike."""
        spread = F.sum(rows * (mean - around) ** 2) / F.sum(rows)
        noise = F.max(around * (1 - around)) * F.count("*") / F.sum(rows)
        return F.least(F.greatest(F.max(around * (1 - around)) / F.greatest(spread - noise, F.lit(1e-4)) - 1, F.lit(1.0)), F.lit(1e4))

    hosts = hosts.crossJoin(everywhere)  # one row
    prior = hosts.agg(strength(F.col("host_total") / F.col("host_n"), F.col("host_n"), F.col("everywhere")).alias("host_prior"))
    hosts = hosts.crossJoin(prior).withColumn(
        "host_score", (F.col("host_total") + F.col("host_prior") * F.col("everywhere")) / (F.col("host_n") + F.col("host_prior"))
    )
    hosts = hosts.select(F.col(host).alias("_host"), "host_score", "everywhere")
    paths = paths.join(hosts, F.col(host).eqNullSafe(F.col("_host"))).drop("_host")
    prior = paths.agg(strength(F.col("total") / F.col("n"), F.col("n"), F.col("host_score")).alias("path_prior"))
    score = (F.col("total") + F.col("path_prior") * F.col("host_score")) / (F.col("n") + F.col("path_prior"))
    return paths.crossJoin(prior).select(host, path, score.alias("site_score"), "everywhere")


def classify(documents: DataFrame, model: PipelineModel | None, host: Column, path: Column) -> DataFrame:
    """``doc_id``, ``text_score``, ``site_score``, ``score`` and ``keep`` for every document.

    ``score`` is the chance that a document is good and not toxic, given its text
    and site; ``keep`` says whether that is at least one half. Without a model
    every text scores one half. Null texts count as empty.
    """
    traits = _traits(documents.select("doc_id", "text", host.alias("host"), path.alias("path")))
    if model is None:
        scored = traits.withColumn("text_score", F.lit(0.5))
    else:
        scored = model.transform(traits).withColumn("text_score", vector_to_array("_chances")[1])
    scored = cut_lineage(scored.select("doc_id", "host", "path", "text_score"))
    sites = site_posteriors(scored).select(F.col("host").alias("_host"), F.col("path").alias("_path"), "site_score", "everywhere")
    same = F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path"))
    evidence = _logit(F.col("text_score")) + _logit(F.col("site_score")) - _logit(F.col("everywhere"))
    score = 1 / (1 + F.exp(-evidence))
    return scored.join(sites, same).select("doc_id", "text_score", "site_score", score.alias("score"), (score >= 0.5).alias("keep"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score a folder's ``documents``; a source is a host and its languages are its paths."""
    documents = read_documents(spark, folder)
    model = fit(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return classify(documents, model, F.col("source"), F.col("lang"))

"""Language identification that allows for several languages in one document.

Each language has a distribution over letter trigrams. For a document,
expectation-maximisation estimates which share of its trigrams each language
wrote, and a penalised likelihood decides how many languages it really needs.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.common import map_rows, pieces, read_documents

#: Trigrams are counted in so many buckets, which bounds the model's size.
BUCKETS = 1 << 18
ROUNDS = 12
#: Log-likelihood per trigram that a further language must add.
LEAST_GAIN = 0.02
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(text: str | None) -> np.ndarray:
    """Bucket of each trigram of lower-case letters; whatever stands between words counts as one space."""
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le"), np.uint32)
    letter = _letters()[codes]
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    kept[0] = True
    codes = np.where(letter, codes, 32)[kept].astype(np.uint32)
    if len(codes) < 3:
        return codes[:0]
    mixed = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1]) * np.uint32(0x85EBCA77) + codes[2:]
    return (mixed * np.uint32(0xC2B2AE3D)) >> np.uint32(14)


def trigram_counts(labelled: DataFrame) -> DataFrame:
    """``lang``, ``bucket``, ``n`` over all texts with a language."""

    def run(batches):
        for batch in batches:
            counts: dict[str, np.ndarray] = {}
            for piece in pieces([batch]):
                grams: dict[str, list] = {}
                for lang, text in zip(piece["lang"].to_pylist(), piece["text"].to_pylist()):
                    grams.setdefault(lang, []).append(trigrams(text))
                for lang, own in grams.items():
                    counts[lang] = counts.get(lang, 0) + np.bincount(np.concatenate(own), minlength=BUCKETS)
            for lang, n in counts.items():
                used = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(n[used])], ["lang", "bucket", "n"])

    known = labelled.where("text is not null and lang is not null").select("lang", "text")
    return known.mapInArrow(run, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def fit(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in alphabetical order, and the log-probability of each bucket in each of them."""
    counts = trigram_counts(labelled).toPandas()  # at most BUCKETS rows a language
    langs = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS, len(langs)))
    table[counts["bucket"], counts["lang"].map({lang: k for k, lang in enumerate(langs)})] = counts["n"]
    seen = max(1, int((table.sum(1) > 0).sum()))
    return langs, np.log((table + 0.1) / (table.sum(0) + 0.1 * seen)).astype(np.float32)


def _shares(likelihoods: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, float]:
    """Share of each language by expectation-maximisation, and the log-likelihood it reaches."""
    top = likelihoods.max(1, keepdims=True)
    scaled = np.exp(likelihoods - top)
    shares = np.full(scaled.shape[1], 1 / scaled.shape[1])
    for _ in range(ROUNDS if len(shares) > 1 else 0):
        shares = shares * ((weights / (scaled @ shares)) @ scaled) / weights.sum()
    return shares, float(weights @ (np.log(scaled @ shares) + top[:, 0]))


def mixture(text: str | None, table: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Share of every language in a text, and the languages it needs, the largest first.

    Only the needed languages have shares, which add up to 1.
    """
    grams, counts = np.unique(trigrams(text), return_counts=True)
    if not len(grams) or not table.shape[1]:
        return np.zeros(table.shape[1]), []
    likelihoods, weights = table[grams], counts.astype(np.float32)
    shares, _ = _shares(likelihoods, weights)
    order, n = np.argsort(-shares, kind="stable"), int(counts.sum())
    own, best = _shares(likelihoods[:, order[:1]], weights)
    for size in range(2, len(order) + 1):
        if shares[order[size - 1]] < 2 * LEAST_GAIN:
            break
        split, reached = _shares(likelihoods[:, order[:size]], weights)
        if reached - best <= np.log(n) / 2 + LEAST_GAIN * n:
            break
        own, best = split, reached
    chosen = order[: len(own)]
    shares = np.zeros(table.shape[1])
    shares[chosen] = own
    return shares, [int(k) for k in chosen[np.argsort(-own, kind="stable")]]


def identify(documents: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``languages`` for every document.

    ``languages`` lists all that the text needs, ``lang_pred`` has the largest
    share of the text among them and ``score`` is that share. Null texts, texts without
    letters and any text under a model without languages are ``und`` with score
    0. Only ``doc_id`` and ``text`` are read, and only ``text`` decides.
    """
    langs, table = model

    def rows(batch):
        out = {"doc_id": batch["doc_id"], "lang_pred": [], "score": [], "languages": []}
        for text in batch["text"]:
            shares, chosen = mixture(text, table)
            out["lang_pred"].append(langs[chosen[0]] if chosen else UNKNOWN)
            out["score"].append(min(1.0, float(shares[chosen[0]])) if chosen else 0.0)
            out["languages"].append([langs[k] for k in chosen])
        return out

    return map_rows(documents.select("doc_id", "text"), rows, "doc_id long, lang_pred string, score double, languages array<string>")


def held_out() -> Column:
    """Whether a document is kept from learning: a fifth of all, by checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of a folder's ``documents``, learning from four fifths of them."""
    documents = read_documents(spark, folder)
    found = identify(documents, fit(documents.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", F.concat_ws(",", "languages").alias("languages"))

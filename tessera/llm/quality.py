"""Reject bad documents by their words and by what is known of where they come from.

A logistic classifier gives each document's own evidence. Sites and their
sections then count how many of their documents look bad. A section's share is
shrunk toward its site's, and that toward all documents', through
beta-binomial priors, so that a few documents say little. A document's
verdict starts from its section's share instead of the overall one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import Stages, broadcast_if_small
from tessera.llm.host_reputation import prior_strength
from tessera.llm.workers import worker_task

#: Labelled documents the classifier is fitted on, at most. Everything else covers all documents.
MAX_TRAINING_DOCS = 20_000
_SLOTS = 1 << 20
_CACHE_ENTRIES = 300_000
#: Standard deviations by which a feature's share of bad documents must stand out to be used.
_SIGNIFICANT = 5.0
_EDGES = re.compile(r"^\W+|\W+$")


def features(text: str | None) -> set[str]:
    """Distinct words, and how far the text repeats itself, shouts, or is not made of words."""
    words = (text or "").split()
    distinct = set(words)
    n = max(len(words), 1)
    style = {
        f" distinct {8 * len(distinct) // n}",
        f" upper {4 * sum(map(str.isupper, words)) // n}",
        f" plain {8 * sum(map(str.isalpha, words)) // n}",
        f" size {min(len(words), 100).bit_length()}",
    }
    return distinct | style


def _slot(word: str) -> int:
    """The number of a feature; words count without case and outer punctuation."""
    return crc32((word if word[0] == " " else _EDGES.sub("", word).lower()).encode()) % _SLOTS


def fit(slots: list[np.ndarray], bad: np.ndarray, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights of all slots and the intercept, by logistic regression on the features that stand out."""
    weights = np.zeros(_SLOTS)
    prior = float(np.clip(bad.mean(), 1e-3, 1 - 1e-3)) if len(bad) else 0.5
    intercept = float(np.log(prior / (1 - prior)))
    if not len(bad) or bad.min() == bad.max():
        return weights, intercept
    flat, doc = np.concatenate(slots), np.repeat(np.arange(len(slots)), [len(x) for x in slots])
    n, hits = np.bincount(flat, minlength=_SLOTS), np.bincount(flat, bad[doc], minlength=_SLOTS)
    stand_out = np.abs(hits - n * prior) > _SIGNIFICANT * np.sqrt(n * prior * (1 - prior) + 1e-9)
    used = stand_out[flat] & (n[flat] >= 5)
    flat, doc = flat[used], doc[used]
    size, size_0 = np.full(_SLOTS, 1e-6), 1e-6
    for _ in range(steps):  # gradient descent with a step size for each weight
        margin = np.bincount(doc, weights[flat], minlength=len(bad)) + intercept
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - bad
        slope = np.bincount(flat, error[doc], minlength=_SLOTS) + 0.5 * weights
        size += slope**2
        weights -= 0.5 * slope / np.sqrt(size)
        size_0 += error.sum() ** 2
        intercept -= 0.5 * error.sum() / np.sqrt(size_0)
    return weights, float(intercept)


def _logit(share: Column) -> Column:
    share = F.greatest(F.least(share, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(share / (1 - share))


def judge_quality(
    docs: DataFrame, labels: DataFrame, site_col: str = "source", section_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
    key_col: str | None = None,
) -> DataFrame:
    """``(id, evidence, section_share, bad_probability, rejected)`` for every row of ``docs``.

    ``labels(id, bad)`` may cover any part of ``docs``; rows without ``bad`` are
    ignored. A document is rejected if it is more likely bad than not. Null
    texts are empty, null sites and sections are groups of their own, and
    repeated rows give a row each. Without labels of both kinds nothing stands
    out, and all documents get the labels' overall share. ``key_col`` names a
    column to return instead of the id.
    """
    stages = Stages(docs.sparkSession, "judge_quality")
    key_col = key_col or id_col
    names = ((id_col, "id"), (key_col, "key"), (text_col, "text"), (site_col, "site"), (section_col, "section"))
    docs = docs.select(*(F.col(c).alias(to) for c, to in names))

    @F.arrow_udf("array<int>")
    @worker_task()
    def slots(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([sorted({_slot(w) for w in features(x.as_py())}) for x in batch], pa.list_(pa.int32()))

    chosen = labels.select(F.col(id_col).alias("id"), F.col("bad").cast("int").alias("bad")).filter("bad is not null")
    chosen = stages.store(chosen.orderBy(F.xxhash64("id"), "id").limit(MAX_TRAINING_DOCS), "chosen")
    sample = docs.select("id", "text").join(F.broadcast(chosen), "id").select("bad", slots("text").alias("slots")).toArrow()
    lists = sample["slots"].combine_chunks()
    ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
    weights, intercept = fit(np.split(lists.flatten().to_numpy(), ends[:-1]) if len(ends) else [], sample["bad"].to_numpy())
    heavy = np.flatnonzero(weights)
    shared = docs.sparkSession.sparkContext.broadcast(dict(zip(heavy.tolist(), weights[heavy].tolist(), strict=True)))

    @F.arrow_udf("double")
    @worker_task()
    def evidence(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        class Slots(dict):
            def __missing__(self, word: str) -> int:
                self[word] = slot = _slot(word)
                return slot

        known, by_slot = Slots(), shared.value
        for batch in batches:
            out = []
            for text in batch:
                if len(known) > _CACHE_ENTRIES:
                    known.clear()
                present = set(map(known.__getitem__, features(text.as_py())))
                out.append(intercept + sum(by_slot[x] for x in present if x in by_slot))
            yield pa.array(out, pa.float64())

    scored = stages.store(docs.select("key", "site", "section", evidence("text").alias("evidence")), "scored")
    likely = 1 / (1 + F.exp(-F.col("evidence")))
    sections = stages.store(scored.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum(likely).alias("bad")), "sections")
    sites = stages.store(sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")), "sites")
    every = sites.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    overall = every["bad"] / every["n"] if every["n"] else 0.5

    of_site, of_section = (prior_strength(x) if every["n"] else 1.0 for x in (sites, sections))
    site_share = (F.col("bad") + of_site * overall) / (F.col("n") + of_site)
    sites = broadcast_if_small(sites.select(F.col("site").alias("of"), site_share.alias("site_share")))
    share = (F.col("bad") + of_section * F.col("site_share")) / (F.col("n") + of_section)
    sections = sections.join(sites, F.col("site").eqNullSafe(F.col("of"))).select(
        F.col("site").alias("s"), F.col("section").alias("t"), share.alias("section_share")
    )
    sections = broadcast_if_small(stages.store(sections, "shares"))
    posterior = F.col("evidence") + _logit(F.col("section_share")) - _logit(F.lit(overall))
    joined = scored.join(sections, F.col("site").eqNullSafe(F.col("s")) & F.col("section").eqNullSafe(F.col("t")))
    return joined.withColumn("bad_probability", 1 / (1 + F.exp(-posterior))).select(
        F.col("key").alias(key_col), "evidence", "section_share", "bad_probability", (F.col("bad_probability") > 0.5).alias("rejected")
    )

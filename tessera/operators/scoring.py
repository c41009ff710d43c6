"""Sentence scores: fixed-point log scores, exact probabilities and exact top-k."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.exact import exact_product_col, log10_product_col
from tessera.functions.text import log_term, words

#: Words of candidates that may be broadcast, at most.
MAX_BROADCAST_WORDS = 1_000_000


def sentence_factors(scored_tokens: DataFrame, id_col: str = "sid") -> DataFrame:
    """Per sentence: ``n_tokens``, ``log_score`` and the list of its prob factors.

    The integer sum does not depend on row order. The factor list is bounded
    by the sentence's length, not by the corpus.
    """
    return scored_tokens.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("n_tokens"),
        F.sum(log_term(F.col("prob"))).cast("long").alias("log_score"),
        F.collect_list("prob").alias("factors"),
    )


def log_score_sums(scored_tokens: DataFrame, id_col: str = "sid") -> DataFrame:
    """``(id, n_tokens, log_score)``: all that a ranking needs to find its candidates."""
    return scored_tokens.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("n_tokens"), F.sum(log_term(F.col("prob"))).cast("long").alias("log_score")
    )


def sentence_log_scores(scored_tokens: DataFrame, texts: DataFrame, id_col: str = "sid") -> DataFrame:
    """``(id, sentence, n_tokens, log_score)``; ``texts`` is ``sentence_text`` output."""
    sums = log_score_sums(scored_tokens, id_col).drop("n_tokens")
    return texts.join(sums, id_col).select(id_col, "sentence", "n_tokens", "log_score")


def exact_probabilities(factors: DataFrame, id_col: str = "sid") -> DataFrame:
    """``(id, probability)``: exact product of the factors, in plain decimal."""
    return factors.select(id_col, exact_product_col(F.col("factors")).alias("probability"))


def log10_probabilities(factors: DataFrame, id_col: str = "sid") -> DataFrame:
    """``(id, n_tokens, log10_probability)`` of the exact product."""
    return factors.select(
        id_col, "n_tokens", log10_product_col(F.col("factors")).alias("log10_probability")
    )


def fetch_exact(found: DataFrame, texts: DataFrame, model: DataFrame, id_col: str = "sid") -> DataFrame:
    """Candidates ``found`` with their ``sentence`` and its exact ``probability``.

    ``found`` has ``n_tokens`` and is read twice: pass a stored or persisted
    table. Equal sentences, of which a corpus may have many, are computed once.
    The small sides are broadcast if the candidates have few enough words.
    """
    n_words = found.agg(F.sum("n_tokens")).first()[0] or 0
    small = F.broadcast if n_words <= MAX_BROADCAST_WORDS else lambda df: df
    rows = texts.select(id_col, "sentence").join(small(found), id_col)
    wanted = rows.select("sentence").distinct().select("sentence", F.posexplode(words(F.col("sentence"))).alias("pos", "word"))
    factors = small(wanted).join(model.select("word", "pos", "prob"), ["word", "pos"]).groupBy("sentence").agg(F.collect_list("prob").alias("factors"))
    return rows.join(small(factors.select("sentence", exact_product_col(F.col("factors")).alias("probability"))), "sentence")


def exact_top_k(sums: DataFrame, texts: DataFrame, model: DataFrame, k: int, id_col: str = "sid") -> DataFrame:
    """The ``k`` most probable sentences by exact probability, ties to the lower id.

    ``sums`` is ``log_score_sums`` output. A sentence's true 1e9*log10
    probability lies within ``n_tokens / 2`` of its log score, so only rows
    whose upper bound reaches the k-th largest lower bound can be in the top k.
    Texts and factors are fetched for those rows alone. A plain decimal string
    in (0, 1] sorts like its value, so the final order is a string order,
    planned as a distributed top-k.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    lower = F.col("log_score") - F.col("n_tokens")
    upper = F.col("log_score") + F.col("n_tokens")
    # Two passes read the sums (cutoff, then candidates); keep them once.
    kept = sums.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kth = kept.select(lower.alias("_lb")).orderBy(F.desc("_lb")).limit(k).agg(F.min("_lb")).first()[0]
        found = kept.limit(0) if kth is None else kept.where(upper >= F.lit(kth))
        best = fetch_exact(found, texts, model, id_col).orderBy(F.desc("probability"), id_col).limit(k)
        rank = F.row_number().over(Window.orderBy(F.desc("probability"), id_col)).cast("int")
        ranked = best.select(rank.alias("rank"), id_col, "sentence", "n_tokens", "log_score", "probability")
        # The result is at most k rows; materialize it before releasing the sums.
        return sums.sparkSession.createDataFrame(ranked.collect(), ranked.schema)
    finally:
        kept.unpersist()


def top_k_by_length(sums: DataFrame, texts: DataFrame, model: DataFrame, k: int, id_col: str = "sid") -> DataFrame:
    """The ``k`` most probable sentences of each band of length, ties to the lower id.

    Bands of ``n_tokens`` double in width: 1, 2 to 3, 4 to 7 and so on. As in
    ``exact_top_k``, log scores narrow each band down to its candidates, and
    texts and factors are fetched for those alone. Ranks up to ``k`` are cut off
    in every partition first, so a common length does not go to one task.
    ``sums`` is read several times: pass a stored table.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    banded = sums.withColumn("min_tokens", F.expr("shiftleft(1L, length(bin(n_tokens)) - 1)")).withColumn(
        "max_tokens", F.col("min_tokens") * 2 - 1
    )
    lower = banded.select("min_tokens", (F.col("log_score") - F.col("n_tokens")).alias("_lb"))
    by_bound = F.row_number().over(Window.partitionBy("min_tokens").orderBy(F.desc("_lb")))
    cutoffs = lower.withColumn("_r", by_bound).where(F.col("_r") <= k).groupBy("min_tokens").agg(F.min("_lb").alias("_cut"))
    # At most one row for each bit of a length.
    candidates = banded.join(F.broadcast(cutoffs), "min_tokens").where(F.col("log_score") + F.col("n_tokens") >= F.col("_cut"))
    exact = fetch_exact(candidates.drop("_cut"), texts, model, id_col)
    rank = F.row_number().over(Window.partitionBy("min_tokens").orderBy(F.desc("probability"), id_col))
    return exact.withColumn("rank", rank).where(F.col("rank") <= k)


def top_k_by_log_score(scores: DataFrame, k: int, id_col: str = "sid") -> DataFrame:
    """The ``k`` highest log scores, ties to the lower id, with ``rank``."""
    best = scores.orderBy(F.desc("log_score"), id_col).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("log_score"), id_col)).cast("int"))

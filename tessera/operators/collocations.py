"""Word pairs that stand together more often than chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import words


def pair_counts(sentences: DataFrame) -> DataFrame:
    """``(first_word, second_word, n_pair)``: how often a word is followed by another in ``sentences.text``.

    Counted map-side first, so a pair found everywhere is not a hot key.
    """
    w = words(F.col("text"))
    pairs = sentences.select(F.inline(F.arrays_zip(w, F.slice(w, 2, F.size(w)))).alias("first_word", "second_word"))
    return pairs.where(F.col("second_word").isNotNull()).groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("n_pair"))


def _surprise(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(F.lit(0.0))


def top_collocations(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` pairs of stored ``pair_counts`` with the highest log-likelihood ratio: ``(rank, first_word, second_word, n_pair, score)``.

    The ratio compares how all pairs split by first and by second word with
    what independent words would give. Only pairs more frequent than that are
    ranked; ties go by the words.
    """
    firsts = counts.groupBy("first_word").agg(F.sum("n_pair").cast("double").alias("_row"))
    seconds = counts.groupBy("second_word").agg(F.sum("n_pair").cast("double").alias("_col"))
    total = counts.agg(F.sum("n_pair").cast("double")).scalar()
    n, row, col, every = F.col("n_pair").cast("double"), F.col("_row"), F.col("_col"), F.col("_all")
    ratio = F.lit(2.0) * (
        _surprise(n, row * col / every)
        + _surprise(row - n, row * (every - col) / every)
        + _surprise(col - n, (every - row) * col / every)
        + _surprise(every - row - col + n, (every - row) * (every - col) / every)
    )
    together = counts.join(firsts, "first_word").join(seconds, "second_word").withColumn("_all", total).where(n * every > row * col)
    order = [F.desc("score"), "first_word", "second_word"]
    best = together.select("first_word", "second_word", "n_pair", F.round(ratio).cast("long").alias("score")).orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "first_word", "second_word", "n_pair", "score")

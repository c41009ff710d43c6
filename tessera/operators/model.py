"""The word-position model: N(p), c(w, p) and prob = c(w, p) / N(p) in float32."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import float32_ratio

#: (word, position) pairs whose probabilities are broadcast, at most.
MAX_FREQUENT_PAIRS = 100_000


def word_position_counts(tokens: DataFrame, id_col: str = "sid") -> DataFrame:
    """``(word, pos, n_word)``: sentences with ``word`` at ``pos``.

    A sentence has one word per position, so counting occurrences counts
    sentences. The count is a partial aggregate: a hot word is summed map-side.
    The null filter (words and positions are never null) matches the one a
    join on (word, pos) infers, so the same counts exchange serves both the
    model join and the per-position totals.
    """
    present = tokens.where(F.col("word").isNotNull() & F.col("pos").isNotNull())
    return present.groupBy("word", "pos").agg(F.count(F.lit(1)).alias("n_word"))


def position_counts_from(counts: DataFrame) -> DataFrame:
    """``(pos, n_sentences)`` from word-position counts (N(p) = sum over words of c(w, p))."""
    return counts.groupBy("pos").agg(F.sum("n_word").cast("long").alias("n_sentences"))


def position_sentence_counts(tokens: DataFrame) -> DataFrame:
    """``(pos, n_sentences)``: sentences with more than ``pos`` words."""
    return tokens.groupBy("pos").agg(F.count(F.lit(1)).alias("n_sentences"))


def word_probabilities(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """``(word, pos, n_word, n_sentences, prob)``, prob in single precision.

    ``totals`` is broadcast: it has one small row for each word of the longest
    sentence, which a task holds as a whole anyway. A shuffle by position would
    put most of the model into the tasks of the first few dozen positions.
    """
    return counts.join(F.broadcast(totals), "pos").select(
        "word",
        "pos",
        "n_word",
        "n_sentences",
        float32_ratio(F.col("n_word"), F.col("n_sentences")).alias("prob"),
    )


def build_model(tokens: DataFrame) -> DataFrame:
    """Counts, totals and probabilities of a tokenized corpus."""
    counts = word_position_counts(tokens)
    return word_probabilities(counts, position_counts_from(counts))


def frequent_pairs(model: DataFrame, at_most: int = MAX_FREQUENT_PAIRS) -> DataFrame:
    """``(word, pos, prob)`` of the pairs that have at least one in ``at_most`` of all occurrences.

    There cannot be more than ``at_most`` such pairs, however large the corpus.
    """
    occurrences = model.agg(F.sum("n_word")).scalar()
    return model.where(F.col("n_word") * F.lit(at_most) >= occurrences).select("word", "pos", "prob")


def score_tokens(tokens: DataFrame, model: DataFrame, id_col: str = "sid") -> DataFrame:
    """Every occurrence with its (word, pos) probability, which ``model`` has for all of them.

    Frequent pairs are broadcast, so their occurrences, most of the corpus, are
    not shuffled and a first word that all sentences share fills no task. The
    rest is joined by shuffle; none of its pairs is large.
    """
    frequent = F.broadcast(frequent_pairs(model))
    common = tokens.join(frequent, ["word", "pos"])
    rest = tokens.join(frequent, ["word", "pos"], "left_anti").join(model.select("word", "pos", "prob"), ["word", "pos"])
    return common.unionByName(rest).select(id_col, "pos", "word", "prob")


def add_by_key(stored: DataFrame, new: DataFrame, keys: list[str], count: str) -> DataFrame:
    """Stored counts with new ones added by key (an upsert)."""
    both = stored.select(*keys, count).unionByName(new.select(*keys, count))
    return both.groupBy(*keys).agg(F.sum(count).cast("long").alias(count))


def model_from_counts(counts: DataFrame) -> DataFrame:
    """``(word, pos, n_word, n_sentences, prob)``; totals are the per-position sums."""
    return word_probabilities(counts, position_counts_from(counts))

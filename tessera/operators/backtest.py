"""Backtest of the word-position model: each day's lines against all earlier days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import float32_ratio, words
from tessera.operators.model import MAX_FREQUENT_PAIRS
from tessera.operators.sentences import tokenize


def dated_lines(lines: DataFrame) -> DataFrame:
    """``(line, day, text)``: each line once, by its first delivery with a text; lines without words are left out.

    Days are UTC days, whatever the session's time zone. ``line`` is a number
    that stays small when words are shuffled with it; it is given anew each time
    the rows are computed, so store them before use.
    """
    first = lines.where(F.col("text").isNotNull()).groupBy("file_path", "line_no").agg(F.min(F.struct("landed_at", "text")).alias("_first"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("_first.landed_at") / 86400).cast("int"))
    dated = first.select(day.alias("day"), F.col("_first.text").alias("text")).where(F.size(words(F.col("text"))) > 0)
    return dated.select(F.monotonically_increasing_id().alias("line"), "day", "text")


def daily_history(dated: DataFrame) -> DataFrame:
    """``(word, pos, day, n_word, n_ever, prob)``: occurrences of a day and of all days, and the probability by earlier days (null if unseen).

    The windows run over one row a day for each key, not over occurrences.
    """
    tokens = tokenize(dated.select(F.struct("line", "day").alias("line"), "text"), "line").select("line.day", "pos", "word")
    counts = tokens.groupBy("word", "pos", "day").agg(F.count(F.lit(1)).alias("n_word"))
    totals = counts.groupBy("pos", "day").agg(F.sum("n_word").alias("_n"))

    def earlier(*keys: str) -> Window:
        return Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)

    totals = totals.select("pos", "day", F.sum("_n").over(earlier("pos")).alias("_sentences"))
    known = counts.withColumn("_known", F.sum("n_word").over(earlier("word", "pos")))
    known = known.withColumn("n_ever", F.sum("n_word").over(Window.partitionBy("word", "pos")))
    return known.join(totals, ["pos", "day"]).select("word", "pos", "day", "n_word", "n_ever", float32_ratio(F.col("_known"), F.col("_sentences")).alias("prob"))


def backtest(dated: DataFrame, history: DataFrame) -> DataFrame:
    """``(day, n_lines, n_words, n_unseen, n_possible, mean_log10)`` from stored ``dated_lines`` and their ``daily_history``.

    ``n_possible`` counts lines without an unseen word; ``mean_log10`` is the
    mean over seen words, null on days without any. Most words of a corpus are
    frequent ones; after their first day these cannot be unseen and are left out
    before words are shuffled.
    """
    unseen = F.col("prob").isNull()
    by_word = history.groupBy("day").agg(
        F.sum("n_word").alias("n_words"),
        F.coalesce(F.sum(F.when(unseen, F.col("n_word"))), F.lit(0)).alias("n_unseen"),
        (F.sum(F.col("n_word") * F.log10("prob")) / F.sum(F.when(~unseen, F.col("n_word")))).alias("mean_log10"),
    )
    tokens = tokenize(dated.select(F.struct("line", "day").alias("line"), "text"), "line").select("line.line", "line.day", "pos", "word")
    words_ever = history.agg(F.sum("n_word")).scalar()
    # No more than MAX_FREQUENT_PAIRS rows, one for each frequent pair.
    frequent = history.where(unseen & (F.col("n_ever") * MAX_FREQUENT_PAIRS >= words_ever)).select("word", "pos", F.col("day").alias("_first_day"))
    same, later = [F.col(f"t.{x}") == F.col(f"f.{x}") for x in ("word", "pos")], F.col("t.day") > F.col("f._first_day")
    tokens = tokens.alias("t").join(F.broadcast(frequent).alias("f"), [*same, later], "left_anti")
    impossible = tokens.join(history.where(unseen), ["word", "pos", "day"], "left_semi").select("line", "day").distinct()
    impossible = impossible.groupBy("day").agg(F.count(F.lit(1)).alias("_impossible"))
    n_lines = dated.groupBy("day").agg(F.count(F.lit(1)).alias("n_lines"))
    possible = F.col("n_lines") - F.coalesce("_impossible", F.lit(0))
    return n_lines.join(by_word, "day").join(impossible, "day", "left").select(
        "day", "n_lines", "n_words", "n_unseen", possible.alias("n_possible"), "mean_log10"
    )

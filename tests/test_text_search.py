"""Search, collocations and the daily backtest on small rows."""

import datetime as dt
import random

import pyarrow as pa
from tessera.operators import backtest, collocations
from tessera.sources.tables import SCHEMAS


def _table(spark, texts, key="sid"):
    return spark.createDataFrame(list(enumerate(texts)), f"{key} long, text string")


def test_collocations_rank_pairs_above_chance(spark):
    sentences = _table(spark, ["new york is big", "new york", "is it", "big is it", "york", None, "", "it is big"])
    counts = collocations.pair_counts(sentences)
    assert {tuple(r) for r in counts.collect()} == {
        ("new", "york", 2), ("york", "is", 1), ("is", "big", 2), ("is", "it", 2), ("big", "is", 1), ("it", "is", 1)}
    top = collocations.top_collocations(counts, 1).collect()
    assert [(r["rank"], r["first_word"], r["second_word"], r["n_pair"]) for r in top] == [(1, "new", "york", 2)]
    assert collocations.top_collocations(counts.where("n_pair > 9"), 5).collect() == []


def test_backtest_uses_earlier_days_only(spark):
    def at(day, hour=12):
        return dt.datetime(2026, 5, day, hour, tzinfo=dt.timezone.utc)

    lines = [
        ("f", 0, "a b", at(1)), ("f", 0, "a b", at(3)),  # delivered again: the first day counts
        ("f", 1, None, at(1)), ("f", 1, "a c", at(2, 0)),  # counts once it has a text
        ("f", 2, "a b", at(2, 23)), ("f", 3, " ", at(2)), ("f", 4, "a b", at(4)),
    ]
    dated = backtest.dated_lines(spark.createDataFrame(lines, SCHEMAS["corpus_lines"])).checkpoint()
    assert dict(dated.dtypes)["line"] == "bigint"  # shuffled with every word
    got = backtest.backtest(dated, backtest.daily_history(dated)).orderBy("day").collect()
    assert [(r["day"].day, r["n_lines"], r["n_words"], r["n_unseen"], r["n_possible"]) for r in got] == [
        (1, 1, 2, 2, 0), (2, 2, 4, 1, 1), (4, 1, 2, 0, 1)]
    assert got[0]["mean_log10"] is None and got[1]["mean_log10"] == 0
    assert abs(got[2]["mean_log10"] + 0.0880456) < 1e-6  # half of log10(2/3)

"""Exact ranking against a brute-force Fraction model; dense numbering properties."""

import random
from fractions import Fraction

from pyspark.sql import functions as F

from tessera.operators import scoring
from tessera.operators.numbering import number_in_order
from tessera.plans import ranking

from .helpers import f32_ratio


def _brute_force(sentences):
    """Exact probabilities of every non-blank sentence, computed with Fractions."""
    seps = " \t\n\r\f"
    import re

    toks = {sid: re.findall(f"[^{seps}]+", text) for sid, text in sentences}
    totals, counts = {}, {}
    for words in toks.values():
        for p, w in enumerate(words):
            totals[p] = totals.get(p, 0) + 1
            counts[(w, p)] = counts.get((w, p), 0) + 1
    out = {}
    for sid, words in toks.items():
        if not words:
            continue
        prod = Fraction(1)
        for p, w in enumerate(words):
            prod *= Fraction(f32_ratio(counts[(w, p)], totals[p]))
        out[sid] = prod
    return out


def _corpus(seed: int, n: int):
    rnd = random.Random(seed)
    vocab = ["a", "b", "c", "d", "The", "the", "é", "é", "x."]
    rows = []
    for sid in range(n):
        length = rnd.choice([0, 1, 1, 2, 3, 5, 8, 40])
        rows.append((sid * 7 + 3, " ".join(rnd.choice(vocab) for _ in range(length))))
    return rows


def test_exact_top_k_matches_brute_force(spark):
    for seed in range(3):
        data = _corpus(seed, 120)
        df = spark.createDataFrame(data, "sid long, text string").repartition(5)
        exact = _brute_force(data)
        order = sorted(exact, key=lambda s: (-exact[s], s))
        for k in (1, 3, 10):
            top = ranking.score_corpus(df).top(k).orderBy("rank").collect()
            assert [r["sid"] for r in top] == order[:k]
            assert all(Fraction(r["probability"]) == exact[r["sid"]] for r in top)


def test_all_exact_probabilities_and_logs(spark):
    data = _corpus(11, 150)
    df = spark.createDataFrame(data, "sid long, text string")
    corpus = ranking.score_corpus(df)
    exact = _brute_force(data)
    got = {r["sid"]: r["probability"] for r in scoring.exact_probabilities(corpus.scores).collect()}
    assert set(got) == set(exact)
    assert all(Fraction(v) == exact[s] for s, v in got.items())
    logs = {r["sid"]: r for r in scoring.log10_probabilities(corpus.scores).collect()}
    scores = {r["sid"]: r["log_score"] for r in corpus.scores.collect()}
    for sid, r in logs.items():
        assert r["log10_probability"] <= 0
        assert abs(r["log10_probability"] - scores[sid] / 1e9) <= r["n_tokens"] * 0.5e-9 + 1e-12
    # Plain decimal strings in (0, 1] sort like their values.
    by_string = sorted(got, key=lambda s: got[s])
    by_value = sorted(got, key=lambda s: exact[s])
    assert [exact[s] for s in by_string] == [exact[s] for s in by_value]


def test_number_in_order_is_dense_and_stable(spark):
    rnd = random.Random(3)
    keys = [(f"file-{rnd.randint(0, 30):02d}", rnd.randint(0, 10**9)) for _ in range(3000)]
    keys = sorted(set(keys))
    shuffled = keys[:]
    rnd.shuffle(shuffled)
    df = spark.createDataFrame(shuffled, "file_path string, line_no long").repartition(7)
    got = sorted((r["sid"], r["file_path"], r["line_no"]) for r in number_in_order(df, ["file_path", "line_no"], "sid", partitions=5).collect())
    assert [(f, n) for _, f, n in got] == keys
    assert [s for s, _, _ in got] == list(range(len(keys)))
    per_file = number_in_order(df, ["file_path", "line_no"], "line_idx", partition_by="file_path", partitions=4)
    firsts = per_file.groupBy("file_path").agg(F.min("line_idx").alias("m"), F.max("line_idx").alias("x"), F.count("*").alias("n"))
    assert all(r["m"] == 0 and r["x"] == r["n"] - 1 for r in firsts.collect())


def test_frequent_pairs_are_bounded_and_scores_complete(spark):
    from tessera.operators import model as model_ops

    data = [(i, f"The {'x' if i % 3 else i} end") for i in range(300)]
    corpus = ranking.score_corpus(spark.createDataFrame(data, "sid long, text string"))
    frequent = {(r["word"], r["pos"]) for r in model_ops.frequent_pairs(corpus.model, 5).collect()}
    assert frequent == {("The", 0), ("x", 1), ("end", 2)}
    scored = corpus.scored_tokens.collect()
    assert len(scored) == 900 and sum(r["prob"] == 1.0 for r in scored) == 600


def test_cutoff_plan_builds_no_factor_lists(spark):
    corpus = ranking.score_corpus(spark.createDataFrame([(0, "a b")], "sid long, text string"))
    plan = corpus.sums._jdf.queryExecution().executedPlan().toString()
    assert "collect_list" not in plan


def test_new_lines_are_counted_once_each(spark, tmp_dir):
    schema = "file_path string, line_no long, text string"
    first = [("f", 0, "a b"), ("f", 1, None), ("f", 2, "a"), ("f", 2, "a")]
    model = ranking.count_new_lines(spark, spark.createDataFrame(first, schema), tmp_dir + "/state")
    assert {(r["word"], r["n_word"], r["n_sentences"]) for r in model.collect()} == {("a", 2, 2), ("b", 1, 1)}
    again = [*first, ("f", 1, "b b"), ("g", 0, "a")]
    model = ranking.count_new_lines(spark, spark.createDataFrame(again, schema), tmp_dir + "/state")
    got = {(r["word"], r["pos"], r["n_word"], r["n_sentences"]) for r in model.collect()}
    assert got == {("a", 0, 3, 4), ("b", 0, 1, 4), ("b", 1, 2, 2)}
    # Only lines without a count were tokenized.
    assert {r["file_path"] + str(r["line_no"]) for r in spark.read.parquet(tmp_dir + "/state/v1/lines").collect()} == {"f1", "g0"}

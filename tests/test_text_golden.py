"""Small hand-checked corpora: model counts, scores, exact strings, edge cases."""

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tessera.functions.exact import exact_product
from tessera.operators import index as index_ops
from tessera.operators import model as model_ops
from tessera.operators import scoring
from tessera.operators import sentences as sent_ops
from tessera.plans import ranking
from tessera.sources.text import read_lines, split_key_value

from .helpers import f32_ratio

SMALL = [(0, "the cat sat"), (1, "the dog sat"), (2, "the cat ran fast"), (3, ""), (4, "a dog"),
         (5, "the cat sat"), (6, "The")]


@pytest.fixture()
def small(spark):
    return spark.createDataFrame(SMALL, "sid long, text string")


def test_counts_and_totals(small):
    tokens = sent_ops.tokenize(small)
    totals = {r["pos"]: r["n_sentences"] for r in model_ops.position_sentence_counts(tokens).collect()}
    assert totals == {0: 6, 1: 5, 2: 4, 3: 1}
    counts = {(r["word"], r["pos"]): r["n_word"] for r in model_ops.word_position_counts(tokens).collect()}
    assert counts == {("the", 0): 4, ("a", 0): 1, ("The", 0): 1, ("cat", 1): 3, ("dog", 1): 2,
                      ("sat", 2): 3, ("ran", 2): 1, ("fast", 3): 1}


def test_float32_probability(spark):
    df = spark.createDataFrame([(3, 10), (2**25 + 1, 2**26 + 3), (1, 3)], "a long, b long")
    from tessera.functions.text import float32_ratio

    got = [r[0] for r in df.select(float32_ratio(F.col("a"), F.col("b"))).collect()]
    assert got == [f32_ratio(3, 10), f32_ratio(2**25 + 1, 2**26 + 3), f32_ratio(1, 3)]
    assert got[0] == 0.30000001192092896


def test_scores_and_exact_strings(small):
    corpus = ranking.score_corpus(small)
    scores = {r["sid"]: r for r in corpus.scores.collect()}
    assert 3 not in scores
    assert scores[0]["log_score"] == -522878715
    assert scores[1]["log_score"] == -698969985
    assert scores[4]["log_score"] == -1176091239
    assert scores[6]["log_score"] == -778151237
    exact = {r["sid"]: r["probability"] for r in scoring.exact_probabilities(corpus.scores).collect()}
    assert exact[0] == "0.3000000208616260266580866300500929355621337890625"
    assert exact[2] == "0.1000000069538753422193622100166976451873779296875"
    assert exact[6] == "0.16666667163372039794921875"
    assert exact[0] == exact[5]


def test_top_three_order(spark, small):
    corpus = ranking.score_corpus(small)
    top = corpus.top(3).orderBy("rank").collect()
    assert [r["sid"] for r in top] == [0, 5, 1]
    assert [r["rank"] for r in top] == [1, 2, 3]


def test_index_postings_and_round_trip(spark, small, tmp_dir):
    tokens = sent_ops.tokenize(small)
    index = {r["word"]: [(p["sid"], p["pos"]) for p in r["postings"]] for r in index_ops.inverted_index(tokens).collect()}
    assert index["dog"] == [(1, 1), (4, 1)]
    index_ops.write_index(index_ops.inverted_index(tokens), tmp_dir + "/index")
    back = index_ops.read_index(spark, tmp_dir + "/index")
    assert sorted(back.collect()) == sorted(tokens.select("sid", "pos", "word").collect())


def test_blocks_split_a_word_and_read_back(spark, tmp_dir):
    rows = [(sid, "w x") for sid in (1, 2, 5, 9, 17, 40)]
    df = spark.createDataFrame(rows, "sid long, text string")
    tokens = sent_ops.tokenize(df)
    blocks = index_ops.index_blocks(tokens, span=8)
    assert blocks.where("word = 'w'").count() == 4
    index_ops.write_index(blocks, tmp_dir + "/blocks")
    assert sorted(index_ops.read_index(spark, tmp_dir + "/blocks").collect()) == sorted(tokens.collect())
    merged = {r["word"]: [(p["sid"], p["pos"]) for p in r["postings"]] for r in index_ops.inverted_index(tokens, span=8).collect()}
    assert merged == {"w": [(s, 0) for s, _ in rows], "x": [(s, 1) for s, _ in rows]}


def test_explode_ignores_unpaired_number(spark):
    lines = spark.createDataFrame([("w\t1 2 3 4 5",)], "value string")
    got = sorted(tuple(r) for r in index_ops.explode_postings(lines).collect())
    assert got == [(1, 2, "w"), (3, 4, "w")]


def test_tokenize_separators(spark):
    text = " a\tb\fc  d\x0be f\xa0g A a. "
    df = spark.createDataFrame([(0, text)], "sid long, text string")
    got = [(r["pos"], r["word"]) for r in sent_ops.tokenize(df).orderBy("pos").collect()]
    assert got == list(enumerate(["a", "b", "c", "d\x0be", "f\xa0g", "A", "a."]))


def test_read_lines_all_line_ends(spark, tmp_dir):
    path = tmp_dir + "/in.txt"
    with open(path, "w", newline="") as f:
        f.write("a b\r\n\nc\rd")
    got = [(r["line_no"], r["text"]) for r in read_lines(spark, path).orderBy("line_no").collect()]
    assert got == [(0, "a b"), (1, ""), (2, "c"), (3, "d")]


def test_split_key_value(spark):
    df = spark.createDataFrame([("1\ta\tb",), ("notab",)], "r string")
    k, v = split_key_value(F.col("r"))
    assert [tuple(x) for x in df.select(k, v).collect()] == [("1", "a\tb"), ("notab", "")]


def test_no_sentences_and_one_sentence(spark):
    empty = spark.createDataFrame([(0, ""), (1, "   ")], "sid long, text string")
    assert ranking.score_corpus(empty).top(3).count() == 0
    one = spark.createDataFrame([(7, "a b")], "sid long, text string")
    rows = ranking.score_corpus(one).top(3).collect()
    assert len(rows) == 1 and rows[0]["log_score"] == 0 and rows[0]["probability"] == "1"


def test_underflowing_product_is_exact(spark):
    df = spark.createDataFrame([(0, " ".join(["a"] * 1100)), (1, " ".join(["b"] * 1100))], "sid long, text string")
    corpus = ranking.score_corpus(df)
    rows = {r["sid"]: r for r in scoring.exact_probabilities(corpus.scores).collect()}
    expected = Fraction(1, 2**1100)
    assert Fraction(rows[0]["probability"]) == expected
    logs = {r["sid"]: r["log_score"] for r in corpus.scores.collect()}
    assert logs[0] == logs[1] == -331132995600


def test_parse_sentence_records(spark):
    # Made-up numbered records for the test: good ids, bad ids, a conflict.
    recs = [("f", 0, "1\ta b"), ("f", 1, "S2\tx"), ("f", 2, "+3\tc"), ("f", 3, "4\td"), ("g", 0, "4\te"),
            ("g", 1, "5"), ("g", 2, "1\ta b"), ("f", 0, "1\ta b"), ("g", 3, "12.0\tz"), ("g", 4, "\tq"),
            ("g", 5, "1234567890123456789\tlong")]
    df = spark.createDataFrame(recs, "file_path string, line_no long, record string")
    got = sorted(tuple(r) for r in sent_ops.parse_sentence_records(df).collect())
    assert got == [(1, "a b"), (3, "c"), (5, "")]
    q = sorted((r["file_path"], r["line_no"], r["reason"]) for r in sent_ops.quarantine_sentence_records(df).collect())
    assert q == [("f", 1, "bad_key"), ("f", 3, "conflicting_sid"), ("g", 0, "conflicting_sid"),
                 ("g", 3, "bad_key"), ("g", 4, "bad_key"), ("g", 5, "bad_key")]
    counts = {r["status"]: r["n_lines"] for r in sent_ops.sentence_reject_counts(df).collect()}
    assert counts == {"kept": 4, "bad_key": 4, "conflicting_sid": 2}


def test_rebuild_matches_text_form(small):
    tokens = sent_ops.tokenize(small)
    a = sorted(tuple(r) for r in sent_ops.rebuild_sentences(tokens).collect())
    b = sorted(tuple(r) for r in sent_ops.sentence_text(small).collect())
    assert a == b


def test_exact_product_brute_force():
    import random

    rnd = random.Random(5)
    for _ in range(200):
        factors = [f32_ratio(rnd.randint(1, 50), rnd.randint(50, 100)) for _ in range(rnd.randint(1, 40))]
        expected = Fraction(1)
        for x in factors:
            expected *= Fraction(x)
        got = exact_product(factors)
        assert Fraction(got) == expected
        assert not got.endswith("0") or got == "0"


def test_scoring_job_writes_every_stage(spark, tmp_dir):
    # Made-up numbered records for the test, with one bad key.
    recs = [("f", 0, "0\tthe cat sat"), ("f", 1, "1\tthe dog sat"), ("f", 2, "x\tbad"), ("f", 3, "2\ta dog")]
    records = spark.createDataFrame(recs, "file_path string, line_no long, record string")
    out = tmp_dir + "/job"
    scored = {r["sid"]: r for r in ranking.score_sentences(spark, records, out).collect()}
    assert set(scored) == {0, 1, 2}
    assert Fraction(scored[0]["probability"]) == Fraction(f32_ratio(2, 3)) * Fraction(f32_ratio(1, 3)) * Fraction(f32_ratio(2, 2))

    def text(name):
        return sorted(r[0] for r in spark.read.option("lineSep", "\n").text(f"{out}/{name}").collect())

    assert text("totals") == ["0\t3", "1\t3", "2\t2"]
    assert "dog\t1 1 2 1" in text("index")
    assert f"{scored[2]['probability']}\ta dog" in text("scored")
    assert [r["reason"] for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["bad_key"]
    again = {r["sid"]: r["probability"] for r in ranking.score_sentences(spark, records, out).collect()}
    assert again == {s: r["probability"] for s, r in scored.items()}

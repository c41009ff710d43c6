"""Phrase search and ranking by length against plain Python."""

from collections import defaultdict

import pytest

from tessera.operators import index, scoring
from tessera.operators.points import parse_points, point_status_counts, point_status_keys
from tessera.plans import ranking
from tessera.sources.tables import read_table

from .conftest import data_root

SENTENCES = ["a a a", "b a a b", "a", None, " ", "A a", "c\td  e c d e", "x a", "p q r s t p q r u p q r"]
PHRASES = ["a a", "a", "c d", "d e c", "e f", "", None, "a a", "missing", "a  a\ta", "p q r s", "q r u p q r", "p q r x"]


@pytest.mark.parametrize("broadcast_phrases", [0, 100])
def test_phrases_are_found_wherever_they_stand(spark, capsys, broadcast_phrases):
    sentences = spark.createDataFrame(list(enumerate(SENTENCES)), "sid long, text string")
    phrases = spark.createDataFrame(list(enumerate(PHRASES)), "probe_id long, text string")
    want = []
    for p, phrase in enumerate(PHRASES):
        for s, sentence in enumerate(SENTENCES):
            wanted, there = (phrase or "").split(), (sentence or "").split()
            want += [(p, s, i) for i in range(len(there)) if wanted and there[i : i + len(wanted)] == wanted]
    found = index.find_phrases(sentences, phrases, broadcast_phrases=broadcast_phrases)
    assert sorted(tuple(r) for r in found.collect()) == want
    found.explain()
    # Single words of the corpus are never shuffled.
    assert "hashpartitioning(word" not in capsys.readouterr().out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_each_length_band_has_its_most_probable_sentences(spark, tmp_dir, scale):
    records = read_table(spark, data_root() + "/" + scale, "sentence_records")
    corpus = ranking.score_corpus(ranking.sent_ops.parse_sentence_records(records))
    scores = corpus.scores.persist()
    bands = defaultdict(list)
    for r in scores.select("sid", "n_tokens", ranking.exact_product_col(scores["factors"]).alias("p")).collect():
        bands[2 ** (r["n_tokens"].bit_length() - 1)].append((r["p"], -r["sid"]))
    want = {(low, i + 1, -sid) for low, band in bands.items() for i, (_, sid) in enumerate(sorted(band, reverse=True)[:3])}
    got = scoring.top_k_by_length(corpus.sums.persist(), corpus.texts, corpus.model, 3).collect()
    assert {(r["min_tokens"], r["rank"], r["sid"]) for r in got} == want and len(got) == len(want)
    assert all(r["max_tokens"] == 2 * r["min_tokens"] - 1 >= r["n_tokens"] >= r["min_tokens"] for r in got)


def test_status_keys_count_each_key_once(spark):
    rows = [(1, "1 2 3 4 5 6 7 8 9 10"), (1, "2 2 3 4 5 6 7 8 9 10"), (2, ""), (1, "x")]
    parsed = parse_points(spark.createDataFrame(rows, "rec_key long, line string"))
    got = {r["status"]: (r["n_records"], r["n_keys"]) for r in point_status_keys(parsed).collect()}
    assert got == {"ok": (2, 1), "blank": (1, 1), "bad_number": (1, 1), "too_few_fields": (0, 0), "non_finite": (0, 0)}
    assert {r["status"]: r["n_records"] for r in point_status_counts(parsed).collect()} == {s: n for s, (n, _) in got.items()}


def test_posting_counts_take_one_aggregation(spark, capsys):
    """Tasks keep sums by word, not a row for each word of each sentence."""
    sentences = spark.createDataFrame([(7, "a b a"), (3, " a"), (5, ""), (6, None)], "sid long, text string")
    counts = index.posting_counts(index.word_uses(sentences))
    assert sorted(tuple(r) for r in counts.collect()) == [("a", 3, 2, 3), ("b", 1, 1, 7)]
    counts.explain()
    assert capsys.readouterr().out.split("Initial Plan")[0].count("Exchange") == 1

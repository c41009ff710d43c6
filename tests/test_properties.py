"""Laws of the model and round trips, over generated corpora and records."""

from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators import index as index_ops
from tessera.operators import model as model_ops
from tessera.operators import points as pts
from tessera.operators import sentences as sent_ops
from tessera.plans import ranking
from tessera.plans.text_queries import probe_log10, score_probes
from tessera.sources.tables import SCHEMAS

from .helpers import f32_ratio

WORDS = st.sampled_from(["a", "b", "The", "the", "x.", "é", "é", " ", "\x0b"])
SEPS = st.sampled_from([" ", "  ", "\t", "\f", "\r", "\n", " \t "])


@st.composite
def sentence(draw):
    words = draw(st.lists(WORDS, max_size=6))
    out = draw(st.sampled_from(["", " ", "\t"]))
    for w in words:
        out += w + draw(SEPS)
    return out


CORPUS = st.lists(sentence(), min_size=1, max_size=25)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(CORPUS)
def test_count_laws_and_index_round_trip(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "sid long, text string").repartition(3)
    tokens = sent_ops.tokenize(df)
    totals = {r["pos"]: r["n_sentences"] for r in model_ops.position_sentence_counts(tokens).collect()}
    counts = model_ops.word_position_counts(tokens).groupBy("pos").agg(F.sum("n_word").alias("s")).collect()
    assert {r["pos"]: r["s"] for r in counts} == totals
    positions = sorted(totals)
    assert positions == list(range(len(positions)))
    assert all(totals[p] >= totals[p + 1] for p in positions[:-1])
    exploded = index_ops.inverted_index(tokens).select("word", F.inline("postings")).select("sid", "pos", "word")
    assert sorted(exploded.collect()) == sorted(tokens.collect())
    rebuilt = {r["sid"]: r["sentence"] for r in sent_ops.rebuild_sentences(tokens).collect()}
    again = sent_ops.tokenize(spark.createDataFrame(list(rebuilt.items()), "sid long, text string"))
    assert sorted(again.collect()) == sorted(tokens.collect())


@SETTINGS
@given(CORPUS, st.lists(st.one_of(st.none(), sentence()), min_size=1, max_size=6))
def test_probe_scores_brute_force(spark, texts, probes):
    df = spark.createDataFrame(list(enumerate(texts)), "sid long, text string")
    model = ranking.score_corpus(df).model
    probs = {(r["word"], r["pos"]): r["prob"] for r in model.collect()}
    probe_df = spark.createDataFrame(list(enumerate(probes)), "probe_id long, text string")
    got = {r["probe_id"]: r for r in score_probes(model, probe_df).collect()}
    logs = {r["probe_id"]: r["log10_probability"] for r in probe_log10(model, probe_df).collect()}
    import math
    import re

    for pid, text in enumerate(probes):
        words = re.findall("[^ \t\n\r\f]+", text or "")
        if not words:
            assert pid not in got
            continue
        row = got[pid]
        unseen = sum(1 for p, w in enumerate(words) if (w, p) not in probs)
        assert row["n_tokens"] == len(words) and row["n_unseen"] == unseen
        if unseen:
            assert row["log_score"] is None and row["probability"] == "0"
        else:
            exact = Fraction(1)
            for p, w in enumerate(words):
                exact *= Fraction(probs[(w, p)])
            assert Fraction(row["probability"]) == exact
            expected_log = math.log10(exact.numerator) - math.log10(exact.denominator)
            assert abs(logs[pid] - expected_log) <= 1e-9 * max(1.0, abs(expected_log))


@SETTINGS
@given(st.lists(st.text(alphabet=" 0123456789.eE+-xNaIfity\t,", max_size=40), min_size=1, max_size=30))
def test_records_split_into_points_and_rejects(spark, lines):
    rows = [(i % 7, line, "f", i) for i, line in enumerate(lines)]
    parsed = pts.parse_points(spark.createDataFrame(rows, SCHEMAS["point_records"]))
    ok = parsed.where("status = 'ok'").select("seq").collect()
    rejected = pts.point_rejects(parsed).select("seq").collect()
    assert sorted([r[0] for r in ok] + [r[0] for r in rejected]) == list(range(len(lines)))
    table = pts.load_points(parsed)
    area, prop = pts.to_families(F.col("features"))
    view = pts.vector_view(table)
    back = view.select("rec_key", area.alias("Area"), prop.alias("Property"))
    assert sorted(back.collect()) == sorted(table.select("rec_key", "Area", "Property").collect())


def test_float32_ratio_matches_numpy(spark):
    import random

    rnd = random.Random(9)
    pairs = [(rnd.randint(1, 2**31), rnd.randint(2**31, 2**33)) for _ in range(300)]
    pairs = [(a, b) if a <= b else (b, a) for a, b in pairs]
    from tessera.functions.text import float32_ratio

    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(float32_ratio(F.col("a"), F.col("b"))).collect()]
    assert got == [f32_ratio(a, b) for a, b in pairs]

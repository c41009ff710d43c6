"""Operators against plain Python on small rows made up for these tests, odd ones included."""

import os
import re
from collections import Counter, defaultdict

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import byte_pairs, language_model, repeats
from tessera.llm.benchmark_overlap import benchmark_overlap
from tessera.llm.exact_copies import exact_copies
from tessera.llm.host_reputation import judge_pages
from tessera.llm.language_model import score_texts
from tessera.llm.near_copies import near_copies
from tessera.llm.quality import judge_quality
from tessera.llm.repeats import remove_repeats
from tessera.llm.shards import assign_shards
from tessera.llm.token_counts import token_counts

_rng = np.random.default_rng(7)
_WORDS = [f"w{i}" for i in range(400)]


def _prose(n):
    return " ".join(_rng.choice(_WORDS, n))


_LONG = _prose(120)
_TEXTS = [
    None, "", " \n\t ", "one", "One two", "<|endoftext|>  x  y\n\n z's 12", "É é ñ’s 🙂🙂 \x1c 　a", "a" * 3000, _LONG, _LONG, _LONG.upper(),
    _LONG + " more words", _prose(60) + " " + _LONG[:300] + " " + _prose(60), _LONG.replace("w1 ", "x ", 1), *(_prose(40) for _ in range(8)),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Every odd text, with columns named like those that operators add."""
    rows = [(i, t, None if i % 3 else "s", "en", 1, "x") for i, t in enumerate(_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_tokens int, kept string").repartition(3)


def _by_id(df):
    rows = df.collect()
    assert len({r["doc_id"] for r in rows}) == len(rows)
    return {r["doc_id"]: r for r in rows}


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_tokenizer(docs):
    from tokenizers import Tokenizer

    path = _tokenizer("byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    got = _by_id(token_counts(docs, path))
    for i, text in enumerate(_TEXTS):
        assert got[i]["n_tokens"] == len(whole.encode(text or "", add_special_tokens=False)), repr(text)[:60]
        assert got[i]["n_bytes"] == len((text or "").encode())


def test_byte_pairs_equal_the_library_and_decode(spark, docs):
    import tiktoken

    ranks = byte_pairs.read_ranks(_tokenizer("byte_bpe_50k.tiktoken"))
    whole = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = docs.select("doc_id", byte_pairs.encode(spark, F.col("text"), ranks).alias("ids"))
    got = _by_id(ids.withColumn("back", byte_pairs.decode(spark, F.col("ids"), ranks)))
    for i, text in enumerate(_TEXTS):
        assert got[i]["ids"] == whole.encode_ordinary(text or "") and bytes(got[i]["back"]) == (text or "").encode()


def test_benchmark_overlap_counts_words_in_windows(spark, docs):
    items = {10: " ".join(_LONG.split()[5:25]), 9: "ONE", 8: None, 7: "not there at all", 6: "one!"}
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = _by_id(benchmark_overlap(docs, table))
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for i, text in enumerate(_TEXTS):
        own, hit, found = words(text), set(), set()
        for item, item_text in items.items():
            w = words(item_text)
            for window in {tuple(w[k : k + 13]) for k in range(max(1, len(w) - 12))} if w else ():
                for at in range(len(own) - len(window) + 1):
                    if tuple(own[at : at + len(window)]) == window:
                        hit.update(range(at, at + len(window)))
                        found.add(str(item))
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["item_ids"]) == (len(own), len(hit), sorted(found))


@pytest.mark.parametrize("clash", [False, True])
def test_exact_copies_keep_the_largest_id(docs, clash):
    """Also with a digest that is the same for all texts: the texts decide."""
    groups = defaultdict(list)
    for i, text in enumerate(_TEXTS):
        groups[text or ""].append(i)
    got = _by_id(exact_copies(docs, digest=F.lit(b"same") if clash else None))
    for i, text in enumerate(_TEXTS):
        group = groups[text or ""]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (max(group), len(group), i == max(group))


def test_near_copies_equal_all_pairs(docs):
    def shingles(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for t in _TEXTS]
    label = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    got = _by_id(near_copies(docs))
    assert [(got[i]["n_shingles"], got[i]["component_id"]) for i in range(len(sets))] == [(len(s), c) for s, c in zip(sets, label, strict=True)]


def test_repeated_strings_are_cut_out(docs):
    data, size = [(t or "").encode() for t in _TEXTS], 50
    seen = Counter(d[i : i + size] for d in data for i in range(len(d) - size + 1))
    got = _by_id(remove_repeats(docs, size))
    for n, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - size + 1):
            gone[i : i + size] |= seen[d[i : i + size]] > 1
        assert bytes(got[n]["kept"]) == bytes(b for b, g in zip(d, gone, strict=True) if not g)
        assert got[n]["n_removed"] == gone.sum() and got[n]["n_spans"] == np.sum(np.diff(gone.astype(int), prepend=0) == 1)


def test_anchors_do_not_depend_on_the_size_of_blocks(monkeypatch):
    text = " ".join(_prose(100) for _ in range(20)).encode()
    whole = repeats.anchors(text, 50)
    monkeypatch.setattr(repeats, "_POSITION_BITS", 10)
    assert all(np.array_equal(a, b) for a, b in zip(whole, repeats.anchors(text, 50), strict=True))


def test_pipeline_stages_drop_rows_not_ids(spark, tmp_dir):
    """Ids repeat or are missing here; every row is judged by itself."""
    a, b, c = (_prose(40) for _ in range(3))
    rows = [(7, a), (7, b), (9, b), (9, b), (None, c), (None, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        left = [tuple(r) for r in stage(spark, docs, tmp_dir).collect()]
        assert len(left) == 3 and {t for _, t in left} == {a, b, c} and (7, a) in left and (None, c) in left
    spark.createDataFrame([(1, c)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    left = corpus_pipeline.drop_contaminated(spark, docs, tmp_dir).collect()
    assert sorted(tuple(r) for r in left) == sorted(rows[:4])


def test_shards_fit_and_rows_of_one_id_part(spark):
    docs = spark.createDataFrame([(i if i < 50 else 7, "x" * (i % 9) if i else None) for i in range(150)], "doc_id long, text string")
    rows = assign_shards(docs, 40).collect()
    sizes = Counter()
    for r in rows:
        sizes[r["shard"]] += r["n_bytes"]
    assert len(rows) == 150 and max(sizes.values()) <= 40
    assert all(r["shard_bytes"] == sizes[r["shard"]] and r["depth"] == len(r["shard"]) for r in rows)
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)


def test_pages_follow_rules_then_their_host(spark):
    urls = [None, "no scheme", "HTTP://WWW.Example.com/en/x?q", "http://example.com/en/", "http://com", "http://a.net/es/1#x"]
    urls += [f"http://bad.org/{i}" for i in range(30)] + [f"http://good.org/{i}" for i in range(30)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = pages.filter("page_id > 10").select("page_id", F.col("url").contains("bad").alias("bad"))
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")]
    got = {r["page_id"]: r for r in judge_pages(pages, outcomes, rules).collect()}
    assert [(got[i]["host"], got[i]["rule"]) for i in range(6)] == [
        ("", None), ("", None), ("www.example.com", "www.example.com/en/"), ("example.com", "example.com/en/"), ("com", None), ("a.net", "net/es/"),
    ]
    assert {got[i]["verdict"] for i in range(6, 36)} == {"block"} and {got[i]["verdict"] for i in range(36, 66)} == {"allow"}


def test_quality_rejects_what_held_out_labels_call_bad(spark):
    texts = [_prose(50) + (" nonsense" if i % 4 == 0 else "") for i in range(600)] + [None, ""]
    docs = spark.createDataFrame([(i, t, "s", None) for i, t in enumerate(texts)], "doc_id long, text string, source string, lang string")
    labels = docs.filter("doc_id < 400").select("doc_id", (F.col("doc_id") % 4 == 0).alias("bad"))
    got = _by_id(judge_quality(docs, labels))
    assert len(got) == 602 and np.mean([got[i]["rejected"] == (i % 4 == 0) for i in range(400, 600)]) > 0.98


def test_scores_are_probabilities_learned_from_training_texts(docs):
    got = _by_id(score_texts(docs, F.col("doc_id") % 5 == 1))
    words = [[*(t or "").encode().lower().split(), None] for t in _TEXTS]
    seen = Counter(w for i, ws in enumerate(words) if i % 5 != 1 for w in ws)
    total = sum(seen.values())
    for i, ws in enumerate(words):
        base = sum(np.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in ws)
        assert got[i]["base_score"] == pytest.approx(base) and got[i]["n_known"] == sum(seen[w] > 0 for w in ws)
        assert got[i]["train_tokens"] == total and got[i]["score"] < 0


def _partial_matching(train, texts):
    """Scores by the plain recursive definition, over bytes and up to six before each."""
    running = lambda t: b"\xff" * 6 + b" ".join((t or "").encode().lower().split()) + b"\n"
    seen = defaultdict(Counter)
    for data in map(running, train):
        for i in range(6, len(data)):
            for depth in range(7):
                seen[data[i - depth : i]][data[i]] += 1

    def p(context, byte):
        shorter = (lambda b: p(context[1:], b)) if context else lambda b: 1 / 256
        n = seen.get(context)
        if not n:
            return shorter(byte)
        size = n.total() + len(n)
        return n[byte] / size if byte in n else len(n) / size * shorter(byte) / (1 - sum(map(shorter, n)))

    return [sum(np.log10(p(d[i - 6 : i], d[i])) for i in range(6, len(d))) for d in map(running, texts)]


def test_scores_depend_on_the_order_of_words(spark):
    text = " ".join(f"{a} {b}" for a, b in zip(_WORDS[:60], _WORDS[60:120], strict=True))
    rows = [(0, text), (1, " ".join(sorted(text.split(), key=lambda w: w[::-1]))), (2, text)]
    got = _by_id(score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") > 0))
    assert got[1]["base_score"] == pytest.approx(got[2]["base_score"]) and got[1]["score"] < got[2]["score"] - 1


@pytest.mark.parametrize("frequent", [0, 300, 4_000_000])
def test_scores_equal_partial_matching_over_running_text(docs, monkeypatch, frequent):
    """Also if workers get few grams or none: the others count as much."""
    monkeypatch.setattr(language_model, "MAX_FREQUENT_GRAMS", frequent)
    got = _by_id(score_texts(docs, F.col("doc_id") % 5 == 1))
    want = _partial_matching([t for i, t in enumerate(_TEXTS) if i % 5 != 1], _TEXTS)
    assert [got[i]["score"] for i in range(len(_TEXTS))] == pytest.approx(want, rel=1e-5)


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, bad boolean")
    items = spark.createDataFrame([], "item_id long, text string")
    results = [
        exact_copies(none), near_copies(none), remove_repeats(none), assign_shards(none), benchmark_overlap(none, items),
        judge_quality(none, labels), score_texts(none, F.lit(False)), token_counts(none, _tokenizer("byte_bpe_50k.json")),
    ]
    assert [r.count() for r in results] == [0] * len(results)

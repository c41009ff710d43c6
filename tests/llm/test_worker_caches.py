"""What workers keep between tasks: filled caches of bounded size, and right results from them."""

import os

import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F

from tessera.llm import byte_pairs, workers

_RANKS = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_later_tasks_find_the_codec_of_earlier_ones(spark):
    texts = spark.range(0, 64, 1, 16).select(F.concat(F.lit("some words "), F.col("id").cast("string")).alias("text"))
    texts.select(byte_pairs.encode(spark, F.col("text"), _RANKS).alias("ids")).agg(F.sum(F.size("ids"))).collect()

    @F.arrow_udf("long")
    def remembered(column: pa.Array) -> pa.Array:
        known = sum(len(codec.known) for codec in workers._kept.values())
        return pa.array([known] * len(column), pa.int64())

    assert texts.agg(F.max(remembered("text"))).first()[0] > 0


def test_a_task_drops_what_other_operators_kept():
    assert workers.kept("a", lambda: [1]) is workers.kept("a", lambda: [2])
    workers.kept("b", lambda: [3])
    assert list(workers.worker_task("a")(iter)([4, 5])) == [4, 5]
    assert list(workers._kept) == ["a"]


def test_a_full_cache_keeps_its_older_half(monkeypatch):
    monkeypatch.setattr(byte_pairs, "CACHE_BYTES", 5000)
    codec = byte_pairs.Codec(_RANKS)
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=_RANKS, special_tokens={})
    for turn in range(9):
        texts = ["the first words", *(f"word{turn}x{i} " * 2 for i in range(12)), "long" * 40 + " " + "é" * 90]
        found = [memoryview(ids).cast("i").tolist() for ids in codec.encode(texts)]
        assert found == [library.encode_ordinary(t) for t in texts]
        assert codec.known_bytes <= 5000
        assert codec.known_bytes == sum(len(k) + len(v) + byte_pairs._ENTRY_BYTES for k, v in codec.known.items())


def test_long_texts_are_encoded_in_blocks(monkeypatch):
    monkeypatch.setattr(byte_pairs, "_CHARS_AT_ONCE", 10)
    texts = [None, "", "one two  three\n four   five six seven  ", "x" * 50, " ", "a b", "tail of  words  that go on  and on", ""]
    codec = byte_pairs.Codec(_RANKS)
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=_RANKS, special_tokens={})
    assert codec.encode_batch(pa.array(texts)).to_pylist() == [library.encode_ordinary(t or "") for t in texts]


def test_round_trip_equals_its_two_halves(spark):
    df = spark.createDataFrame([(None,), ("",), ("a  b\n\nc é 🙂 " * 50,)], "text string")
    for r in df.select("text", byte_pairs.round_trip(spark, F.col("text"), _RANKS).alias("r"), byte_pairs.encode(spark, F.col("text"), _RANKS).alias("ids")).collect():
        assert r["r"]["ids"] == r["ids"] and bytes(r["r"]["decoded"]).decode() == (r["text"] or "")


def test_memory_is_given_back_after_every_small_batch(monkeypatch):
    given = []
    monkeypatch.setattr(workers, "give_back", lambda: given.append(1))
    column = pa.array(["x" * 100] * 50)
    seen = []
    for part in workers.small_batches(iter([column]), 1000):
        assert len(given) == len(seen)
        seen.append(part)
    assert len(seen) > 4 and len(given) == len(seen)
    assert pa.concat_arrays(seen).equals(column)


def test_the_library_is_loaded_for_long_words_only():
    codec = byte_pairs.Codec(_RANKS)
    codec.encode(["short words"])
    assert "library" not in vars(codec)
    codec.encode(["long" * 40])
    assert "library" in vars(codec)

"""Score texts by prediction by partial matching over the bytes of their running text.

Every byte is predicted from the six bytes before it, across word borders. If
training texts never had it there, an escape leads to the next shorter context,
where bytes that the longer context has seen are excluded, and at last to all
bytes alike. So the probabilities of all bytes after any context add up to one.

A byte and its context are a gram, packed into one number. The counts of all
grams are a stored table, and so are their scores. Every worker gets the most
frequent ones; a text's other grams are joined with the table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import Stages
from tessera.llm.workers import give_back, worker_task

#: Longest context in bytes; a gram has one byte more.
ORDER = 6
#: Grams and words that every worker gets, at most.
MAX_FREQUENT_GRAMS = 3_000_000
MAX_FREQUENT_WORDS = 1_000_000

_TEXT_END = b"\n"
#: Stands before a text; no UTF-8 text has this byte.
_START = b"\xff" * (ORDER + 1)
_GRAM = np.uint64((1 << 8 * (ORDER + 1)) - 1)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_SLOT_BITS = 22
#: Bytes of text whose grams one group merges, about.
_GROUP_BYTES = 1 << 25
_MIN_GROUPS = 1 << 11


def words_of(text: str | None) -> list[bytes]:
    """Runs of bytes between ASCII white space, with A-Z in lower case."""
    return (text or "").encode().lower().split()


def running_text(words: list[bytes]) -> bytes:
    """A text's bytes to predict, after the start that is their first context."""
    return _START + b" ".join(words) + _TEXT_END


def _grams(data: bytes, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """The grams that start at each place of ``data``, ``size`` at a time, and where these begin."""
    for at in range(0, len(data) - ORDER - 1, size):
        n = min(size, len(data) - ORDER - 1 - at)
        yield at, np.ndarray(n, ">u8", data, at, (1,)) & _GRAM


def _is_start(grams: np.ndarray) -> np.ndarray:
    return grams & np.uint64(0xFF) == np.uint64(0xFF)


def _add_up(grams: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams, sorted, with the sums of their rows of ``n``."""
    order = np.argsort(grams, kind="stable")
    grams = grams[order]
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    return grams[first], np.add.reduceat(n[order], first)


def _count_grams(docs: DataFrame) -> DataFrame:
    """``(gram, n, times)``: how often training texts and all texts have each gram.

    Grams are merged in groups, whose number grows with the corpus.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = np.uint64(max(_MIN_GROUPS, size // _GROUP_BYTES))

    def dealt(held_out: bool, parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        grams, n = _add_up(*(np.concatenate(x) for x in zip(*parts, strict=True)))
        bucket = ((grams * _SPREAD >> np.uint64(32)) * groups >> np.uint64(32)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        buckets, first = np.unique(bucket[order], return_index=True)
        ends = pa.array(np.append(first, len(grams)).astype(np.int32))
        lists = (pa.ListArray.from_arrays(ends, pa.array(x[order].view(np.int64))) for x in (grams, n))
        columns = [pa.array(buckets), pa.array(np.full(len(buckets), held_out)), *lists]
        return pa.RecordBatch.from_arrays(columns, ["bucket", "held_out", "grams", "n"])

    @worker_task()
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bool, list[tuple[np.ndarray, np.ndarray]]] = {False: [], True: []}
        for batch in batches:
            held = batch["held_out"]
            for held_out, parts in found.items():
                texts = batch["text"].filter(pc.equal(held, held_out))
                data = b"".join(running_text(words_of(x.as_py())) for x in texts)
                for _, grams in _grams(data, 1 << 22):
                    parts.append(np.unique(grams[~_is_start(grams)], return_counts=True))
                    if sum(len(x) for x, _ in parts) > 6_000_000:
                        yield dealt(held_out, parts)
                        parts.clear()
        for held_out, parts in found.items():
            if parts:
                yield dealt(held_out, parts)

    def merge(table: pa.Table) -> pa.Table:
        lists = table["grams"].combine_chunks()
        n = table["n"].combine_chunks().flatten().to_numpy()
        held_out = np.repeat(table["held_out"].to_numpy(), lists.value_lengths().to_numpy())
        grams, n = _add_up(lists.flatten().to_numpy(), np.stack([np.where(held_out, 0, n), n], axis=1))
        return pa.table({"gram": grams, "n": n[:, 0], "times": n[:, 1]})

    parts = docs.select("held_out", "text").mapInArrow(count, "bucket int, held_out boolean, grams array<bigint>, n array<bigint>")
    return parts.groupBy("bucket").applyInArrow(merge, "gram bigint, n bigint, times bigint")


def _score_grams(counts: DataFrame) -> DataFrame:
    """``(gram, times, score)``: log10 probabilities of the last byte of every gram after the others."""
    n, shorter = F.col("n"), F.col("shorter")
    for depth in range(ORDER + 1):
        level = counts
        if depth < ORDER:
            level = counts.groupBy(F.col("gram").bitwiseAND((1 << 8 * (depth + 1)) - 1).alias("gram")).agg(F.sum("n").alias("n"))
        if depth:
            level = level.withColumn("suffix", F.col("gram").bitwiseAND((1 << 8 * depth) - 1)).join(known, "suffix")
        else:
            level = level.withColumn("shorter", F.lit(1 / 256))
        # At most 256 grams share a context, and as many a suffix.
        context = Window.partitionBy(F.shiftright("gram", 8))
        kinds, total = F.count(F.when(n > 0, 1)).over(context), F.sum(n).over(context)
        left = 1 - F.coalesce(F.sum(F.when(n > 0, shorter)).over(context), F.lit(0.0))
        level = level.withColumns({"kinds": kinds, "total": total, "left": left})
        escaped = F.col("kinds") / (F.col("total") + F.col("kinds")) * shorter / F.col("left")
        p = F.when(F.col("total") == 0, shorter).when(n > 0, n / (F.col("total") + F.col("kinds"))).otherwise(escaped)
        known = level.select(F.col("gram").alias("suffix"), p.alias("shorter"), *["times"] * (depth == ORDER))
    return known.select(F.col("suffix").alias("gram"), "times", F.log10("shorter").cast("float").alias("score"))


class FrequentGrams:
    """Scores of the most frequent grams of a stored table."""

    def __init__(self, scores: DataFrame):
        size = F.floor(4 * F.log2("times"))
        sizes = sorted(scores.groupBy(size.alias("size")).count().collect(), reverse=True)
        fit = np.cumsum([x["count"] for x in sizes]) <= MAX_FREQUENT_GRAMS
        least = min((x["size"] for x, fits in zip(sizes, fit, strict=True) if fits), default=None)
        table = scores.filter(size >= F.lit(least)).select("gram", "score", size.cast("short").alias("size")).toArrow()
        # Grams that share a slot with a more frequent one are searched for.
        order = np.argsort(table["size"].to_numpy(), kind="stable")
        grams, score = table["gram"].to_numpy().view(np.uint64)[order], table["score"].to_numpy()[order]
        del table, order
        slots = self._slots(grams)
        self.grams, self.scores = np.full(1 << _SLOT_BITS, ~np.uint64(0)), np.zeros(1 << _SLOT_BITS, np.float32)
        self.grams[slots] = grams
        placed = self.grams[slots] == grams
        self.scores[slots[placed]] = score[placed]
        order = np.argsort(grams[~placed])
        self.others = np.append(grams[~placed][order], ~np.uint64(0))
        self.other_scores = np.append(score[~placed][order], np.float32(0))

    @staticmethod
    def _slots(grams: np.ndarray) -> np.ndarray:
        return (grams * _SPREAD >> np.uint64(64 - _SLOT_BITS)).view(np.int64)

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores, zero for unknown grams and text starts, and the places of unknown grams."""
        slots = self._slots(grams)
        score = self.scores[slots]
        missed = np.flatnonzero(self.grams[slots] != grams)
        wanted = grams[missed]
        at = np.searchsorted(self.others, wanted)
        hit = self.others[at] == wanted
        score[missed] = np.where(hit, self.other_scores[at], 0)
        return score, missed[~hit & ~_is_start(wanted)]

    def score(self, texts: list[bytes]) -> tuple[np.ndarray, pa.ListArray]:
        """Every running text's score without its unknown grams, and these."""
        starts = np.cumsum([0, *map(len, texts)])
        total, counts, unknown = np.zeros(len(texts)), np.zeros(len(texts), np.int64), [np.zeros(0, np.uint64)]
        for at, grams in _grams(b"".join(texts), 1 << 17):
            score, missed = self.find(grams)
            first, last = np.searchsorted(starts, at, "right") - 1, np.searchsorted(starts[:-1], at + len(grams))
            total[first:last] += np.add.reduceat(score, np.maximum(starts[first:last] - at, 0), dtype=np.float64)
            owners = np.searchsorted(starts, at + missed, "right") - 1 - first
            counts[first:last] += np.bincount(owners, minlength=last - first)
            unknown.append(grams[missed])
        ends = pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))
        return total, pa.ListArray.from_arrays(ends, pa.array(np.concatenate(unknown).view(np.int64)))


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of every text under a model of those not ``held_out``.

    Returns ``(id, held_out, n_tokens, n_known, train_tokens, base_score, score)``.
    Tokens are the words between ASCII white space, with A-Z in lower case, and
    one end of text. ``base_score`` takes each token by its share of the
    training tokens, with half a count added to all and to one unseen.
    ``score`` is the model's, for all bytes of the tokens with one space between
    words. Null texts are empty. Repeated rows and null ids each keep their row. Without
    training texts, ``score`` takes all bytes as equally likely.
    """
    stages = Stages(docs.sparkSession, "score_texts")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n: Counter[bytes] = Counter()
            for text in batch["text"]:
                n.update(words_of(text.as_py()))
                n[_TEXT_END] += 1
            yield pa.RecordBatch.from_arrays([pa.array(n.keys(), pa.binary()), pa.array(n.values(), pa.int64())], ["word", "n"])

    counts = docs.filter("not held_out").select("text").mapInArrow(counted, "word binary, n bigint")
    counts = stages.store(counts.groupBy("word").agg(F.sum("n").alias("n")), "counts")
    size = counts.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    train, distinct = size["n"] or 0, size["v"]
    base_total = float(np.log10(train + 0.5 * (distinct + 1)))
    frequent = counts.filter(F.col("n") > train / MAX_FREQUENT_WORDS).toArrow()
    known = dict(zip(frequent["word"].to_pylist(), frequent["n"].to_pylist(), strict=True))
    grams = stages.store(_score_grams(stages.store(_count_grams(docs), "gram_counts")), "grams")
    shared = docs.sparkSession.sparkContext.broadcast((FrequentGrams(grams), known))

    give_back()

    @F.arrow_udf(
        "struct<n_tokens:bigint,n_frequent:bigint,base:double,score:double,words:array<struct<word:binary,times:int>>,grams:array<bigint>>"
    )
    @worker_task()
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, frequent = shared.value
        for texts in batches:
            rows, ends, rare, times, running = [], [0], [], [], []
            for text in texts:
                words = words_of(text.as_py())
                running.append(running_text(words))
                words.append(_TEXT_END)
                n = np.fromiter(map(frequent.get, words, repeat(0)), np.float64, len(words))
                others = Counter(map(words.__getitem__, np.flatnonzero(n == 0).tolist()))
                n = n[n > 0]
                rows.append((len(words), len(n), np.log10(n + 0.5).sum() - len(n) * base_total))
                rare += others.keys()
                times += others.values()
                ends.append(len(rare))
            total, unknown = model.score(running)
            words = pa.StructArray.from_arrays([pa.array(rare, pa.binary()), pa.array(times, pa.int32())], ["word", "times"])
            n_tokens, n_frequent, base = zip(*rows, strict=True) if rows else ((), (), ())
            columns = [pa.array(n_tokens, pa.int64()), pa.array(n_frequent, pa.int64()), pa.array(base, pa.float64()), pa.array(total)]
            columns += [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words), unknown]
            yield pa.StructArray.from_arrays(columns, ["n_tokens", "n_frequent", "base", "score", "words", "grams"])

    scored = docs.select("id", "held_out", score("text").alias("s"))
    scored = stages.store(scored.select(F.monotonically_increasing_id().alias("row"), "id", "held_out", "s.*"), "scored")
    # The stored scores need the model no more: free it in the driver and the workers.
    shared.destroy()
    rare = scored.select("row", F.inline("words")).join(counts, "word", "left")
    base = F.log10(F.coalesce("n", F.lit(0)) + 0.5) - base_total
    rare = rare.groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("n_rare"), F.sum(F.col("times") * base).alias("rare_base")
    )
    others = scored.select("row", F.explode("grams").alias("gram")).join(grams.select("gram", F.col("score").alias("other")), "gram")
    others = others.groupBy("row").agg(F.sum("other").alias("other_score"))
    return scored.drop("words", "grams").join(rare, "row", "left").join(others, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), F.lit(train).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("other_score", F.lit(0.0))).alias("score"),
    )

"""Remove byte strings of a given length that stand in the corpus more than once.

Comparing every string with all others would move each byte many times.
Instead each string names an anchor: among the shorter runs inside it, the one
with the lowest hash. Equal strings name equal anchors, and neighbouring
strings mostly name the same one, so a text has one anchor for every few dozen
bytes. Strings whose anchor stands nowhere else are unique. Where an anchor
repeats with the same surroundings, all its strings repeat.

The rest are at the edges of repeated passages. There, neighbouring strings are
taken in blocks: they can repeat only if the bytes they share do, and all do if
the bytes they cover together do. Only strings of blocks that this leaves open,
one or two at an edge, are counted themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import Stages, broadcast_if_small
from tessera.llm.hashing import run_hashes, sliding_hashes, sums
from tessera.llm.workers import worker_task

#: Bits of an anchor's rank that hold its position in a block; longer texts have several.
_POSITION_BITS = 28
#: Neighbouring strings in a block.
_BLOCK = 10


def _sliding_min(x: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` neighbours: of a block's tail and the next block's head."""
    n = len(x)
    padded = np.full(-(-n // size) * size, np.iinfo(x.dtype).max, x.dtype)
    padded[:n] = x
    blocks = padded.reshape(-1, size)
    heads = np.minimum.accumulate(blocks, axis=1).ravel()
    tails = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(tails[: n - size + 1], heads[size - 1 : n])


def anchors(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """For each anchor: its hash, the hash of all its strings, their first and last start, and its own."""
    inner = length // 2
    if len(text) < length:
        none = np.zeros(0, np.int64)
        return none, none, none, none, none
    total = sums(np.frombuffer(text, np.uint8))
    hashes = sliding_hashes(total, inner)
    low, width = np.uint64((1 << _POSITION_BITS) - 1), length - inner + 1
    chosen = []
    # Blocks overlap, so that each string has all its runs in one.
    for at in range(0, len(hashes) - width + 1, (1 << _POSITION_BITS) - width + 1):
        block = hashes[at : at + (1 << _POSITION_BITS)]
        ranked = (block & ~low) | np.arange(len(block), dtype=np.uint64)
        chosen.append((_sliding_min(ranked, width) & low).astype(np.int64) + at)
    chosen = np.concatenate(chosen)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    last = np.append(first[1:], len(chosen)) - 1
    at = chosen[first]
    # Where the anchor stands among its strings is part of what they are.
    around = run_hashes(total, first, last + length) + (at - first).astype(np.uint64)
    return hashes[at].view(np.int64), around.view(np.int64), first, last, at


def blocks(text: bytes, length: int, first: np.ndarray, last: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """The blocks of the strings from ``first`` to ``last`` around anchors ``at``.

    Blocks are laid out from the anchor, so equal strings lie in blocks of the
    same place. For each: its first and last start here, the hash of the bytes
    that all strings of such a block share, the hash of those that they cover
    together, and whether the text has all of these. Blocks of two anchors can
    cover the same bytes of a text, each with some of the strings, so which
    strings a block has is part of the latter hash.
    """
    total = sums(np.frombuffer(text, np.uint8))
    low = (at - last) // _BLOCK
    counts = (at - first) // _BLOCK - low + 1
    run = np.repeat(np.arange(len(at)), counts)
    number = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts) + low[run]
    final = at[run] - number * _BLOCK
    start = final - _BLOCK + 1
    whole = (start >= 0) & (final + length <= len(text))
    head, tail = np.maximum(start, first[run]), np.minimum(final, last[run])
    cover = run_hashes(total, np.where(whole, start, 0), np.where(whole, final + length, 0))
    cover += ((head - start) * _BLOCK + tail - start).astype(np.uint64)
    shared = run_hashes(total, final, start + length)
    return head, tail, shared.view(np.int64), cover.view(np.int64), whole


def _lists(counts: list[int], columns: dict[str, np.ndarray]) -> pa.ListArray:
    ends = pa.array(np.cumsum([0, *counts]).astype(np.int32))
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(x) for x in columns.values()], list(columns)))


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, kept, n_bytes, n_removed, n_spans)`` for every row of ``docs``.

    Texts are taken as UTF-8 bytes, null as empty. A byte goes if a string of
    ``length`` bytes covers it that also starts elsewhere, in this text or
    another. ``kept`` is the rest, in order, as binary; ``n_spans`` counts the
    removed runs. Repeated rows, also with null ids, count as places of their
    own. Other columns are neither read nor returned.
    """
    stages = Stages(docs.sparkSession, "remove_repeats")
    docs = docs.select(F.col(id_col).alias("given"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    # Rows of the same id and text have the same strings to remove.
    docs = docs.withColumn("id", F.struct("given", F.xxhash64("text").alias("digest")))

    @F.arrow_udf("array<struct<anchor:bigint,around:bigint,first:int,last:int,at:int>>")
    @worker_task()
    def find_anchors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [anchors(x.as_py(), length) for x in batch]
            parts = [np.concatenate(x) for x in zip(*found, strict=True)]
            columns = dict(zip(("anchor", "around"), parts, strict=False))
            columns |= {name: x.astype(np.int32) for name, x in zip(("first", "last", "at"), parts[2:], strict=True)}
            yield _lists([len(x[0]) for x in found], columns)

    @F.arrow_udf("array<struct<first:int,last:int,shared:bigint,cover:bigint,whole:boolean>>")
    @worker_task()
    def find_blocks(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, runs in batches:
            found = []
            for text, some in zip(texts, runs, strict=True):
                first, last, at = (np.array(x) for x in zip(*((r["first"], r["last"], r["at"]) for r in some.as_py()), strict=True))
                found.append(blocks(text.as_py(), length, first, last, at))
            parts = [np.concatenate(x) for x in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 4 + [np.zeros(0, bool)]
            columns = {"first": parts[0].astype(np.int32), "last": parts[1].astype(np.int32), "shared": parts[2], "cover": parts[3], "whole": parts[4]}
            yield _lists([len(x[0]) for x in found], columns)

    @F.arrow_udf("array<struct<pos:int,string:bigint>>")
    @worker_task()
    def strings(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, runs in batches:
            counts, at, hashes = [], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
            for text, some in zip(texts, runs, strict=True):
                every = sliding_hashes(sums(np.frombuffer(text.as_py(), np.uint8)), length)
                pos = np.concatenate([np.arange(r["first"], r["last"] + 1) for r in some.as_py()])
                counts.append(len(pos))
                at.append(pos.astype(np.int32))
                hashes.append(every[pos].view(np.int64))
            yield _lists(counts, {"pos": np.concatenate(at), "string": np.concatenate(hashes)})

    @F.arrow_udf("array<struct<start:int,stop:int>>")
    @worker_task()
    def merge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            counts, starts, stops = [], [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
            for some in batch:
                runs = np.array([(r["first"], r["last"] + length) for r in some.as_py()], np.int32)
                runs = runs[np.argsort(runs[:, 0])]
                reach = np.maximum.accumulate(runs[:, 1])
                new = np.append(True, runs[1:, 0] > reach[:-1])
                counts.append(int(new.sum()))
                starts.append(runs[new, 0])
                stops.append(reach[np.append(new[1:], True)])
            yield _lists(counts, {"start": np.concatenate(starts), "stop": np.concatenate(stops)})

    @F.arrow_udf("binary")
    @worker_task()
    def cut_out(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            kept = []
            for text, some in zip(texts, spans, strict=True):
                data, at, parts = text.as_py(), 0, []
                for span in some.as_py() or ():
                    parts.append(data[at : span["start"]])
                    at = span["stop"]
                kept.append(b"".join([*parts, data[at:]]))
            yield pa.array(kept, pa.binary())

    found = docs.select("id", F.inline(find_anchors("text")))
    repeated = found.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("around") == F.max("around")).alias("same")).filter("n > 1")
    repeated = stages.store(repeated.select("anchor", "same"), "repeated")
    runs = stages.store(found.join(broadcast_if_small(repeated, 2_000_000), "anchor"), "runs")

    # Where the surroundings of an anchor differ, each kind is looked at once, in one text that has it.
    kinds = runs.filter("not same").groupBy("around").agg(F.count("*").alias("n"), F.min(F.struct("id", "first", "last", "at")).alias("run"))
    kinds = stages.store(kinds, "kinds")
    by_doc = kinds.groupBy("run.id").agg(F.collect_list(F.struct("run.first", "run.last", "run.at")).alias("runs"))
    by_doc = broadcast_if_small(stages.store(by_doc, "kinds_by_doc"), 200_000)
    placed = stages.store(docs.join(by_doc, "id").select("id", F.inline(find_blocks("text", "runs"))), "blocks")

    # A block without a whole cover has one that stands nowhere else.
    covers = placed.groupBy("shared", "cover", "whole").agg(F.count("*").alias("n"))
    again = stages.store(covers.filter("whole and n > 1").select("shared", "cover"), "covers")
    blockwise = placed.filter("whole").join(broadcast_if_small(again, 1_000_000), ["shared", "cover"], "left_semi").select("id", "first", "last")
    open_ends = covers.groupBy("shared").agg(F.sum("n").alias("n"), F.max(~F.col("whole") | (F.col("n") == 1)).alias("open"))
    open_ends = stages.store(open_ends.filter("n > 1 and open").select("shared"), "open")
    unsure = placed.join(broadcast_if_small(open_ends, 1_000_000), "shared", "left_semi")
    unsure = stages.store(unsure.groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("runs")), "unsure")
    each = stages.store(docs.join(broadcast_if_small(unsure, 200_000), "id").select("id", F.inline(strings("text", "runs"))), "strings")
    common = stages.store(each.groupBy("string").agg(F.count("*").alias("n")).filter("n > 1").select("string"), "common")
    singly = each.join(broadcast_if_small(common, 2_000_000), "string", "left_semi").select("id", F.col("pos").alias("first"), F.col("pos").alias("last"))

    partly = blockwise.union(singly)
    wholly = runs.join(kinds.filter("n = 1").select("around"), "around", "left_anti").select("id", "first", "last")
    spans = wholly.union(partly).groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    spans = stages.store(spans.select("id", merge("runs").alias("spans")), "spans")
    size = F.octet_length("text").cast("long")
    return (
        docs.join(broadcast_if_small(spans), "id", "left")
        .withColumn("kept", cut_out("text", "spans"))
        .select(
            F.col("given").alias(id_col), "kept", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
            F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"),
        )
    )

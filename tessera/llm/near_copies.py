"""Group near copies by MinHash with one permutation.

One hash of every shingle fills all bins of a signature; an empty bin copies
the first full one in an order of its own. Bands of bins put likely pairs into
common buckets. Within a bucket only a star of links is tried, from its
smallest id to the others. What the stars leave apart is joined on its rarest
shingles, which cannot miss a link. Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.common import Stages, broadcast_if_small
from tessera.llm.components import components
from tessera.llm.hashing import mix, run_hashes, sums
from tessera.llm.workers import worker_task

SHINGLE_WORDS = 5
#: A pair of similarity 0.85 shares no band with a probability of 4e-7, one of 0.8 with 5e-5.
BANDS, BINS_PER_BAND = 25, 5
_BINS = BANDS * BINS_PER_BAND

_draw = np.random.Generator(np.random.PCG64(2))
_ORDERS = np.array([_draw.permutation(_BINS) for _ in range(_BINS)])
_FACTORS = _draw.integers(0, 2**63, max(SHINGLE_WORDS, BINS_PER_BAND), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def shingles(text: str) -> np.ndarray:
    """Sorted hashes of the distinct runs of five words; of all words if there are fewer."""
    data = np.frombuffer(text.encode().lower(), np.uint8)  # lower() of bytes changes A-Z alone
    edges = np.flatnonzero(np.diff(~_SPACE[data], prepend=False, append=False))
    words = run_hashes(sums(data), edges[::2], edges[1::2])
    if not len(words):
        return words
    size = min(SHINGLE_WORDS, len(words))
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total += words[i : i + n] * _FACTORS[i]
    return np.unique(mix(total))


def bands(shingle_hashes: np.ndarray) -> np.ndarray:
    """Hashes of the bands of a non-empty set's signature."""
    bins = ((shingle_hashes >> np.uint64(32)) * np.uint64(_BINS) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))  # sorted: the first of a bin is its minimum
    full = np.zeros(_BINS, bool)
    full[bins[first]] = True
    signature = np.zeros(_BINS, np.uint64)
    signature[full] = shingle_hashes[first]
    empty = np.flatnonzero(~full)
    signature[empty] = signature[_ORDERS[empty, np.argmax(full[_ORDERS[empty]], axis=1)]]
    rows = signature.reshape(BANDS, BINS_PER_BAND) * _FACTORS[:BINS_PER_BAND]
    return mix(rows.sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def _longs(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.uint64), *rows]).view(np.int64)))


_SIGNED = T.StructType().add("n", T.LongType()).add("set", T.BinaryType()).add("bands", T.ArrayType(T.LongType()))


@F.arrow_udf(_SIGNED)
@worker_task()
def _signature(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    from hashlib import md5

    for batch in batches:
        counts, keys, rows = [], [], []
        for text in batch:
            found = shingles(text.as_py() or "")
            counts.append(len(found))
            keys.append(md5(found.tobytes()).digest() if len(found) else None)
            rows.append(bands(found) if len(found) else found)
        yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), _longs(rows)], ["n", "set", "bands"])


@F.arrow_udf(T.ArrayType(T.LongType()))
@worker_task()
def _shingle_sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield _longs([shingles(text.as_py() or "") for text in batch])


def _sets(docs: DataFrame, ids: DataFrame, stages: Stages, name: str) -> DataFrame:
    """Full shingle sets ``(id, set)`` of some documents."""
    ids = stages.store(ids.distinct(), f"{name}-ids")
    found = docs.join(broadcast_if_small(ids), "id", "left_semi").select("id", _shingle_sets("text").alias("set"))
    return stages.store(found, f"{name}-sets")


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int, stages: Stages, name: str) -> DataFrame:
    """Those of ``pairs(a, b)`` whose sets are similar enough."""
    one, other = (sets.select(F.col("id").alias(x), F.col("set").alias(f"set_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    close = 100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)
    return stages.store(pairs.join(one, "a").join(other, "b").filter(close).select("a", "b"), f"{name}-links")


def _prefix_pairs(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of ``nodes(id, label, apart)`` with different labels that may be similar enough.

    With shingles in order of rarity, similar sets share one among the first
    few of both: the larger set may lack ``1 - t`` of its shingles, the smaller
    one ``(1 - t) / (1 + t)``. Copies that each have more changes of their own
    than that never meet, however many there are.
    """
    t = percent / 100
    each = sets.select("id", F.size("set").alias("n"), F.explode("set").alias("shingle"))
    ranked = each.join(each.groupBy("shingle").count(), "shingle").groupBy("id", "n").agg(
        F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("order")
    )
    long = F.col("n") - F.ceil(F.col("n") * t - 1e-9) + 1
    short = F.col("n") - F.ceil(F.col("n") * (2 * t / (1 + t)) - 1e-9) + 1
    first = nodes.join(ranked, "id").select("id", "n", "label", "apart", short.alias("short"), F.posexplode(F.slice("order", F.lit(1), long.cast("int"))))
    first = first.select("id", "n", "label", "apart", "short", "pos", F.col("col.shingle").alias("shingle"))
    # Rows that the stars have joined meet only those left apart, never each other.
    every, apart, joined = first, first.filter("apart"), first.filter("not apart")
    met = _meet(apart, every.filter("pos < short"), t).union(_meet(joined, apart.filter("pos < short"), t))
    return met.distinct()


def _meet(larger: DataFrame, smaller: DataFrame, t: float) -> DataFrame:
    """Pairs that share a shingle, have different labels, and are not ruled out by their sizes and its place."""
    met = larger.alias("x").join(smaller.alias("y"), F.col("x.shingle") == F.col("y.shingle")).filter("x.label <> y.label")
    met = met.filter("x.n > y.n or x.n = y.n and x.id > y.id").filter(f"y.n >= x.n * {t} - 1e-9")
    # From the first shingle they share on, enough must be left to share.
    met = met.filter(f"least(x.n - x.pos, y.n - y.pos) >= (x.n + y.n) * {t / (1 + t)} - 1e-6")
    return met.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))


def near_copies(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for every row of ``docs``.

    A text's set are its distinct runs of five words between ASCII white space,
    with A-Z in lower case; a shorter text is one run. Texts are linked if their
    sets share at least ``percent`` (80 or more) of their union; one without
    words is linked with nothing. ``component_id`` is the smallest id reachable
    over links, and its row is ``kept``. Ids must be unique and not null. Other
    columns are neither read nor returned.
    """
    if percent < 80:
        raise ValueError("the bands are laid out for similarities of 80 percent or more")
    stages = Stages(docs.sparkSession, "near_copies")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = stages.store(docs.select("id", _signature("text").alias("s")).select("id", "s.*"), "signed")

    # Equal sets are one node, named by their smallest id.
    sets = signed.filter("n > 0").groupBy("set").agg(F.min("id").alias("node"), F.count("*").alias("size"))
    repeated = stages.store(sets.filter("size > 1").select("set", "node"), "repeated")
    nodes = signed.filter("n > 0").join(broadcast_if_small(repeated), "set", "left").filter("node is null or node = id")
    placed = nodes.select("id", "n", F.explode("bands").alias("band"))
    buckets = placed.groupBy("band").agg(F.min("id").alias("center"), F.count("*").alias("size")).filter("size > 1")
    buckets = stages.store(buckets.select("band", "center"), "buckets")
    members = stages.store(placed.join(broadcast_if_small(buckets, 1_000_000), "band"), "members")

    # A set of less than 85 percent of another's size cannot be similar to it.
    size = nodes.select(F.col("id").alias("center"), F.col("n").alias("center_n"))
    close = 100 * F.least("n", "center_n") >= percent * F.greatest("n", "center_n")
    stars = members.filter("center <> id").select("center", "id", "n").distinct().join(size, "center").filter(close)
    stars = stages.store(stars.select(F.col("center").alias("a"), F.col("id").alias("b")), "stars")
    sets = _sets(docs, stars.select(F.col("a").alias("id")).union(stars.select("b")), stages, "star")
    links = _confirm(stars, sets, percent, stages, "star")
    labels = stages.store(components(links, stages, "stars"), "star-labels")

    # Members that their bucket's center did not reach are compared with the members of other labels.
    known = broadcast_if_small(labels)
    labelled = members.join(known, F.col("id") == F.col("node"), "left").withColumn("label", F.coalesce("label", "id")).drop("node")
    centers = labelled.filter("id = center").select("band", F.col("label").alias("main"))
    labelled = stages.store(labelled.join(centers, "band").select("band", "id", "label", (F.col("label") != F.col("main")).alias("apart")), "labelled")
    mixed = labelled.filter("apart").select("band").distinct()
    rest = labelled.join(mixed, "band", "left_semi").groupBy("id", "label").agg(F.max("apart").alias("apart"))
    rest = stages.store(rest, "rest")
    sets = _sets(docs, rest.select("id"), stages, "rest")
    pairs = stages.store(_prefix_pairs(rest, sets, percent), "rest-pairs")
    more = _confirm(pairs, sets, percent, stages, "rest")
    joined = stages.store(components(links.union(more), stages, "all"), "labels")

    found = signed.select("id", "n", "set").join(broadcast_if_small(repeated), "set", "left").withColumn("node", F.coalesce("node", "id"))
    component = F.coalesce("label", "node")
    return found.join(broadcast_if_small(joined), "node", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"), (F.col("id") == component).alias("kept")
    )

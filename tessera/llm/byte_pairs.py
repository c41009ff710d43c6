"""Byte-level BPE encoding and decoding as DuckDB queries inside each partition.

Encoding: the words a worker has not met yet start as their bytes. A recursive
query joins the tokens at each position and the next with the merge table and
contracts each word's leftmost pair of the lowest rank until no pair is left.
Decoding joins tokens with the vocabulary and concatenates their bytes in order.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import cached_property
from hashlib import md5
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tessera.llm.pieces import SPLIT_PATTERN, blocks
from tessera.llm.workers import kept, small_batches, worker_task

if TYPE_CHECKING:
    import tiktoken

#: Bytes of words, with their ids, that a worker remembers.
CACHE_BYTES = 50_000_000
#: Longer words would take a round for every byte; the tokenizer library encodes them.
MAX_QUERY_BYTES = 64
_WORDS_AT_ONCE = 10_000
_CHARS_AT_ONCE = 3_000_000
_TOKENS_AT_ONCE = 100_000
#: Bytes of texts encoded and decoded together.
_BATCH_BYTES = 1_000_000
#: What an entry of the cache takes beside its characters and ids.
_ENTRY_BYTES = 200

# The best pair of a word is the one with the lowest merged id, then the leftmost: merged id * 128 + place.
_BEST = """(SELECT min(m.made * 128 + p.place)
   FROM (SELECT unnest(ids) AS a, unnest(ids[2:]) AS b, generate_subscripts(ids, 1) AS place) p
   JOIN merges m ON m.pair = p.a * 4294967296 + p.b)"""
_CONTRACT = f"""
WITH RECURSIVE step(word, ids, best) AS (
  SELECT word, ids, {_BEST} FROM words
  UNION ALL
  SELECT word, ids, {_BEST}
  FROM (SELECT word, ids[:(best & 127) - 1] || [best >> 7] || ids[(best & 127) + 2:] AS ids
        FROM step WHERE best IS NOT NULL)
)
SELECT ids FROM step WHERE best IS NULL ORDER BY word
"""

#: A byte travels as the character of its number: strings can be concatenated in order, blobs cannot.
_DECODE = """
SELECT t.doc, string_agg(v.chars, '' ORDER BY t.pos) AS chars, count(*) AS n
FROM tokens t JOIN vocabulary v USING (id) GROUP BY t.doc ORDER BY t.doc
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class Codec:
    """One worker's encoder and decoder: a DuckDB connection and the ids of words met before."""

    def __init__(self, ranks: dict[bytes, int]):
        import duckdb
        import regex

        self.words = regex.compile(SPLIT_PATTERN)
        self.ranks = ranks
        pairs = [
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        found = np.array(pairs, dtype=np.int64).reshape(-1, 2)
        self.sql = duckdb.connect(config={"threads": 1, "memory_limit": "120MB"})
        self.sql.register("pairs", pa.table({"pair": found[:, 0], "made": found[:, 1]}))
        self.sql.execute("CREATE TABLE merges AS SELECT * FROM pairs")
        chars = [token.decode("latin-1") for token in ranks]
        self.sql.register("entries", pa.table({"id": pa.array(ranks.values(), pa.int32()), "chars": chars}))
        self.sql.execute("CREATE TABLE vocabulary AS SELECT * FROM entries")
        self.sql.unregister("pairs")
        self.sql.unregister("entries")
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    @cached_property
    def library(self) -> tiktoken.Encoding:
        """The tokenizer library's encoder, built when the first long word comes."""
        import tiktoken

        return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    def contract(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, as the bytes of an int32 array."""
        ends = np.cumsum([0, *map(len, words)]).astype(np.int32)
        ids = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        self.sql.register("words", pa.table({"word": np.arange(len(words)), "ids": pa.ListArray.from_arrays(ends, ids)}))
        out = self.sql.sql(_CONTRACT).to_arrow_table()["ids"].combine_chunks()
        self.sql.unregister("words")
        flat = out.flatten().to_numpy().astype(np.int32).tobytes()
        ends = np.cumsum([0, *out.value_lengths().to_pylist()]) * 4
        return [flat[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]

    def learn(self, words: list[str]) -> None:
        """Remember the ids of new words."""
        short = [w for w in words if len(w.encode()) <= MAX_QUERY_BYTES]
        for at in range(0, len(short), _WORDS_AT_ONCE):
            some = short[at : at + _WORDS_AT_ONCE]
            self.known.update(zip(some, self.contract([w.encode() for w in some]), strict=True))
        for word in words:
            if word not in self.known:
                self.known[word] = np.array(self.library.encode_ordinary(word), dtype=np.int32).tobytes()
            self.known_bytes += len(word) + len(self.known[word]) + _ENTRY_BYTES

    def forget(self) -> None:
        """Make room in a full cache: the half that was met first, which has the most frequent words, stays."""
        for word in list(self.known)[len(self.known) // 2 :]:
            self.known_bytes -= len(word) + len(self.known.pop(word)) + _ENTRY_BYTES

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as the bytes of an int32 array.

        All words that are not known yet are encoded together: each query has a fixed cost.
        """
        words = list(map(self.words.findall, texts))
        self.learn(list(set().union(*words).difference(self.known)))
        ids = [b"".join(map(self.known.__getitem__, some)) for some in words]
        while self.known_bytes > CACHE_BYTES:
            self.forget()
        return ids

    def encode_batch(self, batch: pa.Array) -> pa.ListArray:
        """Token ids of a column of texts."""
        ids: list[bytes] = []
        sizes = np.zeros(len(batch) + 1, np.int32)
        for rows, texts in blocks((x.as_py() for x in batch), _CHARS_AT_ONCE):
            found = self.encode(texts)
            np.add.at(sizes, np.array(rows) + 1, [len(x) // 4 for x in found])
            ids.append(b"".join(found))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes, dtype=np.int32)), pa.array(np.frombuffer(b"".join(ids), dtype=np.int32)))

    def concatenate(self, batch: pa.Array) -> list[bytes]:
        """The bytes of each array of token ids, from one query."""
        sizes = batch.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        ids = batch.flatten()
        full = np.flatnonzero(sizes)
        out: list[bytes] = [b""] * len(sizes)
        if len(full):
            self.sql.register("tokens", pa.table({"doc": np.repeat(full, sizes[full]), "pos": np.arange(len(ids)), "id": ids}))
            found = self.sql.sql(_DECODE).to_arrow_table()
            self.sql.unregister("tokens")
            if sum(found["n"].to_pylist()) < len(ids):
                raise ValueError("a token id is not in the vocabulary")
            for doc, data in zip(found["doc"].to_pylist(), found["chars"].to_pylist(), strict=True):
                out[doc] = data.encode("latin-1")
        return out

    def decode_batch(self, batch: pa.Array) -> pa.Array:
        """The bytes of a column of arrays of token ids."""
        ends = np.cumsum(batch.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(ends // _TOKENS_AT_ONCE, prepend=0))
        out: list[bytes] = []
        for a, b in zip([0, *cuts], [*cuts, len(batch)], strict=True):
            out += self.concatenate(batch.slice(a, b - a))
        return pa.array(out, pa.binary())


def _share(spark: SparkSession, ranks: dict[bytes, int]) -> tuple[str, Callable[[], Codec]]:
    """A name for the vocabulary, and this process's codec for it, which later tasks of the worker find filled."""
    name = "byte pairs " + md5(repr(sorted(ranks.items())).encode()).hexdigest()
    shared = spark.sparkContext.broadcast(ranks)
    return name, lambda: kept(name, lambda: Codec(shared.value))


def encode(spark: SparkSession, text: Column, ranks: dict[bytes, int]) -> Column:
    """Token ids of ``text`` as ``array<int>``, as the tiktoken library gives them.

    No special tokens are added or recognized. Null and empty texts give an
    empty array.
    """
    name, codec = _share(spark, ranks)

    @F.arrow_udf("array<int>")
    @worker_task(name)
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(codec().encode_batch, small_batches(batches, _BATCH_BYTES))

    return tokens(text)


def decode(spark: SparkSession, tokens: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that an array of token ids stands for; null and empty arrays give empty bytes.

    An id outside the vocabulary is an error.
    """
    name, codec = _share(spark, ranks)

    @F.arrow_udf("binary")
    @worker_task(name)
    def text_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(codec().decode_batch, batches)

    return text_bytes(tokens)


def round_trip(spark: SparkSession, text: Column, ranks: dict[bytes, int]) -> Column:
    """``struct<ids:array<int>, decoded:binary>``: ``encode`` and ``decode`` by the same worker."""
    name, codec = _share(spark, ranks)

    @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
    @worker_task(name)
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec()
        for batch in small_batches(batches, _BATCH_BYTES):
            ids = own.encode_batch(batch)
            yield pa.StructArray.from_arrays([ids, own.decode_batch(ids)], ["ids", "decoded"])

    return both(text)

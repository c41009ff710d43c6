"""Count the tokens of every document without building them all.

Two tiers of known lengths sit in front of the tokenizer. A compact table of
frequent pre-tokens, taken from the vocabulary itself, goes to every worker
once. What it lacks is encoded by the tokenizer on first sight and remembered
in the worker's own cache. Nothing is shuffled.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from hashlib import md5
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.pieces import MAX_CACHED_CHARS, by_size, cut
from tessera.llm.workers import kept, worker_task

#: Entries a worker remembers before it forgets the half that it met last.
CACHE_ENTRIES = 300_000
_CHARS_AT_ONCE = 1_000_000


def _check(spec: dict) -> None:
    pre = spec.get("pre_tokenizer") or {}
    plain = pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and not pre.get("add_prefix_space")
    if spec.get("normalizer") or not plain:
        raise ValueError("token counts need a byte-level BPE tokenizer without normalizer or prefix space")
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
        raise ValueError("added tokens that take in their surroundings are not supported")


def frequent_lengths(tokenizer_json: str) -> dict[str, int]:
    """Token counts of the pre-tokens that the vocabulary shows to be frequent.

    A vocabulary lists the words its training found most often. Each entry that
    starts with a space is such a word; the key leaves that space out. The
    vocabulary's size bounds the table.
    """
    return {
        token[1:]: 1
        for token in json.loads(tokenizer_json)["model"]["vocab"]
        if len(token) > 1 and token[0] == "Ġ" and token[1:].isascii()
    }


class _Lengths:
    """A worker's known piece lengths, with the tokenizer behind them."""

    def __init__(self, tokenizer_json: str, frequent: dict[str, int]):
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        special = [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.known = dict(frequent)

    def encode(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        if len(self.known) > CACHE_ENTRIES:
            self.known = dict(islice(self.known.items(), CACHE_ENTRIES // 2))
        totals, firsts, owners, rest = [0] * len(texts), [], [], []
        for i, text in enumerate(texts):
            parts = [text]
            if self.special and self.special.search(text):
                parts = self.special.split(text)
                totals[i] = len(parts) - 1
            for part in parts:
                first, *others = cut(part)
                if first:
                    firsts.append(first)
                    owners.append(i)
                rest.append((i, others))
        for i, n in zip(owners, self.encode(firsts), strict=True):
            totals[i] += n
        known = self.known
        missing = list({p for _, others in rest for p in others if p not in known})
        lengths = dict(zip(missing, self.encode([" " + p for p in missing]), strict=True))
        long = {p: lengths[p] for p in missing if len(p) > MAX_CACHED_CHARS}
        known.update(lengths)
        for i, others in rest:
            totals[i] += sum(map(known.__getitem__, others))
        for p in long:
            del known[p]
        return totals


def token_counts(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, n_bytes, n_tokens)`` for every row of ``docs``, in no order.

    Counts equal those of the tokenizer over the whole text, without begin or
    end tokens; special strings inside a text count as the one token they are.
    A null text counts as empty and gives zeros. Repeated rows and null ids
    give a row each. Other columns are neither read nor returned.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    _check(json.loads(tokenizer_json))
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, frequent_lengths(tokenizer_json)))
    name = "token counts " + md5(tokenizer_json.encode()).hexdigest()

    @F.arrow_udf("long")
    @worker_task(name)
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lengths = kept(name, lambda: _Lengths(*shared.value))
        for batch in batches:
            counts: list[int] = []
            for texts in by_size((x.as_py() for x in batch), _CHARS_AT_ONCE):
                counts += lengths.count(texts)
            yield pa.array(counts, pa.int64())

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), count(text).alias("n_tokens")
    )

"""Repeated passages in changing surroundings against brute force, on texts made up for this test."""

from collections import Counter

import numpy as np
import pytest

from tessera.llm.repeats import remove_repeats

_SIZE = 40


def _interlocked():
    """Short pieces in changing order: repeated passages overlap each other inside longer ones that stand once."""
    rng = np.random.default_rng(5)
    pieces = [bytes(rng.integers(97, 123, int(n)).astype(np.uint8)).decode() for n in rng.integers(8, 45, 40)]
    return ["".join(pieces[p] for p in rng.choice(len(pieces), 12)) for _ in range(150)]


def _texts():
    rng = np.random.default_rng(3)
    letters = np.frombuffer(b"abcdefgh \xc3\xa9", np.uint8)

    def noise(n):
        return bytes(rng.choice(letters[:9], n)).decode()

    passages = [noise(n) for n in (30, 41, 45, 60, 75, 120, 300)]
    texts = []
    for _ in range(60):
        parts = [noise(int(rng.integers(0, 50)))]
        for p in rng.choice(len(passages), 2):
            cut = int(rng.integers(0, 15))
            parts += [passages[p][cut:], noise(int(rng.integers(0, 50)))]
        texts.append("".join(parts))
    return [*texts, None, "", "aaaa" * 60, "ab" * 100, texts[0], texts[0]]


@pytest.mark.parametrize("partitions", [1, 5])
@pytest.mark.parametrize("made", [_texts, _interlocked])
def test_every_repeated_string_goes(spark, made, partitions):
    texts = made()
    # Ids repeat and are missing; equal texts are places of their own.
    rows = [(None if i % 9 == 4 else i // 2, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + _SIZE] for d in data for i in range(len(d) - _SIZE + 1))
    want = []
    for (doc_id, _), d in zip(rows, data, strict=True):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - _SIZE + 1):
            gone[i : i + _SIZE] |= seen[d[i : i + _SIZE]] > 1
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        want.append((str(doc_id), kept, len(d), int(gone.sum()), int(np.sum(np.diff(gone.astype(int), prepend=0) == 1))))
    got = [(str(r["doc_id"]), bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in remove_repeats(docs, _SIZE).collect()]
    assert sorted(got) == sorted(want)
    assert sum(w[3] for w in want) > 5000

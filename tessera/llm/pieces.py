"""Cutting a text where byte-level BPE pre-tokenization always cuts it.

The split pattern lets a pre-token start with one space but never hold a space
elsewhere, unless it is white space alone. So every space before a character
that is not white space starts a pre-token, and a text may be cut there before
anything else looks at it. The pieces repeat far more often than texts do,
which makes them good cache keys.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

#: GPT-2's published split pattern.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPACE_RUN = re.compile(r" (?:\s|$)")
_CUT = re.compile(r" (?=\S)")

#: Pieces longer than this are not worth remembering.
MAX_CACHED_CHARS = 64


def cut(text: str) -> list[str]:
    """The first piece as it stands, then the others without their leading space."""
    return _CUT.split(text) if _SPACE_RUN.search(text) else text.split(" ")


def by_size(texts: Iterable[str | None], max_chars: int) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``max_chars`` characters; null becomes empty."""
    group: list[str] = []
    size = 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= max_chars:
            yield group
            group, size = [], 0
    if group:
        yield group


def blocks(texts: Iterable[str | None], max_chars: int) -> Iterator[tuple[list[int], list[str]]]:
    """Texts in lists of about ``max_chars`` characters, with the place of each.

    A longer text is cut where a pre-token starts, so it can come in several
    parts. Null becomes empty.
    """
    rows: list[int] = []
    parts: list[str] = []
    size = 0
    for row, text in enumerate(texts):
        text = text or ""
        at = 0
        while at < len(text) or not text:
            found = _CUT.search(text, at + max_chars)
            end = found.start() if found else len(text)
            rows.append(row)
            parts.append(text[at:end])
            size += end - at
            if size >= max_chars:
                yield rows, parts
                rows, parts, size = [], [], 0
            at = end
            if not text:
                break
    if parts:
        yield rows, parts

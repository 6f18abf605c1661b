"""Hashes of the words of many texts at once, on arrays of bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Texts are hashed in slices of about this many bytes, which bounds the memory of a task.
SLICE_BYTES = 2_000_000
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int, kept: dict = {}) -> np.ndarray:
    if base not in kept or len(kept[base]) < n:
        steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        kept[base] = np.cumprod(steps, dtype=np.uint64)
    return kept[base][:n]


def slices(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive parts of the texts in UTF-8 with the position of their first text."""
    start, part, size = 0, [], 0
    for i, t in enumerate(texts):
        data = (t or "").encode("utf-8")
        if part and size + len(data) > SLICE_BYTES:
            yield start, part
            start, part, size = i, [], 0
        part.append(data)
        size += len(data)
    if part:
        yield start, part


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the position of the text that each word belongs to.

    Words are runs of bytes other than ASCII white space, as ``bytes.split`` gives them. A
    word's hash is a polynomial of its bytes, taken from one running sum over all texts.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    change = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = change[::2], change[1::2]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _powers(_BASE, len(data)), out=total[1:])
    hashes = mix((total[ends] - total[starts]) * _powers(_INVERSE, len(data))[starts])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.searchsorted(text_ends, starts, side="right")


def window_hashes(words: np.ndarray, owner: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of ``length`` words from each word on, and whether they lie in one text."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, bool)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + words[k : k + n]
    return mix(total), owner[:n] == owner[length - 1 :]

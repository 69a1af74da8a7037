"""Words and word shingles of a text as 64-bit hashes, equal on every machine."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str | None) -> np.ndarray:
    """Hash of each word of ``text``, lower-cased and split at white space; none for a null text."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, (text or "").lower().split())), dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """A well-spread one-to-one scrambling of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(words: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of every run of ``width`` words, in order. A shorter text is one run; an empty one has none."""
    width = min(width, len(words))
    if not width:
        return words[:0]
    count = len(words) - width + 1
    total = np.zeros(count, dtype=np.uint64)
    for i in range(width):
        total = total * _STEP + words[i:i + count]
    return mixed(total)

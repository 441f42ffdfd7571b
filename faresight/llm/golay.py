"""Keys that two 64-bit fingerprints share whenever they differ in at most four bits.

The 23-bit Golay code places every 23-bit word within three bits of exactly one
codeword.  Two words that differ in at most two bits have a word between them,
and the codeword nearest to that one lies within four bits of both.  So a
segment's keys are the codewords within four bits of it: one to six of them.

A fingerprint has three segments of 23, 23 and 18 bits.  However up to four
differing bits fall, one of these holds:

* one segment differs in at most two bits and the others in at most one each;
  then the others each have a half without differences;
* one segment is equal and another differs in at most two bits.

Each key therefore joins a codeword of one segment with equal bits of the
others, which leaves chance few ways to make two fingerprints meet.
"""

from __future__ import annotations

from itertools import combinations, permutations

import numpy as np

MAX_BITS = 4
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, which generates the code.
GENERATOR = 0b110001110101
#: First bit and width of each segment.
SEGMENTS = ((0, 23), (23, 23), (46, 18))


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit polynomials by the generator; 0 for codewords."""
    rest = words.astype(np.int64).copy()
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * (GENERATOR << (bit - 11))
    return rest


def _error_table() -> np.ndarray:
    """For each remainder, the up to six patterns of at most four bits that have it; -1 fills up."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(MAX_BITS + 1)
                         for bits in combinations(range(23), n)])
    rest = _remainders(patterns)
    order = np.argsort(rest, kind="stable")
    rest, patterns = rest[order], patterns[order]
    column = np.arange(len(rest)) - np.searchsorted(rest, rest)
    table = np.full((2048, column.max() + 1), -1)
    table[rest, column] = patterns
    return table


ERRORS = _error_table()


def codewords(words: np.ndarray) -> np.ndarray:
    """Indices of the codewords within four bits of each 23-bit word, one row a word, -1 for none."""
    errors = ERRORS[_remainders(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> 11)


def fingerprint_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, key)`` for every key of every fingerprint (unsigned 64-bit)."""
    segments = [((prints >> np.uint64(start)) & np.uint64((1 << width) - 1)).astype(np.int64)
                for start, width in SEGMENTS]
    near = [codewords(s) for s in segments]
    halves = []
    for s, (_, width) in zip(segments, SEGMENTS):
        low = (width + 1) // 2
        halves.append((s & ((1 << low) - 1), s >> low))
    kinds = []
    for i in range(3):
        j, k = (x for x in range(3) if x != i)
        kinds += [(near[i], halves[j][a] << 12 | halves[k][b]) for a in (0, 1) for b in (0, 1)]
    kinds += [(near[i], segments[j]) for i, j in permutations(range(3), 2)]
    rows, keys = [], []
    for kind, (words, equal) in enumerate(kinds):
        row, column = np.nonzero(words >= 0)
        rows.append(row)
        # 12 bits of codeword, 5 of kind, up to 24 of equal bits.
        keys.append(words[row, column] | kind << 12 | equal[row] << 17)
    return np.concatenate(rows), np.concatenate(keys)

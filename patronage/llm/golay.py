"""Keys from the binary (23, 12) Golay code that survive a flipped bit.

The code's 4096 words lie so that each 23-bit value is within three bits of exactly one
of them. A value's own key is the index of that codeword; its probe keys are the indices
for the value and for each value one bit away. So for any two values that differ in at
most one bit, the own key of one is among the probe keys of the other.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np

BITS = 23
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, which generates the code.
GENERATOR = 0b110001110101


def _remainder(value: int) -> int:
    for bit in range(BITS - 1, 10, -1):
        if value >> bit & 1:
            value ^= GENERATOR << (bit - 11)
    return value


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainder of each single bit, and the error pattern (three bits at most) of each remainder."""
    single = np.array([_remainder(1 << b) for b in range(BITS)], np.int32)
    errors = np.zeros(1 << 11, np.int32)
    for weight in (1, 2, 3):
        for bits in combinations(range(BITS), weight):
            errors[np.bitwise_xor.reduce(single[list(bits)])] = sum(1 << b for b in bits)
    return single, errors


def remainders(values: np.ndarray) -> np.ndarray:
    single, _ = _tables()
    out = np.zeros(len(values), np.int32)
    for b in range(BITS):
        out ^= np.where(values >> b & 1, single[b], 0).astype(np.int32)
    return out


def own_keys(values: np.ndarray) -> np.ndarray:
    """Index (0 to 4095) of the codeword nearest to each 23-bit value."""
    _, errors = _tables()
    return (values ^ errors[remainders(values)]) >> 11


def probe_keys(values: np.ndarray) -> np.ndarray:
    """A row of 24 codeword indices per value: its own, and those of the values one bit away (with repeats)."""
    single, errors = _tables()
    own = remainders(values)
    keys = [(values ^ errors[own]) >> 11]
    for b in range(BITS):
        keys.append(((values ^ (1 << b)) ^ errors[own ^ single[b]]) >> 11)
    return np.stack(keys, axis=1)

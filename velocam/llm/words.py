"""Words of texts as 64-bit hashes, the form in which the operators compare them.

Whole batches of texts are hashed at once with array operations: a word's
hash is a polynomial of its bytes, taken as the difference of two running
sums, so no word becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd

# Stands for "between words" after translation; no UTF-8 text contains it.
GAP = 255


def _table(is_gap) -> bytes:
    return bytes(GAP if c < 128 and is_gap(c) else c + 32 if 65 <= c <= 90 else c for c in range(256))


# Both tables lower-case A-Z. Words are runs of letters, digits and non-ASCII
# characters with the first, and runs of anything but white space with the second.
ALPHANUMERIC = _table(lambda c: not chr(c).isalnum())
SPACED = _table(lambda c: c == 32 or 9 <= c <= 13)

_CHUNK = 1 << 19
_BYTE_VALUES = np.random.default_rng(20230201).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C13
_powers: dict[int, np.ndarray] = {}


def _power(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0, 1, ... modulo 2 to the 64."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, _CHUNK), base, dtype=np.uint64)
        known[0] = 1
        known = _powers[base] = np.multiply.accumulate(known)
    return known[:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a hash."""
    values = values ^ (values >> np.uint64(31))
    values *= np.uint64(0x7FB5D329728EA185)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x81DADEF4BC2DD44D)
    values ^= values >> np.uint64(33)
    return values


def word_hashes(texts: Sequence[str | None], table: bytes = ALPHANUMERIC) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words start.

    The second array has one entry more than there are texts. NULL and
    empty texts have no words.
    """
    encoded = [text.encode("utf-8", "replace") if text else b"" for text in texts]
    data = bytes([GAP]).join([*encoded, b""]).translate(table)
    buffer = np.frombuffer(data, dtype=np.uint8)
    hashes, places, begin = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    while begin < len(buffer):
        # Cut behind a gap, so that no word is split.
        end = data.find(bytes([GAP]), min(begin + _CHUNK, len(data)) - 1) + 1 or len(data)
        part = buffer[begin:end]
        edges = np.flatnonzero(np.diff(part != GAP, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[part] * _power(_BASE, len(part)), out=sums[1:])
        hashes.append(mixed((sums[ends] - sums[starts]) * _power(pow(_BASE, -1, 2**64), len(part))[starts]))
        places.append(starts + begin)
        begin = end
    firsts = np.cumsum([0, *(len(e) + 1 for e in encoded)])
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), firsts)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` successive words."""
    count = len(words) - width + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    out = words[:count]
    for k in range(1, width):
        out = mixed(out) + words[k : k + count]
    return mixed(out)


def slices(frames: Iterable[pd.DataFrame], column: str = "text", characters: int = 1_000_000) -> Iterator[pd.DataFrame]:
    """Cut batches into runs of rows whose texts hold about ``characters`` in all.

    A run has one row at least, so a single very long text stays whole.
    """
    for frame in frames:
        if len(frame):
            sizes = frame[column].str.len().fillna(0).to_numpy(dtype=np.int64)
            starts = np.flatnonzero(np.diff(np.cumsum(sizes) // characters, prepend=-1))
            for a, b in zip(starts, [*starts[1:], len(frame)], strict=True):
                yield frame.iloc[a:b]

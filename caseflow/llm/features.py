"""Vectorised text features for Arrow batches: word hashes, shingle sets and
MinHash signatures.

A word is a run of letters and digits after lower-casing; in scripts that put no
blanks between words, each character is one. A text with fewer words than a shingle takes
forms one shingle of all its words; a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS_PER_SHINGLE = 5
#: Texts are hashed together up to this many bytes, which bounds the arrays in memory.
CHUNK_BYTES = 1 << 20

#: Shingles of a text that MinHash takes together.
LANES = 16

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
_IN_WORD = np.zeros(256, bool)
for _first, _last in ((48, 57), (65, 90), (97, 122), (128, 255)):
    _IN_WORD[_first : _last + 1] = True


#: Ranges of code points beyond ASCII that are no letters: signs, punctuation, symbols and pictures.
SIGNS = ((0x80, 0xA9), (0xAB, 0xB4), (0xB6, 0xB9), (0xBB, 0xBF), (0x2000, 0x2BFF), (0x2E00, 0x2FFF), (0x3000, 0x3004), (0x3008, 0x3020), (0xFE10, 0xFE6F), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20), (0x1F000, 0x1FAFF))
#: Ranges of scripts without blanks: Thai, Lao, Myanmar, Khmer, and those of Chinese and Japanese.
UNSPACED = ((0xE01, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3021, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))
#: By lead byte, the bytes of a character in UTF-8.
_WIDTH = np.select([np.arange(256) >= 0xF0, np.arange(256) >= 0xE0, np.arange(256) >= 0xC0], [4, 3, 2], 1)


def _in_ranges(points: np.ndarray, ranges: tuple[tuple[int, int], ...]) -> np.ndarray:
    """Which code points lie in one of the ranges, which are in order."""
    return np.searchsorted([a for a, _ in ranges], points, "right") > np.searchsorted([b for _, b in ranges], points, "left")


def word_edges(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of lower-case UTF-8 text begin and end. The text must end in a blank."""
    inside, begins = _IN_WORD.take(data), np.zeros(len(data), bool)
    lead = np.flatnonzero(data >= 0xC0)
    # A character cut off at the end of the data has no whole code point.
    lead = lead[lead + _WIDTH[data[lead]] < len(data)]
    if len(lead):
        width = _WIDTH[data[lead]]
        point = (data[lead] & (0x7F >> width)).astype(np.int64)
        for k in (1, 2, 3):
            point = np.where(width > k, point << 6 | data[np.minimum(lead + k, len(data) - 1)] & 0x3F, point)
        sign, alone = _in_ranges(point, SIGNS), _in_ranges(point, UNSPACED)
        for k in range(4):
            inside[lead[sign & (width > k)] + k] = False
        begins[lead[alone]] = True
        begins[lead[alone] + width[alone]] = True
    before = np.concatenate(([False], inside[:-1]))
    return np.flatnonzero(inside & (~before | begins)), np.flatnonzero(before & (~inside | begins))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least n of each."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, CHUNK_BYTES + 4096)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for name, base in (("up", _BASE), ("down", inverse)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end) of data, equal for equal bytes."""
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    # In place, as each further array of this size costs as much as the sum.
    part = total[1:]
    part[:] = data
    part += np.uint64(1)
    part *= up[: len(data)]
    np.cumsum(part, out=part)
    return mix((total[end] - total[start]) * down[start])


@dataclass
class Words:
    """The words of several texts: hashes in reading order and, per text, where its words begin and end."""

    hashes: np.ndarray
    first: np.ndarray
    last: np.ndarray


def chunks(texts: list[str | None]) -> Iterator[tuple[int, int, list[bytes]]]:
    """Split texts into runs [i, j) of about CHUNK_BYTES, lower-cased and encoded; one long text stays whole."""
    begin, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append((text or "").lower().encode("utf-8", "replace"))
        size += len(held[-1])
        if size >= CHUNK_BYTES:
            yield begin, i + 1, held
            begin, held, size = i + 1, [], 0
    if held:
        yield begin, len(texts), held


def words(encoded: list[bytes]) -> Words:
    data = np.frombuffer(b" ".join(encoded) + b" ", np.uint8)
    start, end = word_edges(data)
    text_end = np.cumsum([len(x) + 1 for x in encoded])
    last = np.searchsorted(start, text_end)
    first = np.concatenate(([0], last[:-1])).astype(last.dtype)
    return Words(span_hashes(data, start, end), first, last)


def windows(found: Words, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every n consecutive words of a text, the window's first word, and the text's number."""
    h, count = found.hashes, len(found.hashes)
    per_text = found.last - found.first
    owner = np.repeat(np.arange(len(per_text)), per_text)
    rolled = np.zeros(max(count - n + 1, 0), np.uint64)
    for k in range(n):
        rolled = rolled * _STEP + h[k : k + len(rolled)]
    at = np.arange(len(rolled))
    whole = owner[: len(rolled)] == owner[n - 1 :] if len(rolled) else np.zeros(0, bool)
    return mix(rolled[whole]), at[whole], owner[: len(rolled)][whole]


def word_shingles(encoded: list[bytes], n: int = WORDS_PER_SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of the texts, grouped by text, and each text's number of shingles (repeats included)."""
    found = words(encoded)
    hashes, _, owner = windows(found, n)
    per_text = found.last - found.first
    counts = np.maximum(per_text - n + 1, 0)
    short = np.flatnonzero((per_text > 0) & (per_text < n))
    if len(short):
        extra = np.array([_fold(found.hashes[found.first[i] : found.last[i]]) for i in short], np.uint64)
        hashes = np.insert(hashes, np.searchsorted(owner, short), extra)
        counts[short] = 1
    return hashes, counts


def _fold(hashes: np.ndarray) -> np.uint64:
    out = np.zeros(1, np.uint64)
    for h in hashes:
        out = out * _STEP + h
    return mix(out + np.uint64(len(hashes)))[0]


def char_shingles(texts: list[str], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every n consecutive characters of each text, grouped by text, and their number; a shorter text is one shingle."""
    size = np.array([len(x) for x in texts], np.int64)
    data = np.frombuffer(("".join(texts) + " " * n).encode("utf-32-le", "surrogatepass"), np.uint32)
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint32(1)) * up[: len(data)], out=total[1:])
    end = np.cumsum(size)
    start = end - size
    rolled = (total[n:-1] - total[: -n - 1]) * down[: len(data) - n]
    # The last n - 1 places of a text begin no full shingle; a short text keeps its first place.
    whole = np.ones(len(rolled), bool)
    filled = size > 0
    for k in range(n - 1):
        whole[np.maximum(end - 1 - k, start)[filled]] = False
    short = np.flatnonzero(filled & (size < n))
    rolled[start[short]] = (total[end[short]] - total[start[short]]) * down[start[short]]
    whole[start[filled]] = True
    rolled = rolled[whole]
    return (rolled ^ (rolled >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9), np.where(filled, np.maximum(size - n + 1, 1), 0)


def ramp(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... within each run of the given lengths."""
    return np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)


def packed_sets(hashes: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """The different hashes of each text in ascending order, as bytes. Sorts ``hashes``, which are grouped by text, in place."""
    end = np.cumsum(counts)
    begin = end - counts
    for i, j in zip(begin.tolist(), end.tolist()):
        hashes[i:j].sort()
    new = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=new[1:])
    new[begin[counts > 0]] = True
    kept = np.concatenate(([0], np.cumsum(new))) * hashes.itemsize
    data = hashes[new].tobytes()
    return [data[i:j] for i, j in zip(kept[begin].tolist(), kept[end].tolist())]


def minhash(hashes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """A (texts, size) table of MinHash values; rows of texts without shingles are zero."""
    out = np.zeros((len(counts), size), np.uint32)
    full = np.flatnonzero(counts)
    if len(full):
        # Shingles are laid out in columns of LANES, the last one of a text filled up by
        # repeats, so that most of the minimum is taken across whole rows at once.
        count = counts[full]
        columns = -(-count // LANES)
        place = np.minimum(ramp(columns * LANES), np.repeat(count - 1, columns * LANES))
        place += np.repeat((np.cumsum(counts) - counts)[full], columns * LANES)
        x = np.ascontiguousarray((hashes >> np.uint64(32)).astype(np.uint32)[place].reshape(-1, LANES).T)
        begin = np.cumsum(columns) - columns
        rng = np.random.default_rng(20_01)
        held = np.empty_like(x)
        for k in range(size):
            np.multiply(x, np.uint32(rng.integers(1 << 31) * 2 + 1), out=held)
            out[full, k] = np.minimum.reduceat(held.min(axis=0), begin)
    return out


def band_keys(signatures: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A (texts, bands) table of 64-bit keys; two texts share key b when band b of their signatures is equal."""
    keys = np.zeros((len(signatures), bands), np.uint64)
    for b in range(bands):
        key = np.full(len(signatures), b + 1, np.uint64)
        for r in range(rows):
            key = key * _STEP + signatures[:, b * rows + r]
        keys[:, b] = mix(key)
    return keys.view(np.int64)


def packed_bands(signatures: np.ndarray) -> np.ndarray:
    """Keys of bands of four values, made of the low 16 bits of each, so that they hold the signature as well."""
    return signatures.astype(np.uint16).view(np.int64)


def low_bytes(bands: str, count: int) -> Column:
    """The lowest byte of every value in a column of ``count`` ``packed_bands``, four to an integer."""

    def squeezed(band: Column) -> Column:
        parts = [F.shiftright(band, 8 * k).bitwiseAND(F.lit(0xFF << 8 * k)) for k in range(4)]
        whole = parts[0].bitwiseOR(parts[1]).bitwiseOR(parts[2]).bitwiseOR(parts[3])
        # Shifted up and back, the value gets the sign that an integer with these bits has.
        return F.shiftright(F.shiftleft(whole, 32), 32).cast("int")

    # Written out, this is compiled; a transform of the array would not be.
    return F.array(*(squeezed(F.get(F.col(bands), F.lit(k))) for k in range(count)))

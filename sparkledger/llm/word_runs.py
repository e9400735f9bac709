"""Checksums of all short runs of words in a column of texts.

Texts stay in one Arrow buffer and every step works on all its words at once.
CRC-32 is linear, so a run's checksum follows from that of its beginning,
moved on by the next word's length, and the next word's own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MAX_RUN = 3
# Bytes of text that are worked on at once; a longer text is taken whole.
CHUNK_BYTES = 1 << 19
ALL_ONES = np.uint32(0xFFFFFFFF)
# Words up to this length are hashed together, byte position by byte position.
SHORT = 64

_byte = np.arange(256, dtype=np.uint32)
# A-Z become a-z; digits, a-z and every byte of a character beyond ASCII belong to words.
LOWER = np.where((_byte >= 65) & (_byte <= 90), _byte + 32, _byte).astype(np.uint8)
IN_WORD = (_byte >= 128) | ((_byte >= 48) & (_byte <= 57)) | ((LOWER >= 97) & (LOWER <= 122))


def _byte_table() -> np.ndarray:
    """The register after one zero byte, for each value of its lowest byte."""
    table = _byte.copy()
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


AFTER_BYTE = _byte_table()


def _step(register: np.ndarray, byte) -> np.ndarray:
    return AFTER_BYTE[(register ^ byte) & 255] ^ (register >> 8)


def _apply(table: np.ndarray, register: np.ndarray) -> np.ndarray:
    """``register`` moved on by the linear map that ``table`` holds for each of its four bytes."""
    return table[0][register & 255] ^ table[1][(register >> 8) & 255] ^ table[2][(register >> 16) & 255] ^ table[3][register >> 24]


def _zero_byte_tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """Maps for 0 to ``SHORT - 1`` zero bytes, and for ``SHORT`` times each power of two."""
    first = np.stack([_byte << np.uint32(8 * k) for k in range(4)])
    few = [first]
    for _ in range(SHORT - 1):
        few.append(_step(few[-1], np.uint32(0)))
    many = [_step(few[-1], np.uint32(0))]
    for _ in range(40):
        many.append(np.stack([_apply(many[-1], part) for part in many[-1]]))
    return np.stack(few), many


FEW_ZEROS, MANY_ZEROS = _zero_byte_tables()


def _advance(register: np.ndarray, n: np.ndarray) -> np.ndarray:
    """``register`` after ``n`` zero bytes, for each pair."""
    few = n % SHORT * 1024
    flat = FEW_ZEROS.ravel()
    out = flat[few + (register & 255)]
    for k in (1, 2, 3):
        out ^= flat[few + (256 * k) + ((register >> np.uint32(8 * k)) & 255)]
    rest = n // SHORT
    for table in MANY_ZEROS:
        if not rest.any():
            break
        odd = np.flatnonzero(rest & 1)
        out[odd] = _apply(table, out[odd])
        rest = rest >> 1
    return out


def _word_registers(raw: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Each word's bytes run through a register that begins at zero."""
    out = np.zeros(len(start), np.uint32)
    order = np.argsort(-np.minimum(length, SHORT + 1).astype(np.int16), kind="stable")
    at, sizes = start[order], length[order]
    long = int((sizes > SHORT).sum())
    register = np.zeros(len(start), np.uint32)
    for k in range(int(sizes[long]) if long < len(sizes) else 0):
        active = slice(long, int(np.searchsorted(-sizes[long:], -k, "left")) + long)
        register[active] = _step(register[active], raw[at[active] + k])
    if long:
        whole = np.array([zlib.crc32(raw[a : a + n]) for a, n in zip(at[:long], sizes[:long])], np.uint32)
        register[:long] = whole ^ ALL_ONES ^ _advance(np.full(long, ALL_ONES), sizes[:long])
    out[order] = register
    return out


def run_checksums(texts: pa.Array, max_run: int = MAX_RUN) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Unsigned CRC-32 of all runs of 1 to ``max_run`` words, their words joined by one space.

    Yields, for one stretch of texts after another, the stretch, each text's
    number of words, and for each run its text's place in the stretch and its
    checksum.  A null text has no words.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    everything = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, "right")) - 1)
        raw = LOWER[everything[bounds[first] : bounds[last]]]
        cuts = bounds[first : last + 1] - bounds[first]
        inside = IN_WORD[raw]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = cuts[(cuts > 0) & (cuts < len(raw))]
        begins[edges], ends[edges - 1] = inside[edges], inside[edges - 1]
        start = np.flatnonzero(begins)
        length = np.flatnonzero(ends) + 1 - start
        n_words = np.diff(np.searchsorted(start, cuts))
        text = np.repeat(np.arange(last - first), n_words)
        word = _word_registers(raw, start, length)
        runs, owners = [], []
        so_far = word ^ _advance(np.full(len(word), ALL_ONES), length)
        for k in range(max_run):
            if k:
                same = text[k:] == text[: len(text) - k]
                so_far = _advance(_step(so_far[: len(word) - k], np.uint32(32)), length[k:]) ^ word[k:]
                runs.append((so_far ^ ALL_ONES)[same])
                owners.append(text[k:][same])
            else:
                runs.append(so_far ^ ALL_ONES)
                owners.append(text)
        yield slice(first, last), n_words, np.concatenate(owners), np.concatenate(runs)
        first = last

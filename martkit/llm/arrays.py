"""Whole Arrow batches of text as flat NumPy arrays: words, their hashes and word windows.

A word is a run of bytes other than space and the control characters 0x09-0x0D. All
functions work on the UTF-8 bytes of many texts at once, so nothing loops over words.
"""

from __future__ import annotations

import ctypes
import sys
import types
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
WORKER_STATE = "martkit_worker_state"

_SEPARATORS = np.zeros(256, bool)
_SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True

# Hashes must agree between tasks, so their random constants come from fixed seeds.
_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[_SEPARATORS] = 0
_LOWERED = _BYTE.copy()
_LOWERED[65:91] = _BYTE[97:123]
_BARE = _LOWERED.copy()  # punctuation adds nothing to a word's hash
_BARE[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 0
_BASE = 0x9E3779B97F4A7C15
_STEP = 1 << 15  # the tables of powers travel with every job, so they are kept small


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


POWERS = _powers(_BASE, _STEP)
_DOWN = _powers(pow(_BASE, -1, 2**64), _STEP)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each text begins (one more entry than texts)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def give_back_memory() -> None:
    """Return memory that is no longer used to the system.

    Python workers outlive their tasks and would keep it while other stages run. Where the C
    library has no ``malloc_trim``, only Arrow's own memory is returned.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def worker_state(name: str, make):
    """Something that a Python worker keeps between tasks; the functions of a job don't.

    It is dropped as soon as the worker reads texts for another purpose, see ``text_slices``.
    """
    module = sys.modules.setdefault(WORKER_STATE, types.ModuleType(WORKER_STATE))
    if not hasattr(module, name):
        setattr(module, name, make())
    return getattr(module, name)


def _drop_worker_state(keeps: str | None) -> None:
    state = vars(sys.modules.get(WORKER_STATE, types.ModuleType(WORKER_STATE)))
    for name in [n for n in state if n != keeps and not n.startswith("__")]:
        del state[name]


def text_slices(batches, text: str = "text", limit: int = SLICE_BYTES,
                keeps: str | None = None) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``limit`` bytes of text, one row at least.

    ``keeps`` names the ``worker_state`` that the caller uses. What earlier tasks kept under other
    names would only take memory from this one, so it is dropped.
    """
    _drop_worker_state(keeps)
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = flat_text(batch.column(text))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last
        give_back_memory()


def word_bounds(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in ``data``, and the number of the first word of each text."""
    inside = np.concatenate(([False], ~_SEPARATORS[data], [False]))
    change = inside[1:] != inside[:-1]
    starts = change & inside[1:]
    ends = change & inside[:-1]
    for cut in at[1:-1]:  # texts lie side by side: a word ends where its text does
        if inside[cut] and inside[cut + 1]:
            starts[cut] = ends[cut] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, at)


def word_hashes(data: np.ndarray, starts: np.ndarray, lower: bool = False,
                bare: bool = False) -> np.ndarray:
    """A 64-bit hash of every word.

    With ``lower``, the letters A-Z count as a-z; with ``bare``, ASCII punctuation doesn't
    count either.
    """
    table, out, first = (_BARE if bare else _LOWERED if lower else _BYTE), np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        begin = starts[first]
        last = int(np.searchsorted(starts, begin + _STEP, "right")) - 1
        end = starts[last] if last > first and last < len(starts) - 1 else None
        if end is None:  # the last words, or one word that is longer than a step
            last = len(starts) if len(data) - begin <= _STEP else max(last, first + 1)
            end = len(data) if last == len(starts) else starts[last]
        if end - begin > _STEP:
            out[first] = _long_word(table[data[begin:end]])
        else:
            own = starts[first:last] - begin
            value = table[data[begin:end]] * POWERS[:end - begin]
            out[first:last] = np.add.reduceat(value, own) * _DOWN[own]
        first = last
    return mixed(out)


def _long_word(value: np.ndarray) -> np.uint64:
    """The same sum as for other words, a step at a time."""
    total, scale = 0, 1
    for k in range(0, len(value), _STEP):
        part = value[k:k + _STEP]
        total += int(np.add.reduce(part * POWERS[:len(part)])) * scale
        scale = scale * pow(_BASE, _STEP, 2**64) % 2**64
    return np.uint64(total % 2**64)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words, across text boundaries too."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = words[:n].copy()
    for k in range(1, size):
        total *= np.uint64(0xC2B2AE3D27D4EB4F)
        total += words[k:k + n]
    return mixed(total)


def joined(pieces: list[np.ndarray], dtype) -> np.ndarray:
    return np.concatenate(pieces) if pieces else np.zeros(0, dtype)


def runs(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin in sorted rows, and the number of rows at the end."""
    n = len(keys[0])
    if not n:
        return np.zeros(1, np.int64)
    new = np.zeros(n, bool)
    new[0] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.append(np.flatnonzero(new), n)


def whole_groups(batches, keys: list[str]) -> Iterator[pa.Table]:
    """Tables of whole groups from rows sorted by ``keys``: no group is cut between two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = [batch.column(k)[-1] for k in keys]
        begin = batch.num_rows
        same = np.ones(batch.num_rows, bool)
        for k, value in zip(keys, last):
            same &= batch.column(k).to_numpy(zero_copy_only=False) == value.as_py()
        begin = batch.num_rows - int(same.sum())
        if begin:
            yield pa.Table.from_batches([*held, batch.slice(0, begin)])
            held = []
            give_back_memory()
        elif held and any(held[-1].column(k)[-1] != value for k, value in zip(keys, last)):
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(begin))
    if held:
        yield pa.Table.from_batches(held)
        held = []
    give_back_memory()

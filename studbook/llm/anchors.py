"""Content-defined anchors for matching identical byte windows without shuffling their contents.

A window's anchor is its minimizer: the minimum hash of its n-grams (Roberts et al., 2004).
Identical windows have the same anchor regardless of position. Adjacent windows usually share an
anchor too, so one anchor represents a whole run of windows.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from studbook.llm.suffix_array import GRAM_BYTES, pack_ngrams

_BLOCK_WINDOWS = 1 << 15
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor, stored as parallel arrays."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray
    """Whether the anchor occurs more than once in the run, so its windows may be duplicates."""


def iter_anchor_runs(
    texts: list[bytes], window: int, ngram_size: int
) -> Iterator[AnchorRuns]:
    """Yield anchor runs covering all windows, one block at a time. Windows never span texts.

    If ``ngram_size`` equals ``window``, each window is its own run.
    """
    data = b"".join(texts)
    offsets = np.cumsum([0, *map(len, texts)])
    boundaries = np.unique(np.concatenate([offsets, offsets - window + 1]))
    for block_start in range(0, len(data) - window + 1, _BLOCK_WINDOWS):
        hashes = _hash_ngrams(
            data[block_start : block_start + _BLOCK_WINDOWS + window - 1], ngram_size
        )
        minimizers = _widen_windows(hashes, 1, window - ngram_size + 1, np.minimum)

        is_run_start = np.concatenate(
            [[True], (minimizers[1:] != minimizers[:-1]) | (ngram_size == window)]
        )
        low, high = np.searchsorted(
            boundaries, [block_start, block_start + len(minimizers)]
        )
        is_run_start[boundaries[low:high] - block_start] = True
        starts = np.flatnonzero(is_run_start)
        # If the anchor is a window's first n-gram and the run continues, it must occur again.
        anchor_recurs = (hashes[: len(minimizers)] == minimizers) & np.append(
            ~is_run_start[1:], False
        )

        text_indices = np.searchsorted(offsets, block_start + starts, "right") - 1
        in_bounds = block_start + starts + window <= offsets[text_indices + 1]
        runs = AnchorRuns(
            text=text_indices,
            start=block_start + starts - offsets[text_indices],
            windows=np.diff(starts, append=len(minimizers)),
            anchor=minimizers[starts].view(np.int64),
            recurs=np.logical_or.reduceat(anchor_recurs, starts),
        )
        yield AnchorRuns(*(values[in_bounds] for values in runs))


def _hash_ngrams(data: bytes, ngram_size: int) -> np.ndarray:
    packed_size = min(ngram_size, GRAM_BYTES)
    hashes = _widen_windows(
        pack_ngrams(data, packed_size),
        packed_size,
        ngram_size,
        lambda a, b: _mix_bits(a) + b,
    )
    return _mix_bits(hashes) * _ODD_MULTIPLIER


def _mix_bits(values: np.ndarray) -> np.ndarray:
    product = values * _ODD_MULTIPLIER
    return product ^ (product >> np.uint64(29))


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values

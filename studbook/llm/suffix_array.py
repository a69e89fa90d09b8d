"""Depth-limited suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007).

Suffixes are first bucketed by their leading n-gram, and each is assigned a pointer to its bucket.
A bucket is then refined by sorting its suffixes on the pointers of the suffixes at a given offset.
Pointers are updated in place and reused by the next pass, so each pass can double the sorted prefix
length. Singleton buckets are fully sorted and are skipped in later passes.
"""

import numpy as np

GRAM_BYTES = 8


def sort_suffixes(text: bytes, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array sorted on the first ``depth`` bytes, and the bucket pointers.

    A suffix's pointer is the first index of its bucket. For suffixes of at least ``depth`` bytes,
    comparing pointers is equivalent to comparing those bytes.
    """
    ngram_size = min(GRAM_BYTES, depth)
    ngrams = pack_ngrams(text + bytes(ngram_size - 1), ngram_size)
    suffixes = np.argsort(ngrams)
    pointers = np.full(len(text) + depth, -1)

    def refine_buckets(
        indices: np.ndarray, sorted_keys: np.ndarray, sorted_depth: int
    ) -> None:
        is_boundary = np.concatenate(
            [[True], sorted_keys[1:] != sorted_keys[:-1], [True]]
        )
        pointers[suffixes[indices]] = np.maximum.accumulate(indices * is_boundary[:-1])
        indices = indices[~(is_boundary[:-1] & is_boundary[1:])]
        if len(indices) and sorted_depth < depth:
            offset = min(sorted_depth, depth - sorted_depth)
            members = suffixes[indices]
            keys = pointers[members] * len(pointers) + pointers[members + offset]
            order = np.argsort(keys, kind="stable")
            suffixes[indices] = members[order]
            refine_buckets(indices, keys[order], sorted_depth + offset)

    if text:
        refine_buckets(np.arange(len(text)), ngrams[suffixes], ngram_size)
    return suffixes, pointers[: len(text)]


def pack_ngrams(text: bytes, ngram_size: int) -> np.ndarray:
    """Pack each n-gram of ``ngram_size`` bytes (at most eight) into an order-preserving integer."""
    words = np.ndarray(
        len(text) - ngram_size + 1, ">u8", text + bytes(GRAM_BYTES), strides=1
    )
    return words.astype(np.uint64) >> np.uint64(8 * (GRAM_BYTES - ngram_size))

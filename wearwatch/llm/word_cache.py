"""Cache tokenizer results per word, since most words repeat."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A lookup with cache misses copies the cache, so callers should batch about this many bytes of text per lookup.
LOOKUP_BYTES = 3 * 2**20

_NEW_WORDS_PER_BATCH = 4096


class WordCache:
    """An Arrow-backed cache of ``compute`` results per distinct word. Caching never changes a result.

    Lookups use a sorted hash index. Once the words exceed ``max_bytes``, the least frequently used half is evicted.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], Sequence],
        kind: pa.DataType,
        max_bytes: int = 12 * 2**20,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._results = pa.array([], kind)
        self._uses = np.zeros(0, np.float32)
        self._hashes = np.zeros(0, np.int64)
        self._places = np.zeros(0, np.int32)

    def lookup(self, words: pa.Array) -> pa.Array:
        """Return the result for each word. Only cache misses are computed, once each and in sorted order."""
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary
        hashes = np.fromiter(
            map(hash, distinct.to_numpy(zero_copy_only=False)), np.int64
        )
        indices = np.zeros(len(distinct), np.int32)
        misses = np.arange(len(distinct))
        if len(self._words):
            hash_order = np.argsort(hashes)
            indices[hash_order] = self._places.take(
                np.searchsorted(self._hashes, hashes[hash_order]), mode="clip"
            )
            misses = np.flatnonzero(pc.not_equal(self._words.take(indices), distinct))
        misses = misses[pc.sort_indices(distinct.take(misses)).to_numpy()]
        indices[misses] = self._remember(distinct.take(misses), hashes[misses])
        self._uses[indices] += 1
        results = self._results.take(indices).take(encoded.indices)
        if self._words.nbytes - 4 * len(self._words) > self._max_bytes:
            self._forget()
        # Each copy of the cache has a different size, so Arrow's allocator would keep accumulating unused buffers.
        pa.default_memory_pool().release_unused()
        return results

    def _remember(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        offsets = range(0, len(words), _NEW_WORDS_PER_BATCH)
        batches = (
            words.slice(i, _NEW_WORDS_PER_BATCH).to_numpy(zero_copy_only=False).tolist()
            for i in offsets
        )
        computed = [
            pa.array(self._compute(batch), self._results.type) for batch in batches
        ]
        indices = len(self._words) + np.arange(len(words))
        hash_order = np.argsort(hashes)
        insertion_points = np.searchsorted(self._hashes, hashes[hash_order])
        self._hashes = np.insert(self._hashes, insertion_points, hashes[hash_order])
        self._places = np.insert(self._places, insertion_points, indices[hash_order])
        self._words = pa.concat_arrays([self._words, words])
        self._results = pa.concat_arrays([self._results, *computed])
        self._uses = np.pad(self._uses, (0, len(words)))
        return indices

    def _forget(self) -> None:
        sizes = pc.binary_length(self._words).to_numpy()
        usage_order = np.lexsort((sizes, -self._uses))
        keep_mask = np.zeros(len(sizes), bool)
        keep_mask[usage_order] = np.cumsum(sizes[usage_order]) <= self._max_bytes // 2
        self._words, self._results = self._words.filter(
            keep_mask
        ), self._results.filter(keep_mask)
        self._uses = self._uses[keep_mask]
        hash_mask = keep_mask[self._places]
        self._hashes, self._places = (
            self._hashes[hash_mask],
            np.cumsum(keep_mask, dtype=np.int32)[self._places[hash_mask]] - 1,
        )


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between consecutive offsets, e.g. to merge per-word token ids into one list per text."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)

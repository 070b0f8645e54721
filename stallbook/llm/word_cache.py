"""Word-level token cache that avoids re-tokenizing repeated words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stallbook.llm.arrays import (
    Spans,
    byte_lengths,
    list_array,
    list_offsets,
    release_memory,
    slice_by_budget,
)

TOKEN_IDS_TYPE = pa.list_(pa.int32())
CACHE_BYTES = 16 * 1024 * 1024
ENCODE_BYTES = 64 * 1024


class WordCache:
    """Caches words and their token ids in two Arrow arrays, evicting the least frequently used half above `max_bytes`."""

    def __init__(
        self,
        encode_words: Callable[[list[str]], list[list[int]] | pa.ListArray],
        max_bytes: int = CACHE_BYTES,
    ) -> None:
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], TOKEN_IDS_TYPE)
        self._uses = np.zeros(0, np.int32)

    def encode(self, data: np.ndarray, words: Spans) -> pa.ListArray:
        """Return each text's token ids by concatenating those of its `words`, given as spans of UTF-8 `data`."""
        dict_encoded = words.of(data).dictionary_encode()
        word_ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return list_array(list_offsets(word_ids)[words.offsets], word_ids.flatten())

    def _forget(self) -> None:
        retained = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
        self._words, self._ids, self._uses = (
            self._words.take(retained),
            self._ids.take(retained),
            self._uses[retained] // 2,
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        while (
            len(self._words) and self._words.nbytes + self._ids.nbytes > self._max_bytes
        ):
            self._forget()
        # Arrow rebuilds the hash table on every call, so use the smaller array as the build side.
        query_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(query_indices >= 0)
        slots = np.full(len(distinct_words), -1)
        slots[query_indices[hits]] = hits
        self._uses[hits] += 1
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._words) + np.arange(len(misses))
        self._learn(distinct_words.take(misses))
        return self._ids.take(slots)

    def _learn(self, words: pa.Array) -> None:
        texts = words.cast(pa.large_string())
        encoded = [
            pa.array(self._encode_words(texts[chunk].to_pylist()), TOKEN_IDS_TYPE)
            for chunk in slice_by_budget(byte_lengths(texts), ENCODE_BYTES)
        ]
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        self._uses = np.pad(self._uses, (0, len(words)))
        release_memory()

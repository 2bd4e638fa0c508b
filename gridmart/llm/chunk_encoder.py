"""Encode whole texts by encoding each distinct chunk of text once.

A tokenizer that never joins text across certain boundaries gives the same ids
for a text as for its chunks in turn. Corpora repeat most words, so encoding
distinct chunks and gathering their ids costs a fraction of encoding every text.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable
from itertools import accumulate, chain, islice

import numpy as np
import pyarrow as pa

from gridmart.llm import arrow_words


#: Bytes of text to encode at a time: the chunks kept from earlier slices make larger ones needless.
ENCODED_BYTES = 2 << 20
#: Chunks to encode in one call: what a tokenizer returns for a chunk takes some hundred times the chunk's size.
AT_ONCE = 4096


class ChunkEncoder:
    """Keeps the ids of up to ``most_kept`` chunks between batches.

    ``cut(raw, rows)`` returns where chunks start and which of them to encode;
    ``encode(chunks)`` returns a list of ids for each chunk.
    """

    def __init__(self, cut: Callable, encode: Callable[[list[str]], list[list[int]]], most_kept: int = 250_000):
        self.cut, self.encode, self.most_kept = cut, encode, most_kept
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice of texts, and each row's offsets in them."""
        raw, rows = arrow_words.utf8(texts)
        if not len(raw):
            return np.zeros(0, np.uint32), np.zeros(len(rows), np.int64)
        starts, wanted = self.cut(raw, rows)
        bounds = pa.py_buffer(np.append(starts, len(raw)).astype(np.int64))
        chunks = pa.LargeStringArray.from_buffers(len(starts), bounds, pa.py_buffer(raw)).filter(pa.array(wanted))
        coded = chunks.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > self.most_kept:
            self._forget()
        new = [c for c in distinct if c not in self.known]
        for first in range(0, len(new), AT_ONCE):
            some = new[first:first + AT_ONCE]
            encoded = self.encode(some)
            self.known.update(zip(some, range(len(self.known), len(self.known) + len(some))))
            self.ends.extend(islice(accumulate(map(len, encoded), initial=len(self.ids)), 1, None))
            self.ids.extend(chain.from_iterable(encoded))
        at = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy(zero_copy_only=False)]
        ends = np.array(self.ends, np.int64)
        size = ends[at + 1] - ends[at]
        total = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
        pick = np.repeat(ends[at] - total[:-1], size) + np.arange(total[-1])
        out = np.array(self.ids, np.uint32)[pick]
        return out, total[np.searchsorted(starts[wanted], rows)]

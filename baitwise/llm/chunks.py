"""Cache tokenizer results per distinct text chunk instead of recomputing every occurrence.

A chunk is a run of whitespace plus the word that follows it. Tokenizers that split at word ends
encode a chunk the same way regardless of context, and chunks repeat heavily within a corpus.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from baitwise.llm.batches import split_batches
from baitwise.llm.text import hash_strings

MEMO_BYTES = 24 << 20
CACHE_SLOTS = 1 << 21
CHUNKS_PER_BATCH = 20_000
# Sample text used to validate fast paths against the tokenizers library before using them.
PROBE_TEXT = "It's  a Probe.\n\n12 345\tÉnds here,  or there?! \n"

_IS_CHUNK_START_BYTE = np.isin(np.arange(256), list(b" \t\n\r"))
_IS_WHITESPACE_END_BYTE = np.isin(
    np.arange(256),
    [
        chr(code_point).encode()[-1]
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    ],
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled.

    Raises ``ValueError`` if its output depends on context across chunk boundaries.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    texts = [PROBE_TEXT, *split_chunks(pa.array([PROBE_TEXT]))[0].to_pylist()]
    full_text_ids, *ids_per_chunk = (
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    )
    if full_text_ids != [token for ids in ids_per_chunk for token in ids] or any(
        token.rstrip or token.content.split() != [token.content]
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        raise ValueError(f"the tokenizer {path} does not split at the ends of words")
    return tokenizer


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat, zero-copy array of chunks and return it with per-text offsets."""
    texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    text_bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    data = data.slice(text_bounds[0], text_bounds[-1] - text_bounds[0])
    text_bounds = text_bounds - text_bounds[0]
    byte_values = np.frombuffer(data, np.uint8)
    candidates = np.flatnonzero(byte_values[1:] <= ord(" ")) + 1
    is_boundary = np.zeros(len(byte_values) + 1, bool)
    is_boundary[
        candidates[
            _IS_CHUNK_START_BYTE[byte_values[candidates]]
            & ~_IS_WHITESPACE_END_BYTE[byte_values[candidates - 1]]
        ]
    ] = True
    is_boundary[text_bounds] = True
    chunk_bounds = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(chunk_bounds) - 1, pa.py_buffer(chunk_bounds), data
    )
    return chunks, np.searchsorted(chunk_bounds, text_bounds)


def concat_list_segments(
    lists: pa.ListArray, offsets: np.ndarray | pa.Array
) -> pa.ListArray:
    """Concatenate the lists within each segment delimited by consecutive ``offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def sum_segments(
    values: np.ndarray | pa.Array, offsets: np.ndarray | pa.Array
) -> np.ndarray:
    """Sum the values within each segment delimited by consecutive ``offsets``."""
    prefix_sums = np.cumulative_sum(
        np.asarray(values), dtype=np.int64, include_initial=True
    )
    return np.diff(prefix_sums[np.asarray(offsets)])


class ChunkCache:
    """Memoizes ``compute`` per text chunk, caching up to roughly ``MEMO_BYTES``.

    Chunks and results are stored in flat arrays, using a quarter of the memory of a dict. Each
    chunk hashes to one slot that holds its array index; on a collision, the chunk is recomputed.
    """

    def __init__(self, compute: Callable[[list[str]], pa.Array]):
        self._compute = compute
        self._slots: np.ndarray | None = None
        self._chunks = self._results = pa.nulls(0)

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the result for every chunk, along with per-text offsets into the results."""
        if (
            self._slots is None
            or self._chunks.nbytes + self._results.nbytes > MEMO_BYTES
        ):
            # Index 0 holds the empty string and marks a free slot, since chunks are never empty.
            self._slots = np.zeros(CACHE_SLOTS, np.int32)
            self._chunks, self._results = pa.array([""]), self._compute([""])
        chunks, offsets = split_chunks(texts)
        encoded = chunks.dictionary_encode()
        slots = hash_strings(encoded.dictionary) % CACHE_SLOTS
        cache_idx = self._slots[slots]
        is_miss = np.asarray(
            pc.not_equal(self._chunks.take(cache_idx), encoded.dictionary)
        )
        new_chunks = encoded.dictionary.filter(is_miss)
        is_free = cache_idx == 0

        new_results = [
            self._compute(np.asarray(batch).tolist())
            for batch in split_batches(new_chunks, CHUNKS_PER_BATCH)
        ]
        cache_idx[is_miss] = len(self._chunks) + np.arange(len(new_chunks))
        self._slots[slots[is_free]] = cache_idx[is_free]
        self._chunks = pa.concat_arrays([self._chunks, new_chunks])
        self._results = pa.concat_arrays([self._results, *new_results])
        # The old buffers are too small to be reused, but Arrow's memory pool would retain them.
        pa.default_memory_pool().release_unused()
        return self._results.take(cache_idx).take(encoded.indices), offsets

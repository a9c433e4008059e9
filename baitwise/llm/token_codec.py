"""Speculative BPE encoding with verification, and decoding.

A token sequence is a word's BPE encoding if and only if every adjacent pair, when encoded on its
own, yields the same two tokens (Berglund and van der Merwe, NCMA 2023). The encoder therefore
proposes tokens by greedy longest match, verifies all adjacent pairs with vectorized operations, and
falls back to iterative merging only for words that fail verification.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from tokenizers import decoders

from baitwise.llm.batches import Columns, add_columns, to_valid_utf8
from baitwise.llm.bpe import (
    WORD_SEPARATOR,
    TOMBSTONE,
    LONG_WORD_THRESHOLD,
    Vocabulary,
    to_token_lists,
    get_word_bounds,
)
from baitwise.llm.chunks import ChunkCache, concat_list_segments, load_tokenizer
from baitwise.llm.pre_tokens import spelled_bytes

BASE_SYMBOL = -1


def encode(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add an ``ids`` column of token IDs matching ``tokenizers`` output without BOS/EOS tokens.

    Special token strings in a text are encoded as those tokens. Null and empty texts give an empty
    list. Duplicate rows are preserved, an existing ``ids`` column is overwritten, and empty input
    gives empty output.
    """
    return add_columns(
        docs, to_valid_utf8(text), "ids array<int>", Encoder(Vocabulary(tokenizer_path))
    )


def decode(encoded_df: DataFrame, tokenizer_path: str, ids: str = "ids") -> DataFrame:
    """Add a ``decoded`` column with the text that ``tokenizers`` decodes from the token IDs.

    Special tokens are kept. A byte-level decoder restores the original bytes; if the tokenizer has
    no decoder, token strings are joined with spaces. Null and unknown IDs are skipped, and a null
    list gives an empty string. Rows and existing columns are handled as in ``encode``.
    """
    ids_col = coalesce(col(ids), array()).cast("array<int>")
    return add_columns(encoded_df, ids_col, "decoded string", _Decoder(tokenizer_path))


def round_trip(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Apply ``encode`` and then ``decode``, using one Python worker per task instead of two."""
    batch_fn = partial(
        _encode_decode, Encoder(Vocabulary(tokenizer_path)), _Decoder(tokenizer_path)
    )
    return add_columns(
        docs, to_valid_utf8(text), "ids array<int>, decoded string", batch_fn
    )


def _encode_decode(encoder: Encoder, decoder: _Decoder, texts: pa.Array) -> Columns:
    (ids,) = encoder(texts)
    return ids, *decoder(ids)


class Encoder:
    """Speculative BPE encoder for batches of texts.

    A token is a candidate only if encoding its own base symbols produces it, through merges of
    increasing rank. For each candidate, the encoder stores the rank of the final merge (``_born``)
    and the two tokens it combines (``_left`` and ``_right``).
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._memo = ChunkCache(self._encode_chunks)
        self._born, self._left, self._right = np.full((3, vocabulary.size), BASE_SYMBOL)
        # Build a trie of candidate tokens. The root is node 0, and edge i leads to node i + 1.
        edges: dict[int, int] = {}
        token_by_node = {}
        for token, symbols in self._derive_proposals().items():
            node = 0
            for symbol in symbols:
                node = edges.setdefault(node << 32 | symbol, len(edges) + 1)
            token_by_node[node] = token
        self._edges = pd.Index(np.array([*edges]))
        self._token_at = np.array(
            [token_by_node.get(node, TOMBSTONE) for node in range(len(edges) + 1)]
        )

    def __call__(self, texts: pa.Array) -> Columns:
        return (concat_list_segments(*self._memo(texts)),)

    def propose(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Tokenize the words at ``starts`` by greedy longest match, with tombstones in the gaps."""
        proposed = np.where(symbols == WORD_SEPARATOR, WORD_SEPARATOR, TOMBSTONE)
        while len(starts):
            ends = starts + 1
            active = np.arange(len(starts))
            node = np.zeros_like(starts)
            pos = starts
            while len(active):
                node = self._edges.get_indexer(node << 32 | symbols[pos]) + 1
                active, node, pos = active[node > 0], node[node > 0], pos[node > 0] + 1
                is_token = self._token_at[node] != TOMBSTONE
                proposed[starts[active[is_token]]] = self._token_at[node[is_token]]
                ends[active[is_token]] = pos[is_token]
            starts = ends[symbols[ends] != WORD_SEPARATOR]
        return proposed

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray | None = None
    ) -> np.ndarray:
        """Check which candidate pairs re-encode to themselves using merges below ``rank_limit``.

        Both tokens' merges are undone in reverse order. A pair is incompatible if, at any step, the
        two symbols at its boundary could have merged before the merge that consumed one of them.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        rank_limit = len(self._vocabulary.merges) if rank_limit is None else rank_limit
        while len(pending):
            has_conflict = self._vocabulary.ranks(left, right) < rank_limit
            is_compatible[pending[has_conflict]] = False
            is_active = ~has_conflict & (
                np.maximum(self._born[left], self._born[right]) > BASE_SYMBOL
            )
            pending = pending[is_active]
            left = left[is_active]
            right = right[is_active]
            undo_left = self._born[left] > self._born[right]
            # Equal-rank merges apply left to right: left token, then boundary, then right token.
            rank_limit = np.where(undo_left, self._born[left], self._born[right] + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return is_compatible

    def _derive_proposals(self) -> dict[int, tuple[int, ...]]:
        """Map each candidate token to its base symbols and record its final merge.

        A merge is only considered once both of its inputs are candidates.
        """
        merges = self._vocabulary.merges
        is_candidate = ~np.isin(np.arange(self._vocabulary.size), merges[:, 2])
        symbols = {token: (token,) for token in np.flatnonzero(is_candidate).tolist()}
        pending = np.arange(len(merges))
        while (is_ready := is_candidate[merges[pending, :2]].all(axis=1)).any():
            ranks, pending = pending[is_ready], pending[~is_ready]
            is_increasing = self._born[merges[ranks, :2]].max(axis=1) < ranks
            ranks = ranks[
                is_increasing
                & self.compatible(merges[ranks, 0], merges[ranks, 1], ranks)
            ]
            left, right, tokens = merges[ranks].T
            self._born[tokens], self._left[tokens], self._right[tokens] = (
                ranks,
                left,
                right,
            )
            is_candidate[tokens] = True
            symbols |= {
                token: symbols[a] + symbols[b] for a, b, token in merges[ranks].tolist()
            }
        return symbols

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        symbols = self._vocabulary.spell(words)
        starts, ends = get_word_bounds(symbols)
        # Skip speculation for long words, which almost always fail verification.
        needs_fallback = ends - starts > LONG_WORD_THRESHOLD
        encoded = self.propose(symbols, starts[~needs_fallback])
        tokens = encoded[encoded != TOMBSTONE]
        boundaries = np.flatnonzero(
            (tokens[:-1] != WORD_SEPARATOR) & (tokens[1:] != WORD_SEPARATOR)
        )
        invalid_boundaries = boundaries[
            ~self.compatible(tokens[boundaries], tokens[boundaries + 1])
        ]
        needs_fallback[np.cumsum(tokens == WORD_SEPARATOR)[invalid_boundaries]] = True
        fallback_mask = np.repeat(needs_fallback, ends - starts)
        encoded[fallback_mask] = self._vocabulary.merge(symbols[fallback_mask])
        return to_token_lists(encoded)

    def _encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        pre_tokens = self._vocabulary.pre_tokens(chunks)
        words = pre_tokens.values.dictionary_encode()
        return concat_list_segments(
            self._encode_words(words.dictionary).take(words.indices), pre_tokens.offsets
        )


class _Decoder:
    def __init__(self, path: str):
        tokenizer = load_tokenizer(path)
        self._is_byte_level = isinstance(tokenizer.decoder, decoders.ByteLevel)
        if tokenizer.decoder is not None and not self._is_byte_level:
            raise ValueError(f"the decoder of {path} is not supported")
        tokens = map(
            tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1)
        )
        to_bytes = spelled_bytes if self._is_byte_level else str.encode
        # The last entry is a sentinel for all out-of-vocabulary IDs.
        pieces = [*(token and to_bytes(token) for token in tokens), None]
        self._is_known = np.array([piece is not None for piece in pieces])
        self._pieces = pa.array([piece or b"" for piece in pieces], pa.binary())

    def __call__(self, id_lists: pa.ListArray) -> Columns:
        ids = (
            id_lists.flatten().fill_null(-1).to_numpy().clip(-1, len(self._pieces) - 1)
        )
        is_known = self._is_known[ids]
        offsets = id_lists.offsets.to_numpy() - id_lists.offsets[0].as_py()
        offsets = np.cumulative_sum(is_known, dtype=np.int32, include_initial=True)[
            offsets
        ]
        pieces = pa.ListArray.from_arrays(offsets, self._pieces.take(ids[is_known]))
        if not self._is_byte_level:
            return (pc.binary_join(pieces, b" ").cast(pa.string()),)
        byte_strings = pc.binary_join(pieces, b"").to_pylist()
        return ([text.decode(errors="replace") for text in byte_strings],)

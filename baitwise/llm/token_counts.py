"""Token counting with a fast path for single-token words.

A word in the vocabulary does not always encode to one token, because the BPE merges may split it
differently. Every vocabulary string is therefore encoded once, before the job runs. Words verified
to encode to one token are then counted by lookup, and BPE runs only on the remaining words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from baitwise.llm.batches import Columns, add_columns, to_valid_utf8
from baitwise.llm.bpe import Vocabulary, to_token_lists
from baitwise.llm.chunks import ChunkCache, sum_segments


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, matching the ``tokenizers`` library's counts.

    No BOS or EOS token is added, and a special token's string in a text counts as one token.
    Both counts are 0 for null and empty texts. Duplicate rows are preserved, existing columns with
    these names are overwritten, and empty input gives empty output. Does not shuffle.
    """
    counter = _TokenCounter(Vocabulary(tokenizer_path))
    return add_columns(
        docs, to_valid_utf8(text), "n_bytes long, n_tokens long", counter
    )


def single_token_strings(vocabulary: Vocabulary) -> pa.Array:
    """Return the vocabulary strings that encode to exactly one token in isolation."""
    return vocabulary.words.filter(_count_bpe_tokens(vocabulary, vocabulary.words) == 1)


def _count_bpe_tokens(vocabulary: Vocabulary, words: pa.Array) -> np.ndarray:
    return (
        to_token_lists(vocabulary.merge(vocabulary.spell(words)))
        .value_lengths()
        .to_numpy()
    )


class _TokenCounter:
    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._whole = single_token_strings(vocabulary)
        self._memo = ChunkCache(self._count_chunks)

    def __call__(self, texts: pa.Array) -> Columns:
        return pc.binary_length(texts), sum_segments(*self._memo(texts))

    def _count_chunks(self, chunks: list[str]) -> pa.Array:
        pre_tokens = self._vocabulary.pre_tokens(chunks)
        words = pre_tokens.values.dictionary_encode()
        needs_bpe = ~np.asarray(pc.is_in(words.dictionary, self._whole))
        counts = np.ones(len(needs_bpe), np.int64)
        counts[needs_bpe] = _count_bpe_tokens(
            self._vocabulary, words.dictionary.filter(needs_bpe)
        )
        return pa.array(
            sum_segments(counts[words.indices.to_numpy()], pre_tokens.offsets)
        )

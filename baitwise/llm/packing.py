"""Best-fit packing of tokenized documents into sequences, planned from a length histogram.

Pieces of equal length are interchangeable, so best-fit decreasing needs only their counts (Krell
et al., 2021). The size of the plan depends on the sequence capacity, not on the corpus size. Each
piece is then assigned a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from baitwise.distributed.checkpoints import stage
from baitwise.distributed.ordering import number_rows
from baitwise.llm.batches import Columns, map_batches, to_valid_utf8
from baitwise.llm.bpe import Vocabulary, to_token_lists
from baitwise.llm.chunks import ChunkCache, concat_list_segments

CAPACITY = 2048
ID_TYPE = np.dtype("<u4")


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    separator: int,
    capacity: int = CAPACITY,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append the ``separator`` token ID and split it to fit ``capacity``.

    Returns ``key``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32 token IDs). Only a document's first piece can be shorter than
    ``capacity``. A null or empty text yields one piece containing just the separator. Every row is
    a separate document, even with a null or duplicate key. Other columns are ignored, and empty
    input returns no rows.
    """
    fields = StructType.fromDDL("piece int, start long, length long, ids binary")
    schema = StructType(
        [StructField(key, docs.select(key).schema[0].dataType), *fields]
    )
    splitter = _DocumentSplitter(tokenizer_path, separator, capacity)
    return map_batches(docs.select(key, to_valid_utf8(text)), schema, splitter)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    order: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` in that sequence, both contiguous from 0.

    The packing matches best-fit decreasing over the whole DataFrame. Pieces of equal ``length`` are
    assigned slots by ``order``, and duplicate rows each get their own slot. Rows whose length is
    null or not between 1 and ``capacity`` are kept, with nulls in both new columns. Existing columns
    with these names are replaced, and empty input returns no rows.
    """
    spark = pieces.sparkSession
    length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    staged_df = stage(
        pieces.drop("sequence_id", "offset").select(
            monotonically_increasing_id().alias("id"),
            length.cast("long").alias("length"),
            struct(*order).alias("order"),
            struct("*").alias("row"),
        )
    )
    histogram = dict(staged_df.filter("length > 0").groupBy("length").count().collect())
    plan = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(SlotRange._fields)
    )
    slots_df = spark.createDataFrame(pa.table(list(plan.T), SlotRange._fields))

    # Rank only the lengths and keys, so that the full rows are shuffled just once.
    ranked_df = number_rows(staged_df.drop("row"), ["length"], ["order", "id"], "rank")
    join_condition = expr(
        "length = slot_length AND rank - first_rank BETWEEN 0 AND n_slots - 1"
    )
    assignments_df = ranked_df.join(
        broadcast(slots_df), join_condition, "left"
    ).selectExpr(
        "id",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )
    return staged_df.join(assignments_df, "id").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and piece start ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    return (
        packed.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.offset AS offsets",
        )
    )


class SlotRange(NamedTuple):
    """Slots for equal-length pieces with consecutive ranks, spread over consecutive sequences."""

    slot_length: int
    first_rank: int
    n_slots: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit decreasing on a histogram of piece lengths. Ranks start at 1.

    Sequences with the same layout are handled as one batch. The plan size is bounded because each
    length adds at most two batches, and a batch holds fewer than sqrt(2 * capacity) distinct lengths.
    """
    plan: list[SlotRange] = []
    batches: list[tuple[int, int, int]] = []
    n_sequences = 0
    for length, count in sorted(histogram.items(), reverse=True):
        remaining = count
        while remaining:
            best_fit_idx = bisect_left(batches, (length,))
            if best_fit_idx < len(batches):
                free_space, first_seq, batch_size = batches.pop(best_fit_idx)
            else:
                free_space = capacity
                first_seq = n_sequences
                batch_size = -(-remaining // (capacity // length))
                n_sequences += batch_size
            per_seq = min(free_space // length, remaining)
            n_used = min(batch_size, remaining // per_seq)
            rank = count - remaining + 1
            plan.append(
                SlotRange(
                    length,
                    rank,
                    n_used * per_seq,
                    first_seq,
                    per_seq,
                    capacity - free_space,
                )
            )
            remaining -= n_used * per_seq
            insort(batches, (free_space - per_seq * length, first_seq, n_used))
            if n_used < batch_size:
                insort(batches, (free_space, first_seq + n_used, batch_size - n_used))
    return plan


class _DocumentSplitter:
    def __init__(self, tokenizer_path: str, separator: int, capacity: int):
        self._separator = separator
        self._capacity = capacity
        self._memo = ChunkCache(partial(_encode_chunks, Vocabulary(tokenizer_path)))

    def __call__(self, docs: pa.RecordBatch) -> Columns:
        encoded = concat_list_segments(*self._memo(docs.column(1)))
        offsets = encoded.offsets.to_numpy().astype(np.int64)
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], self._separator).astype(
            ID_TYPE
        )
        n_tokens = np.diff(offsets) + 1
        n_pieces = -(-n_tokens // self._capacity)
        doc_idx = np.repeat(np.arange(len(docs)), n_pieces)
        piece_idx = np.arange(len(doc_idx)) - (np.cumsum(n_pieces) - n_pieces)[doc_idx]
        end = n_tokens[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * self._capacity
        start = np.maximum(end - self._capacity, 0)
        byte_offsets = np.cumulative_sum(
            (end - start) * ID_TYPE.itemsize, include_initial=True
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        packed_ids = pa.Array.from_buffers(pa.large_binary(), len(doc_idx), buffers)
        return docs.column(0).take(doc_idx), piece_idx, start, end - start, packed_ids


def _encode_chunks(vocabulary: Vocabulary, chunks: list[str]) -> pa.ListArray:
    pre_tokens = vocabulary.pre_tokens(chunks)
    merged = vocabulary.merge(vocabulary.spell(pre_tokens.values))
    return concat_list_segments(to_token_lists(merged), pre_tokens.offsets)

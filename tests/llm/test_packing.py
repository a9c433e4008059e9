"""Test that sequence packing preserves all tokens and matches naive best-fit decreasing."""

import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from baitwise.llm.chunks import load_tokenizer, get_tokenizer_path
from baitwise.llm.packing import (
    ID_TYPE,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_slots,
)
from baitwise.llm.queries import BYTE_TOKENIZER
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    prose,
    with_conflicting_columns,
)


def reference_best_fit_sizes(lengths, capacity):
    bin_sizes = []
    for length in sorted(lengths, reverse=True):
        best_fit_size = max(
            (size for size in bin_sizes if size + length <= capacity), default=0
        )
        if best_fit_size:
            bin_sizes.remove(best_fit_size)
        bin_sizes.append(best_fit_size + length)
    return sorted(bin_sizes)


def get_contiguous_bin_sizes(placements):
    bin_sizes = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == bin_sizes[sequence_id]
        bin_sizes[sequence_id] += length
    return sorted(bin_sizes.values())


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_histogram_plan_matches_best_fit_decreasing(histogram):
    placements, ranks = [], defaultdict(list)
    for length, rank, n_slots, sequence_id, per_sequence, offset in plan_slots(
        histogram, 24
    ):
        ranks[length] += range(rank, rank + n_slots)
        positions = (divmod(slot, per_sequence) for slot in range(n_slots))
        placements += [
            (sequence_id + seq_index, offset + slot_index * length, length)
            for seq_index, slot_index in positions
        ]
    assert ranks == {
        length: list(range(1, count + 1)) for length, count in histogram.items()
    }
    assert get_contiguous_bin_sizes(placements) == reference_best_fit_sizes(
        Counter(histogram).elements(), 24
    )


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(plan_slots({length: 10**12 // length for length in range(1, 2049)}, 2048))
        < 50_000
    )


def test_sequences_preserve_all_token_ids(spark, as_at_scale):
    rng = random.Random(0)
    path = get_tokenizer_path(BYTE_TOKENIZER)
    capacity = 128
    texts = [*EDGE_CASE_TEXTS, *(" a" * n for n in (126, 127, 128, 255))]
    texts += [prose(rng, rng.randrange(150)) for _ in range(60)]
    docs = with_conflicting_columns(make_docs_df(spark, texts), "length", "piece")
    packed = pack_pieces(split_into_pieces(docs, path, 0, capacity), capacity)
    sequences = dict(collect_rows(assemble_sequences(packed), "sequence_id", "ids"))

    pieces = sorted(
        collect_rows(
            packed, "doc_id", "piece", "start", "sequence_id", "offset", "length"
        )
    )
    restored = [[] for _ in texts]
    for doc_id, piece, start, sequence_id, offset, length in pieces:
        assert start == len(restored[doc_id]) and (piece == 0 or length == capacity)
        restored[doc_id] += np.frombuffer(sequences[sequence_id], ID_TYPE)[offset:][
            :length
        ].tolist()
    encode = load_tokenizer(path).encode
    assert restored == [
        [*encode(text or "", add_special_tokens=False).ids, 0] for text in texts
    ]
    placements = [piece[3:] for piece in pieces]
    assert get_contiguous_bin_sizes(placements) == reference_best_fit_sizes(
        [placement[2] for placement in placements], capacity
    )


def test_handles_duplicate_rows_null_keys_and_empty_input(spark):
    path = get_tokenizer_path(BYTE_TOKENIZER)
    docs = make_df(spark, [(1, "a"), (1, "a"), (None, None)], DOCS_SCHEMA)
    packed = pack_pieces(split_into_pieces(docs, path, 0)).select(
        "doc_id", "length", "sequence_id", "offset"
    )
    assert_same_rows(packed, [(1, 2, 0, 0), (1, 2, 0, 2), (None, 1, 0, 4)])
    assert pack_pieces(split_into_pieces(make_docs_df(spark, []), path, 0)).count() == 0


def test_pieces_with_invalid_length_are_kept_with_null_offset(spark):
    pieces = make_df(
        spark, [(1, 3), (2, 9), (3, 0), (4, None)], "id bigint, length bigint"
    )
    packed = pack_pieces(
        with_conflicting_columns(pieces, "offset", "rank", "_slice"),
        capacity=8,
        order=["id"],
    )
    assert_same_rows(
        packed.select("id", "offset", "rank"),
        [(1, 0, "extra"), (2, None, "extra"), (3, None, "extra"), (4, None, "extra")],
    )

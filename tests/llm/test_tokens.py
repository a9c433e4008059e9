"""Tests for token counting, encoding and decoding against the tokenizers library."""

import json
import random
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex
from tokenizers import Tokenizer, models, pre_tokenizers

from baitwise.llm import chunks
from baitwise.llm.bpe import Vocabulary, to_token_lists, get_word_bounds
from baitwise.llm.chunks import (
    ChunkCache,
    load_tokenizer,
    sum_segments,
    get_tokenizer_path,
)
from baitwise.llm.pre_tokens import FAST_PATH_RANGES
from baitwise.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from baitwise.llm.token_codec import Encoder, decode, encode
from baitwise.llm.token_counts import count_tokens, single_token_strings
from tests.comparing import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs_df, with_conflicting_columns

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [BYTE_TOKENIZER, WORD_TOKENIZER]
)
FRAGMENTS = [*"ab S.!'\n\t\r1²Σİẞé  \x85\x1c😀中", "'ll", "aaaa", "<|endoftext|>"]


@cache
def encoder_and_library(name):
    return Encoder(Vocabulary(get_tokenizer_path(name))), load_tokenizer(
        get_tokenizer_path(name)
    )


def reference_token_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def write_tokenizer_file(merges, output_dir):
    """Write a byte-level BPE tokenizer with the given merges and return its path."""
    tokens = dict.fromkeys(
        [*sorted(pre_tokenizers.ByteLevel.alphabet()), *map("".join, merges)]
    )
    tokenizer = Tokenizer(
        models.BPE({token: i for i, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(path := str(output_dir / "tokenizer.json"))
    return path


@parametrize_tokenizers
def test_count_encode_and_decode_match_reference_on_edge_cases(spark, name):
    path = get_tokenizer_path(name)
    tokenizer = encoder_and_library(name)[1]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, EDGE_CASE_TEXTS), "N_Tokens", "ids", "decoded"
    )
    result_df = decode(encode(count_tokens(docs_df, path), path), path).orderBy(
        "doc_id"
    )
    assert collect_rows(result_df, "n_bytes", "n_tokens", "ids", "decoded", "row") == [
        (
            len((text or "").encode()),
            len(ids),
            ids,
            tokenizer.decode(ids, False),
            "extra",
        )
        for text, ids in zip(
            EDGE_CASE_TEXTS, reference_token_ids(tokenizer, EDGE_CASE_TEXTS)
        )
    ]


def test_handles_empty_and_malformed_input(spark):
    path = get_tokenizer_path(BYTE_TOKENIZER)
    assert (
        decode(encode(count_tokens(make_docs_df(spark, []), path), path), path).count()
        == 0
    )
    # Deliberately malformed input: an invalid UTF-8 byte, and null or unknown token IDs.
    malformed_df = spark.range(1).select(
        unhex(lit("61FF")).cast("string").alias("text")
    )
    assert decode(encode(malformed_df, path), path).select("decoded").first()[0] == "a�"
    ids_df = spark.sql(
        "VALUES (array(64, NULL, -7, 99999, 65)), (NULL), (array(127)) AS t(ids)"
    )
    assert sorted(collect_rows(decode(ids_df, path), "decoded")) == [
        ("",),
        ("ab",),
        ("�",),
    ]


@parametrize_tokenizers
@settings(max_examples=60, deadline=None)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
    )
)
def test_encoder_matches_reference_on_arbitrary_text(name, texts):
    encoder, tokenizer = encoder_and_library(name)
    assert encoder(pa.array(texts))[0].to_pylist() == reference_token_ids(
        tokenizer, texts
    )


@parametrize_tokenizers
def test_encoder_matches_reference_on_all_fast_path_characters(name):
    encoder, tokenizer = encoder_and_library(name)
    characters = [
        chr(code_point)
        for low, high in FAST_PATH_RANGES
        for code_point in range(ord(low), ord(high) + 1)
    ]
    texts = [f"a{c}{c}1{c}.{c}" for c in characters]
    assert encoder(pa.array(texts))[0].to_pylist() == reference_token_ids(
        tokenizer, texts
    )


def test_unreachable_token_is_excluded_from_fast_path_and_proposals(spark, tmp_path):
    path = write_tokenizer_file([("b", "c"), ("a", "b"), ("ab", "c")], tmp_path)
    vocabulary = Vocabulary(path)
    assert [
        word for word in single_token_strings(vocabulary).to_pylist() if word[1:]
    ] == [b"bc", b"ab"]
    counts_df = count_tokens(make_docs_df(spark, ["ab", "abc"]), path)
    assert sorted(collect_rows(counts_df, "text", "n_tokens")) == [
        ("ab", 1),
        ("abc", 2),
    ]

    encoder = Encoder(vocabulary)
    tokenizer = load_tokenizer(path)
    symbols = vocabulary.spell(pa.array([b"abc"]))
    (proposed_ids,) = to_token_lists(
        encoder.propose(symbols, get_word_bounds(symbols)[0])
    ).to_pylist()
    assert list(map(tokenizer.id_to_token, proposed_ids)) == ["ab", "c"]
    assert not encoder.compatible(*np.array(proposed_ids)[:, None]).any()


@pytest.mark.parametrize("seed", range(6))
def test_encoder_matches_reference_with_random_overlapping_merges(seed, tmp_path):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = {}
    for _ in range(25):
        pair = tuple(rng.choices([token for token in tokens if len(token) < 4], k=2))
        merges[pair] = tokens.append("".join(pair))
    merge_order = rng.sample(list(merges), len(merges)) if seed % 2 else list(merges)
    path = write_tokenizer_file(merge_order, tmp_path)
    words = [
        "".join(word) for size in range(1, 10) for word in product("ab", repeat=size)
    ]
    words += ["".join(rng.choices("ab", k=size)) for size in (62, 63, 64, 65, 500)]
    expected = reference_token_ids(load_tokenizer(path), words)
    assert Encoder(Vocabulary(path))(pa.array(words))[0].to_pylist() == expected


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(
        load_tokenizer(write_tokenizer_file([("a", "b")], tmp_path)).to_str()
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="ends of words"):
        Vocabulary(str(tmp_path / "other.json"))


def test_chunk_cache_computes_each_chunk_once_and_resets_when_full(monkeypatch):
    cache_misses = []
    chunk_cache = ChunkCache(
        lambda uncached: cache_misses.extend(uncached)
        or pa.array(map(len, uncached), pa.int64())
    )
    texts = pa.array(["a b b", "", "a  b"])
    assert (
        sum_segments(*chunk_cache(texts)).tolist()
        == sum_segments(*chunk_cache(texts)).tolist()
        == [5, 0, 4]
    )
    assert cache_misses == ["", "a", " b", "  b"]
    monkeypatch.setattr(chunks, "MEMO_BYTES", 1)
    assert sum_segments(*chunk_cache(texts[2:])).tolist() == [4]
    assert cache_misses[4:] == ["", "a", "  b"]

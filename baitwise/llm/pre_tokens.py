"""Pre-tokenization for byte-level ``tokenizers`` files: splitting text into words before BPE merges."""

from __future__ import annotations

import json
import re
from itertools import chain

import pyarrow as pa
import regex
from tokenizers import Tokenizer

from baitwise.llm.chunks import PROBE_TEXT

# The split regex used by the library's ByteLevel pre-tokenizer.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Ranges of non-combining characters whose category is stable across Unicode versions: Latin,
# Cyrillic, dashes and quotes, kana, basic CJK ideographs and Hangul syllables.
FAST_PATH_RANGES = ("\t\n", " ~", "Àɏ", "Ѐџ", "‐‧", "ぁん", "ァヶ", "一龥", "가힣")
# This byte never occurs in valid UTF-8, so it can safely mark special tokens.
SPECIAL_TOKEN_MARKER = b"\xff"

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onward.
_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}


def spelled_bytes(token: str) -> bytes:
    """Decode a byte-level token to its raw bytes."""
    return (
        bytes(map(CHAR_TO_BYTE.get, token))
        if CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


class PreTokenizer:
    """Extracts special tokens, then normalizes and splits the rest according to the tokenizer config.

    The library tracks the offset of every character, which is slow. Texts that contain only
    characters in ``FAST_PATH_RANGES`` therefore take a fast path, which applies a precomputed
    normalization table and the tokenizer's split regex directly.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        special_pattern = (
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        self._special = re.compile(f"({special_pattern})")
        self._pattern = regex.compile(_get_split_pattern(tokenizer))
        code_points = chain.from_iterable(
            range(ord(low), ord(high) + 1) for low, high in FAST_PATH_RANGES
        )
        self._table = {
            code_point: self._normalized(chr(code_point)) for code_point in code_points
        }
        fast_words = [
            word.encode()
            for word in self._pattern.findall(PROBE_TEXT.translate(self._table))
        ]
        fallback_pattern = (
            f"[^{''.join(map('-'.join, FAST_PATH_RANGES))}]|{special_pattern}"
        )
        self._needs_library = re.compile(
            fallback_pattern if fast_words == self._by_library(PROBE_TEXT) else ""
        )

    def __call__(self, texts: list[str]) -> pa.ListArray:
        """Split each text into UTF-8 words, prefixing special tokens with ``SPECIAL_TOKEN_MARKER``."""
        needs_fallback = self._needs_library.search
        split = self._pattern.findall
        normalized = (
            texts
            if self._normalizer is None
            else (t.translate(self._table) for t in texts)
        )
        words = [
            self._by_library(t) if needs_fallback(t) else split(n)
            for t, n in zip(texts, normalized)
        ]
        return pa.array(words, pa.list_(pa.binary()))

    def _normalized(self, text: str) -> str:
        return (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )

    def _by_library(self, text: str) -> list[bytes]:
        words = []
        for index, part in enumerate(self._special.split(text)):
            if index % 2:
                words.append(SPECIAL_TOKEN_MARKER + part.encode())
            else:
                pre_tokens = self._splitter.pre_tokenize_str(self._normalized(part))
                words.extend(spelled_bytes(word) for word, _ in pre_tokens)
        return words


def _get_split_pattern(tokenizer: Tokenizer) -> str:
    config = json.loads(tokenizer.to_str())["pre_tokenizer"] or {}
    match config.get("pretokenizers", [config]):
        case [{"type": "ByteLevel", "use_regex": True}]:
            return BYTE_LEVEL_PATTERN
        case [
            {"pattern": {"Regex": pattern}},
            {"type": "ByteLevel", "use_regex": False},
        ]:
            return pattern
    raise ValueError(
        "only byte-level tokenizers that split by one pattern are supported"
    )

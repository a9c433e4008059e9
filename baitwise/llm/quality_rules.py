"""Quality filtering by length, repetition, and divergence from per-language reference profiles.

A document's character-class and common-word histograms are compared with each language's reference
by Jensen-Shannon distance. The first catches symbol-heavy and all-caps text, and the second catches
keyword lists and word salad.

References are fitted on the unfiltered corpus. To limit the influence of low-quality text, all
distinct texts have equal weight, languages with few texts are smoothed toward a cross-language
prior, and a rare language's reference applies stricter thresholds to documents in other languages.
"""

from __future__ import annotations

import math
import string
import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    length,
    lit,
    md5,
    posexplode,
    sort_array,
    struct,
    unhex,
)

from baitwise.distributed.checkpoints import materialize
from baitwise.distributed.ordering import top_n_per_group
from baitwise.llm.batches import Columns, add_columns, to_valid_utf8
from baitwise.llm.text import (
    SENTENCE_MARKS,
    Words,
    character_table,
    code_points,
    count_matrix,
)

SYMBOLS = "#*$%&|<>"
LOWER, UPPER, DIGIT, SPACE, MARK, SYMBOL, OTHER = CLASSES = range(7)
# Placeholder for any word without a letter or digit. Always the first word in a reference.
NON_ALPHA_WORD = ""
# The leading bins (character classes and non-alphanumeric words) are outlier-prone, so use medians.
N_MEDIANS = len(CLASSES) + 1
SHARE_STEPS = 1000
MAX_LANGUAGES = 10_000
UNDETERMINED = "und"
# Minimum share of the corpus at which a language's reference gets a ``standing`` of 1.
ESTABLISHED_SHARE = 0.05
BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICT_SCHEMA = (
    "base_failed boolean, kept boolean, reference string, char_distance double, "
    "word_distance double"
)


@dataclass(frozen=True)
class QualityRules:
    """Filter thresholds. Distance limits are in [0, 1] and are relaxed for short, noisy texts."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.25
    max_word_distance: float = 0.28
    # Skip the corresponding distance check for documents with fewer characters or words than this.
    guard_chars: int = 100
    guard_words: int = 20


@dataclass(frozen=True)
class LanguageReference:
    """Reference distributions of character classes and common words for one language.

    ``word_shares`` has one bin per entry in ``words`` and a final bin for all other words.
    ``standing`` scales the distance thresholds for documents in a different language.
    """

    language: str
    class_shares: np.ndarray
    words: tuple[str, ...]
    word_shares: np.ndarray
    standing: float = 1.0


def fit_references(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    n_common: int = 24,
    prior_documents: float = 10,
    language: str = "lang",
    text: str = "text",
) -> list[LanguageReference]:
    """Fit one reference per language, sorted by name, on all full texts that pass the base rules.

    Each text votes for its ``n_common`` most frequent words, and the ``n_common`` words with the
    most votes become the language's common words. Both rankings break ties by word length, then
    lexicographically. Common-word shares are means over texts. Character-class and non-alphanumeric
    word shares are medians, which are robust to outliers. All shares are smoothed toward the
    cross-language median, with words aligned by rank and a prior of ``prior_documents`` texts.

    Null languages map to ``und``. Texts, including duplicate rows, are deduplicated per language,
    and null or empty texts are ignored. Empty input returns no references. ``docs`` is scanned
    twice, and only a digest and a few words or numbers per text are shuffled.
    """
    texts = docs.select(
        _language_column(docs, language), to_valid_utf8(text).alias("text")
    )
    common = _find_common_words(texts, rules, n_common)
    shares_df = (
        _map_distinct_texts(
            texts, "array<int>", partial(_measure_shares, rules, common)
        )
        .select("language", posexplode("figures").alias("bin", "share"))
        .groupBy("language", "bin", "share")
        .count()
        .groupBy("language", "bin")
        .agg(
            expr("percentile(share, 0.5, count) AS median"),
            expr("sum(share * count) / sum(count) AS mean"),
            F.sum("count").alias("n"),
        )
        .withColumn(
            "share", expr(f"if(bin < {N_MEDIANS}, median, mean) / {SHARE_STEPS}")
        )
        .groupBy("language")
        .agg(F.max("n"), expr("sort_array(collect_list(struct(bin, share))).share"))
    )
    return _build_smoothed_references(
        sorted(shares_df.collect()), common, n_common, prior_documents
    )


def apply_rules(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """Add quality metrics and filter results to each document, without a shuffle.

    Words are split on ASCII whitespace. The metrics are ``n_words``; ``word_chars``;
    ``n_symbols``; ``n_dup_lines``, the non-blank lines that duplicate an earlier line; and
    ``n_repeat_words``, the words covered by a repeated word trigram. ``base_failed`` flags too few
    words or too much repetition. Any other document is ``kept`` if both distances to at least one
    reference are within their thresholds. ``reference``, ``char_distance`` and ``word_distance``
    describe the best match, with ties going to the first reference.

    Null and empty texts get zero metrics and a null reference. A null language or missing language
    column maps to ``und``. Without references, only the base rules apply. Duplicate rows are
    preserved, existing output columns are overwritten, and empty input gives empty output.
    """
    schema = ", ".join([*(f"{name} long" for name in BASE_METRICS), VERDICT_SCHEMA])
    input_col = struct(
        _language_column(docs, language), to_valid_utf8(text).alias("text")
    )
    return add_columns(
        docs, input_col, schema, partial(_evaluate_rules, list(references), rules)
    )


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance between each normalized row and ``reference``."""
    shares = _normalize_counts(counts)
    divergence = (
        _entropy((shares + reference) / 2)
        - (_entropy(shares) + _entropy(reference)) / 2
    )
    return np.sqrt(divergence.clip(0, 1))


class _TextProfile:
    """Word and character statistics for a batch of texts, as used by the quality rules."""

    def __init__(self, texts: pa.Array, rules: QualityRules):
        self.texts = texts
        self.words = Words.of(texts)
        normalized = pc.utf8_trim(pc.utf8_lower(self.words.vocabulary), SENTENCE_MARKS)
        self.bare_words = pc.if_else(
            pc.match_substring_regex(normalized, r"[\pL\pN]"),
            normalized,
            NON_ALPHA_WORD,
        )
        self.n_repeat_words = _count_repeated_words(self.words)
        self.base_failed = (self.words.per_text < rules.min_words) | (
            100 * self.n_repeat_words > rules.max_repeat_percent * self.words.per_text
        )

    def class_counts(self) -> np.ndarray:
        """Return the character-class histogram of each text."""
        codepoints, lengths = code_points(self.texts)
        rows = np.repeat(np.arange(len(lengths)), lengths)
        return count_matrix(
            rows, _class_table()[codepoints], len(lengths), len(CLASSES)
        )

    def word_counts(self, common: Sequence[str]) -> np.ndarray:
        """Return each text's histogram of ``common`` words, with a final bin for all others."""
        bins = (
            pc.index_in(self.bare_words, pa.array(common))
            .fill_null(len(common))
            .to_numpy()
        )
        words = self.words
        return count_matrix(
            words.rows, bins[words.ids], len(words.per_text), len(common) + 1
        )


def _language_column(docs: DataFrame, column: str) -> Column:
    language_col = col(column) if column in docs.columns else lit(None)
    return coalesce(language_col.cast("string"), lit(UNDETERMINED)).alias("language")


def _map_distinct_texts(
    texts: DataFrame, result_type: str, batch_fn: Callable
) -> DataFrame:
    """Compute ``figures`` with ``batch_fn``, then deduplicate by language and text hash."""
    result_df = add_columns(
        texts, struct("language", "text"), f"figures {result_type}", batch_fn
    )
    return result_df.select("language", unhex(md5("text")), "figures").distinct()


def _find_common_words(
    texts: DataFrame, rules: QualityRules, n_common: int
) -> dict[str, list[str]]:
    votes_df = (
        _map_distinct_texts(
            texts, "array<string>", partial(_top_words_per_text, rules, n_common)
        )
        .select("language", explode("figures").alias("word"))
        .groupBy("language", "word")
        .count()
    )
    order_by = [desc("count"), length("word"), "word"]
    top_words_df = materialize(
        top_n_per_group(votes_df, ["language"], order_by, n_common, "rank")
        .groupBy("language")
        .agg(sort_array(collect_list("word")))
    )
    if len(language_rows := top_words_df.take(MAX_LANGUAGES + 1)) > MAX_LANGUAGES:
        raise ValueError(f"the documents have more than {MAX_LANGUAGES} languages")
    return {language: [NON_ALPHA_WORD, *words] for language, words in language_rows}


def _top_words_per_text(
    rules: QualityRules, n_common: int, docs: pa.StructArray
) -> Columns:
    """Return the most frequent words of each text that passes the base rules."""
    profile = _TextProfile(docs.field("text"), rules)
    words = profile.words
    encoded = profile.bare_words.dictionary_encode()
    sort_keys = pa.table(
        {"length": pc.utf8_length(encoded.dictionary), "word": encoded.dictionary}
    )
    order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in ("length", "word")]
    )
    ranks = np.argsort(order.to_numpy())[encoded.indices.to_numpy()]
    vocab_size = max(len(order), 1)
    has_alnum = pc.not_equal(profile.bare_words, NON_ALPHA_WORD).to_numpy(
        zero_copy_only=False
    )
    is_eligible = has_alnum[words.ids] & ~profile.base_failed[words.rows]
    keys, counts = np.unique(
        (words.rows * vocab_size + ranks[words.ids])[is_eligible], return_counts=True
    )
    rows, ranks = np.divmod(keys[np.lexsort((-counts, keys // vocab_size))], vocab_size)
    is_top = (
        np.arange(len(rows)) - rows.searchsorted(np.arange(len(docs)))[rows] < n_common
    )
    offsets = rows[is_top].searchsorted(np.arange(len(docs) + 1)).astype(np.int32)
    return (
        pa.ListArray.from_arrays(
            offsets, encoded.dictionary.take(order.take(ranks[is_top]))
        ),
    )


def _measure_shares(
    rules: QualityRules, common: dict[str, list[str]], docs: pa.StructArray
) -> Columns:
    """Return quantized class shares, then word shares, for each text that passes the base rules."""
    profile = _TextProfile(docs.field("text"), rules)
    languages = docs.field("language")
    class_shares = _normalize_counts(profile.class_counts())
    quantized = [[] for _ in range(len(docs))]
    for language in common.keys() & set(languages.to_pylist()):
        shares = np.hstack(
            [
                class_shares,
                _normalize_counts(profile.word_counts(common[language]))[:, :-1],
            ]
        )
        matches_language = pc.equal(languages, language).to_numpy(zero_copy_only=False)
        for row in np.flatnonzero(matches_language & ~profile.base_failed):
            quantized[row] = np.rint(SHARE_STEPS * shares[row]).astype(np.int32)
    return (quantized,)


def _build_smoothed_references(
    language_stats: list[tuple],
    common: dict[str, list[str]],
    n_common: int,
    prior_documents: float,
) -> list[LanguageReference]:
    """Build smoothed references from ``(language, text count, shares)`` rows."""
    if not language_stats:
        return []
    n_classes = len(CLASSES)
    n_texts = np.array([n for _, n, _ in language_stats])
    observed = np.zeros((len(language_stats), N_MEDIANS + n_common))
    ranked_words = []
    for row, (language, _, shares) in zip(observed, language_stats):
        by_share = sorted(zip(shares[N_MEDIANS:], common[language][1:]), reverse=True)
        row[: len(shares)] = [*shares[:N_MEDIANS], *(share for share, _ in by_share)]
        ranked_words.append((NON_ALPHA_WORD, *(word for _, word in by_share)))
    prior = np.quantile(observed, 0.5, axis=0, weights=n_texts, method="inverted_cdf")
    smoothed = prior + (n_texts / (n_texts + prior_documents))[:, None] * (
        observed - prior
    )
    threshold_scales = np.minimum(
        n_texts / n_texts.sum() / ESTABLISHED_SHARE, 1
    ).tolist()

    references = []
    for (language, *_), words, smoothed_row, scale in zip(
        language_stats, ranked_words, smoothed, threshold_scales
    ):
        class_shares = smoothed_row[:n_classes]
        common_shares = smoothed_row[n_classes:][: len(words)]
        word_shares = _normalize_counts(
            np.append(common_shares, max(1 - common_shares.sum(), 0))
        )
        references.append(
            LanguageReference(
                language, class_shares / class_shares.sum(), words, word_shares, scale
            )
        )
    return references


def _evaluate_rules(
    references: list[LanguageReference], rules: QualityRules, docs: pa.StructArray
) -> Columns:
    texts = docs.field("text")
    languages = docs.field("language").to_numpy(zero_copy_only=False)
    profile = _TextProfile(texts, rules)
    n_words = profile.words.per_text
    class_counts = profile.class_counts()
    best_languages = np.full(len(texts), None)
    distances = np.full((2, len(texts)), np.nan)
    best_ratio = np.full(len(texts), np.inf)
    for reference in references:
        char_distance, char_ratio = _compare_to_reference(
            class_counts,
            reference.class_shares,
            rules.max_char_distance,
            rules.guard_chars,
        )
        word_distance, word_ratio = _compare_to_reference(
            profile.word_counts(reference.words),
            reference.word_shares,
            rules.max_word_distance,
            rules.guard_words,
        )
        threshold_scale = np.where(
            languages == reference.language, 1, reference.standing
        )
        ratio = np.maximum(char_ratio, word_ratio) / threshold_scale
        is_better = (ratio < best_ratio) & (n_words > 0)
        best_languages[is_better], best_ratio[is_better] = (
            reference.language,
            ratio[is_better],
        )
        distances[:, is_better] = char_distance[is_better], word_distance[is_better]
    exceeds_threshold = np.isfinite(best_ratio) & (best_ratio > 1)
    return (
        n_words,
        class_counts.sum(axis=1) - class_counts[:, SPACE],
        class_counts[:, SYMBOL],
        _count_repeated_lines(texts),
        profile.n_repeat_words,
        profile.base_failed,
        ~(profile.base_failed | exceeds_threshold),
        best_languages,
        *(pa.array(distance, from_pandas=True) for distance in distances),
    )


def _compare_to_reference(
    counts: np.ndarray, reference: np.ndarray, max_distance: float, min_sample_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each histogram's distance and its ratio to the sample-size-adjusted threshold."""
    sample_size = counts.sum(axis=1)
    distance = jensen_shannon_distance(counts, reference)
    # Expected divergence of a sample of this size drawn from the reference itself.
    noise = (len(reference) - 1) / (8 * math.log(2) * np.maximum(sample_size, 1))
    return distance, np.where(
        sample_size >= min_sample_size, distance / np.sqrt(max_distance**2 + noise), 0.0
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = np.flatnonzero(words.rows[:-2] == words.rows[2:])
    vocab_size = len(words.vocabulary)
    ngram_ids = words.rows[starts] * vocab_size + words.ids[starts]
    for offset in (1, 2):
        ngram_ids, _ = pd.factorize(ngram_ids * vocab_size + words.ids[starts + offset])
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return np.bincount(words.rows[is_repeated], minlength=len(words.per_text))


def _count_repeated_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_ltrim_whitespace(lines.values), "")
    rows = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_ids = lines.values.filter(has_word).dictionary_encode().indices.to_numpy()
    is_duplicate = pd.Index(rows * len(line_ids) + line_ids).duplicated()
    return np.bincount(rows[is_duplicate], minlength=len(texts))


def _normalize_counts(counts: np.ndarray | Sequence[float]) -> np.ndarray:
    return np.divide(counts, np.maximum(np.sum(counts, axis=-1, keepdims=True), 1))


def _entropy(shares: np.ndarray) -> np.ndarray:
    return -(shares * np.log2(np.where(shares > 0, shares, 1))).sum(axis=-1)


def _character_class(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return UPPER if category == "Lu" else LOWER
    if category[0] == "N":
        return DIGIT
    if character in string.whitespace:
        return SPACE
    if character in SYMBOLS:
        return SYMBOL
    return MARK if character in SENTENCE_MARKS else OTHER


@cache
def _class_table() -> np.ndarray:
    return character_table(_character_class, np.uint8)

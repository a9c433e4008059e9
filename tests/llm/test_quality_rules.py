"""Test base metrics against their definitions and divergence rules on synthetic prose and junk."""

import math
import random
from collections import Counter
from dataclasses import replace
from operator import itemgetter
from statistics import mean, median

import numpy as np
import pytest

from baitwise.llm.quality_rules import (
    BASE_METRICS,
    QualityRules,
    apply_rules,
    fit_references,
    jensen_shannon_distance,
)
from baitwise.llm.text import SENTENCE_MARKS
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_docs_df,
    prose,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)

LABELLED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, lang string"


def figures_of(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for i in range(3)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeated,
        len(words) < 50 or 100 * n_repeated > 50 * len(words),
    )


def class_counts(text):
    predicates = [str.islower, str.isupper, str.isdigit, str.isspace]
    predicates += [SENTENCE_MARKS.__contains__, "#*$%&|<>".__contains__]
    counts = [sum(map(predicate, text)) for predicate in predicates]
    return [*counts, len(text) - sum(counts)]


def word_counts(text):
    normalized = (word.lower().strip(SENTENCE_MARKS) for word in split_words(text))
    return Counter(word if any(map(str.isalnum, word)) else "" for word in normalized)


def most_common(counts, n):
    return sorted(counts, key=lambda word: (-counts[word], len(word), word))[:n]


def reference_js_distance(counts, reference_probs, threshold):
    """Return the Jensen-Shannon distance and its ratio to the noise-adjusted threshold."""
    pairs = [
        (count / sum(counts), prob)
        for count, prob in zip(counts, reference_probs, strict=True)
    ]
    divergence = sum(
        p * math.log2(2 * p / sum(pair)) / 2 for pair in pairs for p in pair if p
    )
    noise = (len(reference_probs) - 1) / (8 * math.log(2) * sum(counts))
    return math.sqrt(divergence), math.sqrt(divergence / (threshold**2 + noise))


def verdicts(spark, rows):
    docs = make_df(spark, rows, LABELLED_DOCS_SCHEMA)
    return dict(collect_rows(apply_rules(docs, fit_references(docs)), "doc_id", "kept"))


def make_junk_texts(rng):
    words = prose(rng, 300).split()
    rare_words = [word for word in words if len(word) > 5]
    return [
        "### ".join(words),
        " ".join(words).upper(),
        " | ".join(rare_words),
        " ".join(rare_words),
    ]


@pytest.fixture(scope="module")
def references(spark):
    rng = random.Random(0)
    rows = [
        (prose(rng, 200, language), language)
        for language in ("aa", "bb")
        for _ in range(20)
    ]
    rows += [(text, "aa") for text in [*make_junk_texts(rng), *EDGE_CASE_TEXTS]] + [
        (make_junk_texts(rng)[0], "lone")
    ]
    rows += [(prose(rng, 200, "cc"), None) for _ in range(5)]
    docs = make_df(spark, [(None, *row) for row in rows], LABELLED_DOCS_SCHEMA)
    return fit_references(with_conflicting_columns(docs, "word", "n", "language"))


def test_base_metrics_match_definitions(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "É", "#", "<>", " ", " ", "\n", "\r", "\t", " "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=size)) for size in range(300)),
    ]
    filler = [f"w{number}" for number in range(50)]
    texts += [" ".join(["a"] * n + filler[n:]) for n in (25, 26)] + [
        " ".join(filler[1:])
    ]
    result = apply_rules(
        with_conflicting_columns(make_docs_df(spark, texts), "kept", "n_words"), []
    )
    expected = [(*metrics, not metrics[-1]) for metrics in map(figures_of, texts)]
    assert (
        collect_rows(result.orderBy("doc_id"), *BASE_METRICS, "base_failed", "kept")
        == expected
    )


def test_fits_reference_per_language_and_downweights_small_samples(references):
    assert [reference.language for reference in references] == [
        "aa",
        "bb",
        "lone",
        "und",
    ]
    assert [reference.standing < 0.5 for reference in references] == [
        False,
        False,
        True,
        False,
    ]
    assert set(SYLLABLES["bb"]) <= set(references[1].words)


def test_fitted_reference_matches_definition_with_ties_and_duplicates(spark):
    rng = random.Random(3)
    texts = [prose(rng, rng.randrange(50, 90), "bb") for _ in range(7)]
    rows = [(1, text, "bb") for text in [*texts, *[texts[0]] * 50, "too short", None]]
    (reference,) = fit_references(
        make_df(spark, rows, LABELLED_DOCS_SCHEMA).repartition(3)
    )
    counts_by_doc = list(map(word_counts, texts))
    words = most_common(
        Counter(word for counts in counts_by_doc for word in most_common(counts, 24)),
        24,
    )
    word_probs = {
        word: mean(counts[word] / counts.total() for counts in counts_by_doc)
        for word in ["", *words]
    }
    assert dict(zip(reference.words, reference.word_shares)) == pytest.approx(
        word_probs, abs=1e-3
    )
    probs_by_class = zip(
        *([n / len(text) for n in class_counts(text)] for text in texts)
    )
    medians = np.array(list(map(median, probs_by_class)))
    assert reference.class_shares == pytest.approx(medians / medians.sum(), abs=2e-3)


def test_filter_results_match_definition_and_ties_use_first_reference(
    spark, references
):
    rng = random.Random(4)
    references = [*references, replace(references[0], language="twin")]
    texts = [
        f"{prose(rng, 50 * size, rng.choice([*SYLLABLES]))} " for size in range(1, 40)
    ]
    texts = [
        text + rng.choice(make_junk_texts(rng))[: rng.randrange(3000)] for text in texts
    ]
    rows = [
        (doc_id, text, rng.choice(["aa", "lone", None]))
        for doc_id, text in enumerate(texts)
    ]
    expected = []
    for doc_id, text, language in rows:
        counts, candidates = word_counts(text), []
        for reference in references:
            vocab_counts = [counts[word] for word in reference.words]
            char_scores = reference_js_distance(
                class_counts(text), reference.class_shares, 0.25
            )
            word_scores = reference_js_distance(
                [*vocab_counts, counts.total() - sum(vocab_counts)],
                reference.word_shares,
                0.28,
            )
            weight = (
                1 if reference.language == (language or "und") else reference.standing
            )
            distance_ratio = max(char_scores[1], word_scores[1]) / weight
            candidates.append(
                (distance_ratio, reference.language, char_scores[0], word_scores[0])
            )
        distance_ratio, *best_match = min(
            candidates, key=lambda candidate: candidate[0]
        )
        expected.append((doc_id, distance_ratio <= 1, *best_match))
    assert {kept for _, kept, *_ in expected} == {True, False}
    result = apply_rules(make_df(spark, rows, LABELLED_DOCS_SCHEMA), references)
    columns = ("doc_id", "kept", "reference", "char_distance", "word_distance")
    assert_same_rows(result.select(*columns), expected)


def test_duplicate_junk_and_small_language_samples_do_not_affect_other_results(
    spark, medium_dir
):
    rows = list(
        map(
            itemgetter("doc_id", "text", "lang"),
            read_table_rows(medium_dir, "documents"),
        )
    )
    baseline = verdicts(spark, rows)
    dropped = [
        text
        for doc_id, text, _ in rows
        if not baseline[doc_id] and not figures_of(text)[-1]
    ]
    junk_rows = [(-1, text, None) for text in dropped[:5]]
    junk_rows += [(-1, min(dropped, key=len), "en")] * 10_000
    assert verdicts(spark, rows + junk_rows) == {**baseline, -1: False}

    downsampled = [row for row in rows if row[2] == "en"]
    for language, n_texts in {"de": 1, "fr": 2, "es": 4}.items():
        downsampled += [row for row in rows if row[2] == language and baseline[row[0]]][
            :n_texts
        ]
    assert verdicts(spark, downsampled).items() <= baseline.items()


def test_keeps_prose_and_rejects_junk_that_passes_base_rules(spark, references):
    rng = random.Random(2)
    clean_texts = [
        prose(rng, size, language) for size in (50, 5000) for language in ("aa", "bb")
    ]
    result = apply_rules(
        make_docs_df(spark, [None, *clean_texts, *make_junk_texts(rng)]), references
    ).orderBy("doc_id")
    rows = collect_rows(result, "base_failed", "kept", "reference")
    assert rows[:5] == [
        (True, False, None),
        *[(False, True, "aa"), (False, True, "bb")] * 2,
    ]
    assert {row[:2] for row in rows[5:]} == {(False, False)}


def test_histogram_with_too_few_samples_does_not_reject_text(spark, references):
    docs = make_docs_df(spark, ["$$$ 123 ###", "$$$ 123 " + "#" * 200])
    result = apply_rules(docs, references, QualityRules(min_words=1)).orderBy("doc_id")
    assert collect_rows(result, "kept") == [(True,), (False,)]


def test_jensen_shannon_distance():
    distances = jensen_shannon_distance(
        np.array([[5, 0], [0, 2], [3, 3]]), np.array([1.0, 0.0])
    )
    assert distances == pytest.approx([0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5])


def test_empty_input(spark):
    docs = make_df(spark, [], LABELLED_DOCS_SCHEMA)
    assert apply_rules(docs, fit_references(docs)).count() == 0

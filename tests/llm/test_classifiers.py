"""Tests for the quality, toxicity and language models, evaluated on held-out synthetic texts."""

import math
import random
import re
from collections import Counter
from functools import reduce
from itertools import combinations, product
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
import regex
import zstandard
from xxhash import xxh3_64_intdigest

from baitwise.llm import quality_classifier, toxicity
from baitwise.llm.factorization import FactorizationMachine
from baitwise.llm.language_id import fit_language_model, identify_languages
from baitwise.llm.quality_classifier import fit_quality, score_quality
from baitwise.llm.sampling import BinarySample, SampleLimits, sample_texts
from baitwise.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_docs_df,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
parametrize_classifiers = pytest.mark.parametrize(
    ("fit", "score"), [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]
)


def make_labelled_docs(spark, rows):
    labels = [(doc_id, label, label) for doc_id, (_, label) in enumerate(rows)]
    return make_docs_df(spark, [text for text, _ in rows]), make_df(
        spark, labels, LABELS_SCHEMA
    )


def collect_scores(scored):
    return np.array(collect_rows(scored.orderBy("doc_id"), "score")).ravel()


def spoiled(rng, n_words):
    words = prose(rng, n_words).split()
    return rng.choice(
        ["$$$ ".join(words), "!! ".join(words).upper(), " | ".join(words)]
    )


def make_text_with_terms(rng, terms, n_words=60, language="aa"):
    words = [*prose(rng, n_words, language).split(), *terms]
    return " ".join(rng.sample(words, len(words)))


def make_random_words(rng, n_words):
    return ["".join(rng.choices(ascii_lowercase, k=8)) for _ in range(n_words)]


def train_and_flag_toxic(spark, n_train, texts, labels):
    sample = BinarySample(
        pa.array(texts[:n_train]), labels[:n_train], labels[:n_train].mean()
    )
    model = toxicity.fit_sample(sample, rank=8)
    return (
        collect_scores(score_toxicity(make_docs_df(spark, texts[n_train:]), model))
        >= 0.7
    )


def test_samples_are_bounded_distinct_and_independent_of_partitioning(spark):
    rows = (
        [(f"text {n:03}", 0) for n in range(100)]
        + [("copy", 1)] * 50
        + [("other", None)]
    )
    rows += [(f"{n:030}", 2) for n in range(20)] + [("x" * 101, 2)]
    docs, labels = make_labelled_docs(spark, rows)
    sample, repartitioned_sample = (
        sorted(
            collect_rows(
                sample_texts(df, "toxic", SampleLimits(5, 100), labels), "label", "text"
            )
        )
        for df in (docs, docs.repartition(3))
    )
    assert (
        sample == repartitioned_sample
        and [label for label, _ in sample] == [0] * 5 + [1] + [2] * 3
    )


def test_learns_class_with_only_2_mib_texts(spark):
    # A synthetic word stands in for an insult.
    rng = random.Random(9)

    def make_positive_text(n_words):
        return make_text_with_terms(rng, ["GROBNIK$$$"] * (n_words // 4), n_words, "cc")

    long_texts = [
        (make_positive_text(20_000).encode() * 30)[: 2 << 20].decode(errors="ignore")
        for _ in range(3)
    ]
    rows = [(text, 1) for text in long_texts] + [(prose(rng, 300), 0) for _ in range(9)]
    docs, labels = make_labelled_docs(spark, rows)
    test_docs = make_docs_df(spark, [prose(rng, 300), make_positive_text(300)])
    for fit, score in ((fit_quality, score_quality), (fit_toxicity, score_toxicity)):
        negative_score, positive_score = collect_scores(
            score(test_docs, fit(docs, labels))
        )
        assert negative_score < 0.5 < positive_score
    predictions = identify_languages(
        test_docs, fit_language_model(docs.join(labels, "doc_id"), language="toxic")
    )
    assert_same_rows(
        predictions.select("doc_id", "nearest_language"), [(0, "0"), (1, "1")]
    )


def test_quality_scores_match_per_window_compression_reference(spark):
    rng = random.Random(10)
    texts = pa.array([make_text(rng, 200) for make_text in (prose, spoiled) * 30])
    model = quality_classifier.fit_sample(
        BinarySample(texts, np.arange(60) % 2 == 0, 0.7)
    )

    def compressed_size(window, dictionary):
        params = zstandard.ZstdCompressionParameters.from_level(
            1,
            source_size=1024,
            dict_size=32 << 10,
            write_content_size=False,
            write_dict_id=False,
        )
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            dict_data=zstd_dict, compression_params=params
        )
        return len(compressor.compress(window))

    test_texts = [
        make_text(rng, n) for make_text in (prose, spoiled) for n in (1, 150, 900)
    ]
    expected = []
    for doc_id, text in enumerate(map(str.encode, test_texts)):
        step = len(text) // max(1, round(len(text) / 1024)) + 1
        windows = [text[start : start + step] for start in range(0, len(text), step)]
        bad_size, good_size = (
            sum(
                min(compressed_size(window, dictionary) for dictionary in dictionaries)
                for window in windows
            )
            for dictionaries in (model.bad, model.good)
        )
        difference = (bad_size - good_size) / len(text)
        logit_shift = (
            (model.slope * difference + model.intercept) * len(text) / (len(text) + 128)
        )
        expected.append(
            (doc_id, 0.7 / (0.7 + 0.3 * math.exp(-logit_shift)), difference)
        )
    assert_same_rows(
        score_quality(make_docs_df(spark, test_texts), model).drop("text"), expected
    )


def test_quality_separates_prose_from_junk_at_any_position(spark):
    rng = random.Random(0)
    rows = [(prose(rng, 200), 1) for _ in range(90)] + [
        (spoiled(rng, 200), 0) for _ in range(45)
    ]
    model = fit_quality(*make_labelled_docs(spark, rows))
    sizes = [40, 200, 200, 20_000]
    texts = [prose(rng, size) for size in sizes] + [
        spoiled(rng, size) for size in sizes
    ]
    texts += [f"{prose(rng, 2000)}\n{spoiled(rng, 20_000)}", "", None]
    scores = collect_scores(score_quality(make_docs_df(spark, texts), model))
    assert scores[:4].min() > 0.8 and scores[4:9].max() < 0.3
    assert scores[9:] == pytest.approx(91 / 137)


def test_repeated_words_score_as_low_quality(spark):
    rng = random.Random(5)

    def make_repetitive_text():
        return "".join(f"{word} " * 60 for word in prose(rng, 4).split())

    junk = [spoiled(rng, 200) for _ in range(45)] + [
        make_repetitive_text() for _ in range(15)
    ]
    rows = [(prose(rng, 200), 1) for _ in range(240)] + [(text, 0) for text in junk]
    docs = make_docs_df(
        spark,
        [make_repetitive_text() for _ in range(50)]
        + [prose(rng, 200) for _ in range(50)],
    )
    scores = collect_scores(
        score_quality(docs, fit_quality(*make_labelled_docs(spark, rows)))
    )
    assert scores[:50].max() < 0.5 < scores[50:].min()


def test_detects_toxic_terms_regardless_of_case_inflection_and_position(spark):
    # Synthetic words stand in for insults.
    rng = random.Random(1)
    insults = ["grobnik", "snarfle", "wuzzock"]
    rows = [
        (make_text_with_terms(rng, rng.choices(insults, k=3 * label)), label)
        for label in [0, 0, 0, 1] * 50
    ]
    model = fit_toxicity(*make_labelled_docs(spark, rows))
    texts = [
        make_text_with_terms(rng, ["GROBNIK!", "(snarfle)", "you-wuzzock"]),
        make_text_with_terms(rng, ["grobniks", "snarfled", "wuzzocks", "grobnikish"]),
        f"{prose(rng, 5000)} {make_text_with_terms(rng, insults * 15)}",
        *(
            f"{prose(rng, n)} {make_text_with_terms(rng, insults)} {prose(rng, 5000 - n)}"
            for n in (0, 230)
        ),
        *(prose(rng, size) for size in (0, 60, 20_000)),
    ]
    scores = collect_scores(score_toxicity(make_docs_df(spark, texts), model))
    assert scores[:5].min() > 0.7 and scores[5:].max() < 0.2


def test_toxicity_matches_max_window_score_of_pairwise_reference(spark):
    def hash_terms(word):
        forms = enumerate([word, word[:4], word[:5], word[:7]])
        return [
            xxh3_64_intdigest(form.encode()) >> 24 ^ form_index
            for form_index, form in forms
        ]

    rng = random.Random(11)
    np_rng = np.random.default_rng(11)
    vocabulary = make_random_words(rng, 5)
    terms = sorted(term for word in [*vocabulary, "th"] for term in hash_terms(word))
    fm = FactorizationMachine(
        -1.0, np_rng.normal(size=24), np_rng.normal(0, 0.5, (24, 3))
    )

    def score_window(window):
        counts = Counter(
            terms.index(t) for word in window for t in hash_terms(word) if t in terms
        )
        x = {column: count / (count + 1) for column, count in counts.items()}
        v, pairs = fm.factors, combinations(sorted(x), 2)
        interaction = float(
            sum((v[i] * v[j]) @ [1, -1, 1] * x[i] * x[j] for i, j in pairs)
        )
        return fm.bias + sum(fm.weights[i] * x[i] for i in x) + interaction, interaction

    sizes = (0, 9, 250, 251, 315, 900)
    texts = [
        "",
        *(make_text_with_terms(rng, rng.choices(vocabulary, k=6), n) for n in sizes),
    ]
    expected = []
    for doc_id, words in enumerate(re.findall(r"\w+", text.lower()) for text in texts):
        starts = [*range(0, len(words) - 256, 64), max(len(words) - 256, 0)]
        logit, interaction = max(
            score_window(words[start : start + 256]) for start in starts
        )
        expected.append((doc_id, 1 / (1 + math.exp(-logit)), interaction))
    scored = score_toxicity(
        make_docs_df(spark, texts), ToxicityModel(np.array(terms), fm)
    )
    assert_same_rows(scored.drop("text"), expected)


def test_toxicity_is_robust_to_label_noise(spark):
    # Synthetic words stand in for insults, and one clean text in thirty is mislabelled as toxic.
    rng = random.Random(4)
    insults = [f"{letter}uzzock" for letter in "bcfgjklmpq"]
    labels = np.arange(1200) % 8 == 0
    texts = [
        make_text_with_terms(rng, rng.choices(insults, k=4 * label), 150)
        for label in labels
    ]
    noisy_labels = (labels | (np.arange(1200) % 30 == 1))[:800]
    model = toxicity.fit_sample(
        BinarySample(pa.array(texts[:800]), noisy_labels, noisy_labels.mean()), rank=8
    )
    flagged = (
        collect_scores(score_toxicity(make_docs_df(spark, texts[800:]), model)) >= 0.7
    )
    assert (
        flagged[labels[800:]].mean() >= 0.95 and flagged[~labels[800:]].mean() <= 0.02
    )


def test_interactions_outperform_additive_model_on_xor_labels(spark):
    # Each synthetic epithet is toxic with one synthetic group and harmless with the other.
    rng = random.Random(2)
    cases = list(product(["weeds", "pests"], ["zorbians", "quilfolk"])) * 100
    texts = [make_text_with_terms(rng, case, 30) for case in cases]
    labels = np.array([True, False, False, True] * 100)
    sample = BinarySample(pa.array(texts[:300]), labels[:300], 0.5)

    def accuracy(rank):
        scored = score_toxicity(
            make_docs_df(spark, texts[300:]), toxicity.fit_sample(sample, rank)
        )
        return np.mean((collect_scores(scored) >= 0.5) == labels[300:])

    assert accuracy(rank=8) >= 0.95 and accuracy(rank=0) <= 0.75


def test_learns_hundreds_of_insults_in_high_and_low_resource_languages(spark):
    # Synthetic words stand in for insults, 150 per language.
    rng = random.Random(7)
    insults = {language: make_random_words(rng, 150) for language in SYLLABLES}
    languages = np.array(rng.choices([*SYLLABLES], [60, 25, 15], k=6000))
    labels = np.arange(6000) % 2 == 0
    texts = [
        make_text_with_terms(
            rng, rng.choices(insults[language], k=4 * label), 30, language
        )
        for language, label in zip(languages, labels)
    ]
    flagged = train_and_flag_toxic(spark, 4500, texts, labels)
    for language in SYLLABLES:
        assert flagged[(labels & (languages == language))[4500:]].mean() >= 0.9
    assert flagged[~labels[4500:]].mean() <= 0.01


def test_learns_interaction_between_rare_neutral_group_term_and_epithet(spark):
    # Insults, epithets and groups are synthetic. Each group is equally common in both classes.
    rng = random.Random(8)
    epithets = ["weeds", "pests"]
    insults = make_random_words(rng, 20)
    base_labels = [True, False] * 1000
    cases = [
        [*rng.choices(insults, k=3 * label), rng.choice(epithets)]
        for label in base_labels
    ]
    cases += list(product(epithets, ["zorbians", "quilfolk"])) * 75
    labels = np.array(base_labels + [True, False, False, True] * 75)
    flagged = train_and_flag_toxic(
        spark, 2100, [make_text_with_terms(rng, case, 30) for case in cases], labels
    )
    assert np.mean(flagged == labels[2100:]) >= 0.95


xfail_low_recall = pytest.mark.xfail(
    reason="rare epithets get no factors, which leaves recall at 0.87"
)


@pytest.mark.parametrize(
    ("n_groups", "skew"), [(12, 0), pytest.param(3, 1, marks=xfail_low_recall)]
)
def test_flags_epithet_group_pairs_but_not_same_category_pairs(spark, n_groups, skew):
    # Epithets and groups are synthetic. Most pairs are too rare to be learned individually.
    rng = random.Random(13)
    term_counts = [(1, 1), (3, 0), (0, 3), (0, 0), (1, 0)] * 600
    epithets = make_random_words(rng, 60)
    groups = make_random_words(rng, n_groups)
    weights = [rank**-skew for rank in range(1, len(epithets) + 1)]
    cases = (
        rng.choices(epithets, weights, k=m) + rng.choices(groups, k=n)
        for m, n in term_counts
    )
    texts = [make_text_with_terms(rng, case, 25) for case in cases]
    labels = np.all(term_counts, axis=1)
    sample = BinarySample(pa.array(texts[:2500]), labels[:2500], labels.mean())
    padded_texts = [
        f"{prose(rng, 200)} {text} {prose(rng, 200)}" for text in texts[2500:]
    ]
    test_docs = make_docs_df(spark, padded_texts)
    is_toxic = labels[2500:]

    pairwise_flagged, additive_flagged = (
        collect_scores(score_toxicity(test_docs, toxicity.fit_sample(sample, rank)))
        >= 0.7
        for rank in (8, 0)
    )
    assert (
        pairwise_flagged[is_toxic].mean() >= 0.9
        and pairwise_flagged[~is_toxic].mean() <= 0.02
    )
    assert additive_flagged[is_toxic].mean() < 0.2


def test_flags_rare_pair_among_many_insults_only_when_terms_are_close(spark):
    # Insults, epithets and groups are synthetic. One training text in forty has an epithet-group pair.
    rng = random.Random(12)
    epithets = ["weeds", "pests"]
    insults = make_random_words(rng, 300)
    base_labels = [True, False] * 1950
    cases = [
        [*rng.choices(insults, k=4 * label), rng.choice(epithets)]
        for label in base_labels
    ]
    cases[1:80:2] = [["zorbians"], ["quilfolk"]] * 20
    pairs = list(product(epithets, ["zorbians", "quilfolk"])) * 25
    is_slur = np.array([True, False, False, True] * 25)
    train_texts = pa.array(
        [make_text_with_terms(rng, case, 40) for case in cases + pairs]
    )
    model = toxicity.fit_sample(
        BinarySample(train_texts, np.append(base_labels, is_slur), 0.5), rank=8
    )

    padding = prose(rng, 2500)
    near_texts = [
        f"{padding} {make_text_with_terms(rng, pair, 40)} {padding}" for pair in pairs
    ]
    far_texts = [f"{epithet} {padding} {group}" for epithet, group in pairs[:4]]
    scored = score_toxicity(make_docs_df(spark, near_texts + far_texts), model).orderBy(
        "doc_id"
    )
    scores, interactions = np.array(collect_rows(scored, "score", "interaction")).T
    assert (
        np.mean((scores[:100] >= 0.7) == is_slur) >= 0.95 and scores[100:].max() < 0.7
    )
    assert interactions[:100][is_slur].min() > 1


@parametrize_classifiers
def test_edge_case_rows_and_labels_score_between_0_and_1(spark, fit, score):
    docs = make_df(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (4, EDGE_CASE_TEXTS[4]), (None, "no id")],
        DOCS_SCHEMA,
    )
    label_rows = [(key, key % 2) for key in range(10)] + [
        (4, 0),
        (4, 1),
        (5, None),
        (6, 7),
        (None, 1),
    ]
    labels = with_conflicting_columns(
        make_df(
            spark, [(key, label, label) for key, label in label_rows], LABELS_SCHEMA
        ),
        "text",
    )
    docs = with_conflicting_columns(docs, "score", "quality", "toxic", "draw")
    rows = collect_rows(score(docs, fit(docs, labels)), "text", "score")
    assert len(rows) == 12 and all(0 <= value <= 1 for _, value in rows)
    assert len(set(rows)) == len(dict(rows)) and dict(rows)[None] == dict(rows)[""]


@parametrize_classifiers
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, fit, score):
    docs, labels = make_labelled_docs(spark, [("some text", 1), ("more text", 1)])
    assert collect_scores(score(docs, fit(docs, labels))) == pytest.approx([0.75, 0.75])
    empty_model = fit(*make_labelled_docs(spark, []))
    assert collect_scores(score(docs, empty_model)).tolist() == [0.5, 0.5]
    assert score(make_docs_df(spark, []), empty_model).count() == 0


def test_identifies_known_languages_and_rejects_unknown_ones(spark):
    rng = random.Random(3)
    rows = [
        (1, prose(rng, rng.randrange(5, 300), lang), lang) for lang in [*SYLLABLES] * 30
    ]
    rows += [(2, "123", "digits"), (3, None, "aa"), (None, prose(rng, 50), None)]
    model = fit_language_model(
        with_conflicting_columns(
            make_df(spark, rows, f"{DOCS_SCHEMA}, lang string"), "language"
        )
    )
    assert list(model.languages) == sorted([*SYLLABLES] * 6)

    known_texts = [
        prose(rng, size, lang) for size in (12, 20_000) for lang in SYLLABLES
    ]
    unknown_texts = [
        "это совсем другой язык " * 9,
        "kuka tahansa voi kirjoittaa suomeksi tyyppi " * 9,
    ]
    non_alpha_texts = [None, "", " 12 + 3! 😀", "́"]
    docs = with_conflicting_columns(
        make_docs_df(spark, known_texts + unknown_texts + non_alpha_texts),
        "score",
        "language",
    )
    predictions = identify_languages(docs, model).orderBy("doc_id")
    languages, nearest, scores = zip(
        *collect_rows(predictions, "language", "nearest_language", "score")
    )
    assert languages == (*SYLLABLES, *SYLLABLES, *["und"] * 6)
    assert set(nearest[6:8]) <= SYLLABLES.keys() and set(nearest[8:]) == {"und"}
    assert all(0.3 < score <= 1 for score in scores[:6]) and set(scores[8:]) == {0.0}


def test_cosine_similarity_matches_reference_with_edge_cases_ties_and_duplicates(spark):
    def count_hashed_ngrams(text):
        words = regex.findall(r"[\p{L}\p{M}]+", text or "")
        char_codes = [
            ord(c.lower()[0]) | c.isalpha() << 24
            for c in f" {' '.join(words)} "
            if words
        ]
        ngrams = Counter(
            ngram
            for n in (1, 2, 3)
            for ngram in zip(*(char_codes[i:] for i in range(n)))
        )
        counts = np.zeros(1 << 13)
        for ngram, count in ngrams.items():
            counts[
                reduce(lambda h, c: (h ^ c) * 0x9E3779B9 % 2**32, ngram, 0) >> 19
            ] += count
        return counts

    rng = random.Random(13)
    rows = [(1, prose(rng, 60, lang), lang) for lang in ["bb", "cc"] * 8]
    rows += [(1, text, "twin") for _, text, lang in rows if lang == "bb"] + rows[:1] * 5
    model = fit_language_model(make_df(spark, rows, f"{DOCS_SCHEMA}, lang string"))
    idf = 1 + np.log(
        (1 + len(rows))
        / (1 + sum(count_hashed_ngrams(text) > 0 for _, text, _ in rows))
    )
    assert np.array_equal(
        *(model.centroids[model.languages == lang] for lang in ("bb", "twin"))
    )

    texts = [*EDGE_CASE_TEXTS, *(prose(rng, 30, lang) for lang in SYLLABLES)]
    predictions = identify_languages(make_docs_df(spark, texts), model).orderBy(
        "doc_id"
    )
    for text, (lang, score) in zip(
        texts, collect_rows(predictions, "nearest_language", "score"), strict=True
    ):
        vector = np.sqrt(count_hashed_ngrams(text)) * idf
        similarities = [
            vector @ centroid / (np.linalg.norm(vector) or 1)
            for centroid in model.centroids
        ]
        assert (
            lang
            == (model.languages[np.argmax(similarities)] if vector.any() else "und")
            != "twin"
        )
        assert score == pytest.approx(max(similarities), abs=1e-5)


def test_language_is_undetermined_without_training_data(spark):
    model = fit_language_model(make_df(spark, [], f"{DOCS_SCHEMA}, lang string"))
    predictions = identify_languages(make_docs_df(spark, EDGE_CASE_TEXTS), model)
    assert collect_rows(predictions, "nearest_language", "score") == [
        ("und", 0.0)
    ] * len(EDGE_CASE_TEXTS)
    assert identify_languages(make_docs_df(spark, []), model).count() == 0

"""Test ranked search against brute-force BM25 scoring of every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from baitwise.llm.impact_lists import ImpactLists
from baitwise.llm.lexical_search import Ranking, search
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    prose,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def extract_terms(text):
    lowercased = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowercased)


def brute_force_bm25(items, docs, k, k1=20, b=50):
    term_freqs = [
        (doc_id, Counter(terms))
        for doc_id, text in docs
        if (terms := extract_terms(text))
    ]
    n_docs = len(term_freqs)
    total_length = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    idf = {
        t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        for t, df in doc_freqs.items()
    }
    for item_id, text in set(items):
        scored, query_terms = [], set(extract_terms(text))
        for doc_id, tf in term_freqs:
            norm = 100 - b + b * tf.total() * n_docs // total_length
            impacts = {
                t: 10**9 * tf[t] // (1000 * tf[t] + k1 * norm)
                for t in query_terms & tf.keys()
            }
            scored.append(
                (-sum(idf[t] * impacts[t] for t in impacts), doc_id is None, doc_id)
            )
        top_k = [row for row in sorted(scored) if row[0]][:k]
        yield from (
            (item_id, rank, doc_id, -score)
            for rank, (score, _, doc_id) in enumerate(top_k, 1)
        )


def make_posting_lists(impacts):
    """Build posting lists from a term-document matrix of impact scores."""
    terms, documents = impacts.nonzero()
    min_impacts = impacts.min(axis=0, where=impacts > 0, initial=10**6)
    return ImpactLists.of(terms, documents, impacts[terms, documents], min_impacts)


@settings(max_examples=500, deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 12),
    st.integers(1, 40),
    st.sampled_from([1, 10**5]),
)
def test_score_bounds_converge_to_exact_top_k(seed, k, min_score, scale):
    rng = np.random.default_rng(seed)
    impacts = scale * rng.choice([0, 0, 0, 1, 2, 3, 10], (6, rng.integers(1, 30)))
    terms = np.flatnonzero(rng.random(6) < 0.7)
    weights = rng.integers(0, 6, len(terms))
    scores = weights @ impacts[terms]
    expected = sorted(
        (-score, doc) for doc, score in enumerate(scores) if score >= min_score * scale
    )
    top_k = make_posting_lists(impacts).best(terms, weights, k, min_score * scale)
    assert list(zip(-top_k.scores, top_k.documents)) == expected[:k]


def test_terminates_early_when_top_k_is_resolved_or_min_score_is_unreachable():
    impacts = np.zeros((2, 10_000), np.int64)
    impacts[0, :5], impacts[1] = 900_000, 10**6 // np.arange(1, 10_001)
    posting_lists = make_posting_lists(impacts)
    terms = np.arange(2)
    weights = np.array([5000, 300])
    top_k = posting_lists.best(terms, weights, k=3)
    assert (
        top_k.scores.tolist() == (weights @ impacts)[:3].tolist() and top_k.n_read < 20
    )
    assert posting_lists.best(terms, weights, k=3, floor=10**10).n_read == 0


@pytest.mark.parametrize(
    ("k", "ranking"),
    [
        (4, Ranking(postings_per_shard=250)),
        (1200, Ranking(12, 75, query_bytes_per_block=300_000)),
    ],
)
def test_search_is_exact_with_duplicates_ties_and_edge_cases(
    spark, as_at_scale, k, ranking
):
    rng = random.Random(0)
    hot_text = prose(rng, 40)
    texts = [
        prose(rng, rng.randrange(1, 200), rng.choice(["aa", "bb"])) for _ in range(150)
    ]
    texts += [*EDGE_CASE_TEXTS, *[hot_text] * 70, "ÜNÏ it_S-ONE"]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    docs += [docs[0], (None, hot_text), (None, "one")]
    items = [
        *enumerate(
            [
                hot_text,
                "unheard-of",
                *EDGE_CASE_TEXTS,
                *(text[:90] for text in texts[:20]),
            ]
        )
    ]
    items += [items[0], (0, "one"), (None, "Twice")]
    result = search(
        with_conflicting_columns(
            make_df(spark, items, ITEMS_SCHEMA), "query", "name", "rank"
        ),
        with_conflicting_columns(
            make_df(spark, docs, DOCS_SCHEMA), "score", "terms", "length"
        ).repartition(3),
        k,
        ranking,
    )
    assert_same_rows(
        result, brute_force_bm25(items, docs, k, ranking.k1_tenths, ranking.b_percent)
    )


def test_term_in_every_document_of_large_corpus_returns_no_results(spark):
    docs = make_docs_df(spark, ["all"] * 600 + ["all rare"])
    result = search(make_df(spark, [(1, "all"), (2, "all rare")], ITEMS_SCHEMA), docs)
    assert_same_rows(result.select("item_id", "rank", "doc_id"), [(2, 1, 600)])


@pytest.mark.parametrize(("items", "texts"), [([], ["one"]), ([(1, "one")], [])])
def test_empty_input(spark, items, texts):
    result = search(make_df(spark, items, ITEMS_SCHEMA), make_docs_df(spark, texts))
    assert (
        result.columns == ["item_id", "rank", "doc_id", "score"] and result.count() == 0
    )

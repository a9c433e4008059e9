"""Tests for the corpus queries and pipeline on the sample tables."""

import hashlib
import html
import random
import re
import zlib
from statistics import mean

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from baitwise.distributed.checkpoints import stage
from baitwise.llm import queries
from baitwise.llm.chunks import load_tokenizer, get_tokenizer_path
from tests.building import make_arrow_table, make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    run_reference_query,
    prose,
    read_table_rows,
    with_conflicting_columns,
)


def column_by_id(data_dir, table, column):
    return {row["doc_id"]: row[column] for row in read_table_rows(data_dir, table)}


def collect_held_out_predictions(result_df, prediction_column, labels, n_folds, fold):
    rows = collect_rows(result_df, "doc_id", "held_out", "score", prediction_column)
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % n_folds == fold)
        for doc_id, held_out, *_ in rows
    )
    assert all(0 <= score <= 1 for _, _, score, _ in rows)
    return [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in labels
    ]


@pytest.mark.parametrize(
    "name",
    [
        "near_duplicate_components",
        "nearest_vectors",
        "benchmark_matches",
        "url_verdicts",
    ],
)
def test_query_matches_reference(spark, small_dir, name):
    assert_same_rows(
        getattr(queries, name)(spark, small_dir), run_reference_query(small_dir, name)
    )


@pytest.mark.parametrize(
    ("query", "label", "least_recalls"),
    [
        (queries.quality_scores, "quality", (0.8, 0.98)),
        (queries.toxicity_scores, "toxic", (0.98, 0.6)),
    ],
)
def test_classifier_meets_min_recall_on_held_out_fold(
    spark, medium_dir, query, label, least_recalls
):
    labels = column_by_id(medium_dir, "labels", label)
    predictions = collect_held_out_predictions(
        query(spark, medium_dir), "predicted", labels, 3, 1
    )
    for class_id, min_recall in enumerate(least_recalls):
        assert (
            mean(
                predicted == class_id
                for actual, predicted in predictions
                if actual == class_id
            )
            >= min_recall
        )


def test_language_classifier_meets_min_accuracy_on_held_out_fold(spark, medium_dir):
    labels = column_by_id(medium_dir, "documents", "lang")
    result_df = queries.predicted_languages(spark, medium_dir)
    assert (
        mean(
            a == b
            for a, b in collect_held_out_predictions(
                result_df, "lang_pred", labels, 4, 2
            )
        )
        >= 0.98
    )


@pytest.mark.parametrize(
    "query",
    [queries.quality_scores, queries.toxicity_scores, queries.predicted_languages],
)
def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path, query):
    def corrupt_held_out_labels(table, n_folds, fold, corrupt):
        rows = read_table_rows(small_dir, table)
        for row in rows:
            row |= (
                corrupt(row)
                if zlib.crc32(b"%d" % row["doc_id"]) % n_folds == fold
                else {}
            )
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{table}.parquet")

    corrupt_held_out_labels(
        "labels",
        3,
        1,
        lambda row: {name: 1 - row[name] for name in ("quality", "toxic")},
    )
    corrupt_held_out_labels("documents", 4, 2, lambda row: {"lang": "xx"})
    assert_same_rows(query(spark, str(tmp_path)), collect_rows(query(spark, small_dir)))


def test_quality_rules_keep_exactly_high_quality_docs_passing_base_checks(
    spark, medium_dir
):
    labels = column_by_id(medium_dir, "labels", "quality")
    verdicts = collect_rows(
        queries.quality_verdicts(spark, medium_dir), "doc_id", "base_failed", "kept"
    )
    assert all(
        kept == (labels[doc_id] and not failed)
        for doc_id, failed, kept in verdicts
        if doc_id in labels
    )


def test_page_texts_extracts_exact_article_text(spark, medium_dir):
    expected = []
    for page_id, url, page_html in (
        row.values() for row in read_table_rows(medium_dir, "pages")
    ):
        parts = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1].split(
            "<p>"
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, medium_dir), expected)


def test_token_queries_match_reference_tokenizer(spark, small_dir):
    tokenizer = load_tokenizer(get_tokenizer_path(queries.WORD_TOKENIZER))
    counts, digests = [], []
    for doc_id, text in column_by_id(small_dir, "documents", "text").items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = (
            " ".join(map(str, ids)),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 2048))
        digests.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(s.encode()).hexdigest() for s in hash_inputs),
            )
        )
    assert_same_rows(queries.token_counts(spark, small_dir), counts)
    assert_same_rows(queries.token_round_trip(spark, small_dir), digests)


def test_pipeline_packs_deduplicated_high_quality_texts(spark, small_dir):
    tokenizer = load_tokenizer(get_tokenizer_path(queries.BYTE_TOKENIZER))
    texts = column_by_id(small_dir, "documents", "text")
    quality = column_by_id(small_dir, "labels", "quality")
    result_df = corpus_pipeline.run(spark, small_dir)
    segments = collect_rows(result_df, "doc_id", "start", "length", "ids", "ids_crc32")
    for doc_id, start, length, packed_ids, checksum in segments:
        ids = [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 0]
        assert packed_ids == np.array(ids[start : start + length], "<u4").tobytes()
        assert checksum == zlib.crc32(packed_ids)
    output_doc_ids = {doc_id for doc_id, *_ in segments}
    assert (
        len({texts[doc_id] for doc_id in output_doc_ids})
        == len(output_doc_ids)
        > 0.7 * len(texts)
    )
    assert all(quality.get(doc_id, 1) for doc_id in output_doc_ids)


def test_stages_handle_edge_case_rows_and_preserve_columns(spark, tmp_path):
    rng = random.Random(0)
    clean_rows = [
        (100 + i, prose(rng, 150), rng.choice(["aa", None])) for i in range(24)
    ]
    noisy_rows = [
        (200 + i, prose(rng, 150).replace(" ", "%%% "), "aa") for i in range(24)
    ]
    labels = [(doc_id, int(doc_id < 200)) for doc_id, *_ in clean_rows + noisy_rows]
    pq.write_table(
        make_arrow_table(labels, "doc_id bigint, quality int"),
        tmp_path / "labels.parquet",
    )
    rows = [
        *clean_rows,
        *noisy_rows,
        clean_rows[0],
        (300, f"{clean_rows[1][1]} ha", "aa"),
        (None, prose(rng, 99), "aa"),
    ]
    rows += [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, f"{DOCS_SCHEMA}, lang string"), "score", "kept", "length"
    )

    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, apply_filter in filters:
        filtered_df = stage(apply_filter(spark, docs_df, str(tmp_path)))
        assert filtered_df.dtypes == docs_df.dtypes
        docs_df = filtered_df
    assert set(collect_rows(docs_df, "score", "kept")) == {("extra", "extra")}
    expected = [(None,), *((doc_id,) for doc_id, *_ in clean_rows)]
    assert_same_rows(pack(spark, docs_df, str(tmp_path)).select("doc_id"), expected)


def test_each_stage_handles_edge_case_texts_in_isolation(spark, tmp_path):
    pq.write_table(
        make_arrow_table([], "doc_id bigint, quality int"), tmp_path / "labels.parquet"
    )
    texts = [*EDGE_CASE_TEXTS, prose(random.Random(1), 30_000)]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    docs_df = make_df(spark, [*rows, rows[-1]], f"{DOCS_SCHEMA}, lang string")
    *filtered_dfs, packed_df = (
        run(spark, docs_df, str(tmp_path)) for _, run in corpus_pipeline.STAGES
    )
    classified_ids, rule_filtered_ids, deduplicated_ids = (
        sorted(doc_id for doc_id, *_ in collect_rows(df)) for df in filtered_dfs
    )
    assert classified_ids == [*range(11), 10] and rule_filtered_ids == [10, 10]
    assert deduplicated_ids == [0, 1, 2, 3, 4, 6, 7, 8, 9, 10]

    tokenizer = load_tokenizer(get_tokenizer_path(queries.BYTE_TOKENIZER))
    lengths = (
        len(tokenizer.encode(text or "", add_special_tokens=False)) + 1
        for text in texts
    )
    expected = [
        (doc_id, length * classified_ids.count(doc_id))
        for doc_id, length in enumerate(lengths)
    ]
    assert_same_rows(packed_df.groupBy("doc_id").sum("length"), expected)


def test_stages_handle_empty_input(spark, small_dir):
    docs_df = queries.read(spark, small_dir, "documents").filter("doc_id < 0")
    assert [
        run(spark, docs_df, small_dir).count() for _, run in corpus_pipeline.STAGES
    ] == [0] * 4

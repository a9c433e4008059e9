"""Repair conversations with minimum-cost edits so that turns are valid and roles alternate.

Spark validates and orders the rows and splits each conversation into blocks, using digests instead
of full texts. Tasks compute the minimum-cost repair from each block's shape. Nearly every
conversation fits in one block. For longer ones, the same search runs recursively over the blocks'
spans until one segment remains, and the selected spans are then propagated back down. A task thus
never holds more than one block, regardless of conversation length, and the result does not depend
on the block size.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    lit,
    md5,
    regexp_count,
    regexp_extract_all,
    right,
    rtrim,
    sort_array,
    struct,
    transform,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema

from baitwise.distributed.checkpoints import (
    materialize,
    materialize_with_metrics,
    measure,
)
from baitwise.distributed.joins import join_summary
from baitwise.distributed.ordering import number_rows
from baitwise.llm.batches import (
    MAX_BATCH_ROWS,
    Columns,
    add_columns,
    to_record_batch,
    split_batches,
    to_valid_utf8,
)
from baitwise.llm.derivations import Span
from baitwise.llm.turn_edits import (
    AFTER_USER,
    FIRST_CHOICE,
    EditCosts,
    min_cost_block_spans,
    shape_spans,
)
from baitwise.session import add_package_to_worker_path

BLOCK_SIZE = 512
BLOCK_KEY = ["conversation", "block"]
SPANS_SCHEMA = "spans array<struct<entry int, exit int, cost long, audit string>>"

FAULT_EXPR = """CASE WHEN ending = '' THEN 'blank'
                WHEN NOT turn <=> first.turn THEN 'duplicate'
                WHEN ending NOT IN ('.', '!', '?') THEN 'truncated' END"""
ROLE_INITIAL_EXPR = "if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o')"
SYMBOL_EXPR = f"""CASE WHEN is_end THEN '$' WHEN fault IS NULL THEN {ROLE_INITIAL_EXPR}
                  WHEN fault = 'truncated' THEN upper({ROLE_INITIAL_EXPR}) ELSE 'x' END"""


class RepairResult(NamedTuple):
    """The repaired ``turns``, and ``reports`` with one row per conversation."""

    turns: DataFrame
    reports: DataFrame


def repair_conversations(
    df: DataFrame,
    costs: EditCosts = EditCosts(),
    expected: DataFrame | None = None,
    key: str = "conv_id",
    block_size: int = BLOCK_SIZE,
) -> RepairResult:
    """Repair conversations given as rows of ``key``, ``turn``, ``role`` and ``text``.

    Each row is classified by the first fault that applies: *blank* if it has only ASCII whitespace,
    *duplicate* if its role and text appeared earlier, and *truncated* if it does not end in one of
    ``.!?``. Blanks and duplicates are deleted. Other rows are kept, deleted or relabeled as
    ``user`` or ``assistant``, and empty turns are inserted, so that the role initials match
    ``(s?(ua)+)?``.

    ``turns`` has the columns ``key``, ``turn`` (renumbered from 0), ``role``, ``text``, ``edit``
    and ``source_turn``. ``reports`` has ``key``; ``gaps``, the count of missing turn numbers
    between the first and last; the ``blank``, ``duplicate`` and ``truncated`` counts; ``illegal``,
    the count of invalid role transitions between adjacent rows; ``cost``; and ``audit``, the
    initials of the edits. Cost ties are broken by the lexicographically smallest audit. Keys in
    ``expected`` that have no rows get a report of zeros.

    Rows are ordered by turn (nulls first), then by role and text. A null role or text is treated as
    empty, null keys form one conversation, and texts are compared in full regardless of length.
    Identical rows count as duplicates. Other columns are ignored, and empty input returns no rows.
    ``df`` is scanned twice, or three times if different texts share a turn and a role.
    """
    if block_size < 2:
        raise ValueError("block_size must be at least 2")
    # Wrap the key in a struct to make grouping and joins null-safe.
    conversation = struct(col(key).alias("key")).alias("conversation")
    df = df.select(
        conversation,
        col("turn").cast("long").alias("turn"),
        to_valid_utf8("role").alias("role"),
        to_valid_utf8("text").alias("text"),
    ).withColumn("digest", unhex(md5("text")))
    validated_df = materialize(_deduplicate_and_validate(df))
    keys_df = validated_df.select("conversation")
    if expected is not None:
        keys_df = keys_df.union(expected.select(conversation))

    blocks = _split_into_blocks(
        _with_tiebreak_text(validated_df, df), keys_df.distinct(), block_size
    )
    compute_spans = partial(_compute_shape_spans, costs)
    best_df = _select_best_spans(
        add_columns(blocks, struct("shape", "is_whole"), SPANS_SCHEMA, compute_spans),
        block_size,
    )
    # Split the audit into one piece per row: any preceding insertions plus the row's own edit.
    edits_df = best_df.withColumn(
        "pieces", regexp_extract_all("span.audit", lit("I*[^I]"), 0)
    )
    outputs = _apply_edits(edits_df, df), _build_repair_report(
        edits_df, validated_df, costs
    )
    key_col = col("conversation.key").alias(key)
    return RepairResult(
        *(output.select(key_col, *output.columns[1:]) for output in outputs)
    )


def compute_transcript_digests(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Return the hex ``sha256`` of the ``role:text`` lines for each ``key``, ordered by ``turn``.

    Nulls and ties are handled as in ``repair_conversations``. SHA-256 cannot be merged from partial
    results, so each conversation is streamed through a single task, one chunk of rows at a time.
    """
    line = concat(to_valid_utf8("role"), lit(":"), to_valid_utf8("text")).cast("binary")
    schema = turns.select(key, lit("").alias("sha256")).schema
    arrow_schema = to_arrow_schema(schema)

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            sub_batch.to_pydict()
            for batch in batches
            for sub_batch in split_batches(batch)
        )
        lines = (row for chunk in chunks for row in zip(*chunk.values()))
        digests = (
            (conv_id, _sha256(group))
            for conv_id, group in groupby(lines, itemgetter(0))
        )
        while batch_rows := list(islice(digests, MAX_BATCH_ROWS)):
            yield to_record_batch(list(zip(*batch_rows)), arrow_schema)

    add_package_to_worker_path(turns.sparkSession)
    sorted_df = turns.repartition(key).sortWithinPartitions(key, "turn", "role", "text")
    return sorted_df.select(col(key).alias("key"), line.alias("line")).mapInArrow(
        hash_partition, schema
    )


def _sha256(rows: Iterator[tuple[object, bytes]]) -> str:
    digest = hashlib.sha256(next(rows)[1])
    for _, line in rows:
        digest.update(b"\n" + line)
    return digest.hexdigest()


def _deduplicate_and_validate(df: DataFrame) -> DataFrame:
    """Return the distinct rows with ``fault`` and ``n_copies`` added and the text dropped.

    Identical rows are adjacent and all but the first are always deleted, so the repair search can
    skip them.
    """
    last_char = right(rtrim("text", lit(string.whitespace)), lit(1)).alias("ending")
    distinct_df = materialize(
        df.groupBy("conversation", "turn", "role", "digest", last_char).count()
    )
    message_key = ["digest", "conversation", "role"]
    first_turns_df = distinct_df.groupBy(*message_key).agg(
        F.min(struct("turn")).alias("first")
    )
    return join_summary(distinct_df, first_turns_df, message_key).selectExpr(
        *message_key, "turn", "count AS n_copies", f"{FAULT_EXPR} AS fault"
    )


def _with_tiebreak_text(validated_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Add ``text`` only for rows that need it as a sort tiebreaker."""
    sort_key = struct("conversation", "turn", "role").alias("slot")
    tied_keys = measure(validated_df.groupBy(sort_key).count().where("count > 1"))
    if not tied_keys.n_rows:
        return validated_df.withColumn("text", lit(""))
    tied_df = source_df.select(sort_key, "digest", "text").join(
        tied_keys.side(), "slot", "left_semi"
    )
    return (
        validated_df.select("*", sort_key)
        .join(tied_df.distinct(), ["slot", "digest"], "left")
        .drop("slot")
    )


def _split_into_blocks(
    validated_df: DataFrame, keys_df: DataFrame, block_size: int
) -> DataFrame:
    """Return each block's ordered ``rows`` and ``shape``. A sentinel row ends each conversation."""
    with_sentinels_df = validated_df.withColumn("is_end", lit(False)).unionByName(
        keys_df.selectExpr("*", "true AS is_end"), allowMissingColumns=True
    )
    row_struct = struct(
        "place", expr(f"{SYMBOL_EXPR} AS letter"), "turn", "role", "digest", "n_copies"
    )
    numbered_df = number_rows(
        with_sentinels_df, ["conversation"], ["is_end", "turn", "role", "text"], "place"
    )
    blocks = _group_into_blocks(
        numbered_df.withColumn("place", col("place") - 1), row_struct, block_size
    )
    return blocks.withColumn("shape", array_join("rows.letter", ""))


def _group_into_blocks(df: DataFrame, row_struct: Column, block_size: int) -> DataFrame:
    """Group rows into blocks by their position (``place``) in the conversation."""
    return (
        df.groupBy("conversation", expr(f"place div {block_size} AS block"))
        .agg(
            sort_array(collect_list(row_struct)).alias("rows"),
            F.max("is_end").alias("is_end"),
        )
        .withColumn("is_whole", expr("block = 0 AND is_end"))
    )


def _select_best_spans(blocks: DataFrame, block_size: int) -> DataFrame:
    """Add ``span``: the element of each block's ``spans`` used by the minimum-cost repair."""
    blocks, metrics = materialize_with_metrics(
        blocks, n_parts=count_if(~col("is_whole"))
    )
    single_block_df = blocks.where("is_whole").withColumn("span", col("spans")[0])
    if not metrics["n_parts"]:
        return single_block_df
    multi_block_df = blocks.where("NOT is_whole")
    candidates = transform(
        "spans", lambda span: span.withField("audit", lit(""))
    ).alias("spans")
    child_df = multi_block_df.withColumnRenamed("block", "place")
    parent_df = _group_into_blocks(child_df, struct("place", candidates), block_size)
    parent_df = add_columns(
        parent_df, struct("rows", "is_whole"), SPANS_SCHEMA, _compute_segment_spans
    )
    choices_df = (
        _select_best_spans(parent_df, block_size)
        .select("conversation", "span.audit", explode("rows.place").alias("block"))
        .selectExpr(
            *BLOCK_KEY,
            f"ascii(substr(audit, int(block % {block_size}) + 1, 1)) AS choice",
        )
    )
    best_span = expr(f"spans[choice - {FIRST_CHOICE}]")
    return single_block_df.unionByName(
        multi_block_df.join(choices_df, BLOCK_KEY)
        .withColumn("span", best_span)
        .drop("choice")
    )


def _compute_shape_spans(costs: EditCosts, blocks: pa.StructArray) -> Columns:
    return (
        [
            shape_spans(row["shape"], costs, row["is_whole"])
            for row in blocks.to_pylist()
        ],
    )


def _compute_segment_spans(stretches: pa.StructArray) -> Columns:
    def compute_spans(segment: dict) -> list[Span]:
        blocks = (
            [Span(**span) for span in block["spans"]] for block in segment["rows"]
        )
        return min_cost_block_spans(blocks, segment["is_whole"])

    return ([compute_spans(segment.as_py()) for segment in stretches],)


def _apply_edits(edits_df: DataFrame, source_df: DataFrame) -> DataFrame:
    steps_expr = """flatten(zip_with(pieces, rows, (piece, row) ->
        transform(regexp_extract_all(piece, '[IKR]', 0), edit -> struct(edit, row))))"""
    keeps_system_expr = (
        "get(steps, 0).edit = 'K' AND lower(get(steps, 0).row.letter) = 's'"
    )
    join_keys = ["conversation", "digest"]
    return (
        edits_df.selectExpr(*BLOCK_KEY, "span.entry", f"{steps_expr} AS steps")
        .join(measure(_compute_turn_offsets(edits_df)).side(), BLOCK_KEY, "left")
        .withColumn(
            "first_user", expr(f"int(entry = {AFTER_USER} OR {keeps_system_expr})")
        )
        .selectExpr(
            "conversation",
            "n_before",
            "first_user",
            "posexplode(steps) AS (index, step)",
        )
        .withColumn("digest", col("step.row.digest"))
        .join(
            source_df.select(*join_keys, "text").dropDuplicates(join_keys),
            join_keys,
            "left",
        )
        .selectExpr(
            "conversation",
            "zeroifnull(n_before) + index AS turn",
            """CASE WHEN step.edit = 'K' THEN step.row.role
                    WHEN index % 2 = first_user THEN 'user' ELSE 'assistant' END AS role""",
            "if(step.edit = 'I', '', text) AS text",
            "step.edit",
            "if(step.edit = 'I', NULL, step.row.turn) AS source_turn",
        )
    )


def _compute_turn_offsets(edits_df: DataFrame) -> DataFrame:
    """Count the repaired turns in preceding blocks (``n_before``) of multi-block conversations.

    The window only sees one count per block, so the blocks' rows stay distributed across tasks.
    """
    n_turns = regexp_count("span.audit", lit("[IKR]")).alias("n_turns")
    running_total = F.sum("n_turns").over(
        Window.partitionBy("conversation").orderBy("block")
    )
    counts_df = edits_df.where("NOT is_whole").select(*BLOCK_KEY, n_turns)
    return counts_df.select(
        *BLOCK_KEY, (running_total - col("n_turns")).alias("n_before")
    )


def _build_repair_report(
    edits_df: DataFrame, validated_df: DataFrame, costs: EditCosts
) -> DataFrame:
    n_missing_expr = (
        "cast(max(turn) AS decimal(20)) - min(turn) + 1 - count(DISTINCT turn)"
    )
    fault_counts_df = validated_df.groupBy("conversation").agg(
        expr(
            f"try_cast(least(coalesce({n_missing_expr}, 0), {2**63 - 1}) AS long) AS gaps"
        ),
        expr("sum(if(fault = 'blank', n_copies, 0)) AS blank"),
        expr("count_if(fault = 'truncated') AS truncated"),
        expr("count_if(fault IS NULL) AS n_sound"),
        expr("sum(n_copies) AS n_rows"),
        expr("count(*) AS n_distinct"),
    )
    append_deletes_expr = (
        "(piece, row) -> piece || repeat('D', int(coalesce(row.n_copies, 1) - 1))"
    )
    block_summary = expr(
        f"""struct(block, array_join(zip_with(pieces, rows, {append_deletes_expr}), '') AS audit,
                   array_join(transform(rows.role, role -> {ROLE_INITIAL_EXPR}), '') AS initials)"""
    )
    repairs_df = edits_df.groupBy("conversation").agg(
        F.sum("span.cost").alias("cost"),
        sort_array(collect_list(block_summary)).alias("parts"),
    )
    n_legal_expr = (
        "regexp_count(array_join(parts.initials, ''), 's(?=u)|u(?=a)|a(?=u)')"
    )
    return (
        repairs_df.join(fault_counts_df, "conversation", "left")
        .fillna(0)
        .selectExpr(
            "conversation",
            "gaps",
            "blank",
            "n_rows - blank - truncated - n_sound AS duplicate",
            "truncated",
            f"greatest(n_rows - 1, 0) - {n_legal_expr} AS illegal",
            f"cost + (n_rows - n_distinct) * {costs.delete} AS cost",
            "replace(array_join(parts.audit, ''), '$') AS audit",
        )
    )

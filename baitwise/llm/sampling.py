"""Deterministic, size-limited stratified sampling of labelled texts for training classifiers."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count,
    count_if,
    octet_length,
    xxhash64,
)

from baitwise.distributed.checkpoints import measure
from baitwise.distributed.ordering import top_n_per_group
from baitwise.llm.batches import to_valid_utf8

MAX_LABELS = 1000


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of distinct texts and total bytes to sample per label."""

    rows: int
    n_bytes: int


def sample_texts(
    docs: DataFrame,
    label: str,
    limits: SampleLimits,
    labels: DataFrame | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Sample up to ``limits.rows`` full texts per label, choosing the lowest hashes (``draw``).

    If a label's sample exceeds ``limits.n_bytes``, the longest texts are dropped until it fits.
    There is no separate per-text size limit, so any text within the byte budget is eligible.

    ``label`` is a column of ``docs``, or of ``labels`` joined on ``key``. Null labels and null join
    keys are ignored. Texts are deduplicated per label so that duplicates cannot dominate the
    sample. Selection shuffles only hashes and sizes, and does not depend on partitioning.
    """
    text_col = to_valid_utf8(text)
    text_hash = xxhash64(text_col).alias("draw")
    text_size = octet_length(text_col).alias("size")
    if labels is None:
        candidates_df = docs.select(col(label).alias("label"), text_hash, text_size)
    else:
        distinct_labels_df = labels.select(key, label).toDF("key", "label").distinct()
        candidates_df = (
            docs.select(col(key).alias("key"), text_hash, text_size)
            .join(distinct_labels_df, "key")
            .drop("key")
        )

    eligible_df = candidates_df.filter(
        f"label IS NOT NULL AND size <= {limits.n_bytes}"
    ).distinct()
    size_window = Window.partitionBy("label").orderBy("size", "draw")
    selected = measure(
        top_n_per_group(eligible_df, ["label"], ["draw"], limits.rows, "rank")
        .withColumn("n_bytes", F.sum("size").over(size_window))
        .filter(col("n_bytes") <= limits.n_bytes),
        n_labels=approx_count_distinct("label"),
    )
    if selected.figures["n_labels"] > MAX_LABELS:
        raise ValueError(
            f"the column {label} has too many labels, about {MAX_LABELS} or more"
        )
    sampled_hashes_df = broadcast(selected.rows.select("label", "draw"))
    return (
        docs.select(text_hash, text_col.alias("text"))
        .join(sampled_hashes_df, "draw")
        .distinct()
    )


@dataclass(frozen=True)
class BinarySample:
    """Sampled texts, their binary labels, and the smoothed positive rate over all labelled rows."""

    texts: pa.Array
    is_positive: np.ndarray
    positive_share: float

    @classmethod
    def draw(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str,
        limits: SampleLimits,
        key: str,
        text: str,
    ) -> BinarySample:
        """Sample texts labelled 0 or 1 and collect them to the driver. Other labels are ignored."""
        label_col = col(label).try_cast("int")
        binary_labels_df = labels.filter(label_col.isin(0, 1)).select(
            key, label_col.alias(label)
        )
        table = sample_texts(docs, label, limits, binary_labels_df, key, text).toArrow()
        table = table.sort_by([("draw", "ascending"), ("label", "ascending")])
        n_rows, n_positive = binary_labels_df.agg(
            count("*"), count_if(label_col == 1)
        ).first()
        texts = table["text"].combine_chunks()
        is_positive = table["label"].to_numpy() == 1
        return cls(texts, is_positive, (n_positive + 1) / (n_rows + 2))

    @property
    def prior_logit(self) -> float:
        """The prior log-odds of the positive class."""
        return math.log(self.positive_share / (1 - self.positive_share))

    def weights(self, is_positive: np.ndarray) -> np.ndarray:
        """Return row weights that correct for stratification; they sum to 1 given both classes."""
        class_sizes = np.bincount(is_positive, minlength=2)[is_positive.astype(int)]
        return (
            np.where(is_positive, self.positive_share, 1 - self.positive_share)
            / class_sizes
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return (1 + np.tanh(logits / 2)) / 2

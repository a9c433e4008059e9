"""Greedy set cover, e.g. to select a small set of baits that covers all of a study's preys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct

from baitwise.conventions import PREY_KEY, PULL_DOWN_KEY, STUDY_ID
from baitwise.distributed.checkpoints import materialize, measure
from baitwise.distributed.iteration import UnionAccumulator, LoopCheckpointer
from baitwise.distributed.joins import join_summary
from baitwise.distributed.ordering import SortedGroups


def compute_bait_cover(members: DataFrame) -> DataFrame:
    """Greedily select each study's baits by number of new preys, breaking ties by ascending name.

    Sorting the selected baits by marginal gain and name reproduces the sequential greedy order.
    """
    selected = greedy_set_cover(
        members.dropna(subset=["prey"]), PULL_DOWN_KEY, PREY_KEY
    )
    return (
        SortedGroups.of(selected, [STUDY_ID], [desc("n_new"), "bait"])
        .with_row_number("pick_no")
        .with_running_sum("n_covered", "n_new")
        .rows.selectExpr(
            STUDY_ID, "int(pick_no) AS pick_no", "bait", "n_new", "n_covered"
        )
    )


def greedy_set_cover(
    members: DataFrame, owner: Sequence[str], element: Sequence[str]
) -> DataFrame:
    """Return the sets selected by greedy set cover, each with its marginal gain ``n_new``.

    ``members`` has one row per set and element, keyed by the ``owner`` and ``element`` columns.
    Ties in gain are broken by the ``owner`` columns in ascending order.

    Gains never increase, so a set that outranks every set it shares an uncovered element with is
    guaranteed to be selected at its current gain. Each iteration selects all such sets at once.
    """

    def compute_gains(df: DataFrame) -> DataFrame:
        return df.groupBy(*owner).agg(count("*").alias("n_new"))

    checkpointer = LoopCheckpointer()
    uncovered = measure(members.select(*dict.fromkeys([*owner, *element])))
    selected = UnionAccumulator(compute_gains(uncovered.rows).limit(0))
    while uncovered.n_rows:
        candidates = materialize(
            join_summary(uncovered.rows, compute_gains(uncovered.rows), owner)
        )
        newly_selected = measure(
            candidates.groupBy(*element)
            .agg(F.min(struct(-col("n_new"), *owner, "n_new")).alias("best"))
            .groupBy(*(f"best.{name}" for name in owner), "best.n_new")
            .count()
            .filter("count = n_new")
            .drop("count")
        )
        selected.add(newly_selected.rows)
        covered = candidates.join(newly_selected.side(*owner), list(owner))
        uncovered = checkpointer.next(
            uncovered.rows.join(covered, list(element), "left_anti")
        )
    return selected.rows

"""Build the prey-by-run matrix.

Runs differ between studies, so each matrix row stores its quantities in one array and the matching
run names in another. This lets a single table hold any number of matrices of any width.
``to_wide_matrix`` expands a single study's matrix into one named column per run.

Both arrays span the full matrix width, but a prey is measured in only a few runs. Rows are
therefore joined, shuffled and sorted in sparse form, and only densified in the last step.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from baitwise.conventions import FILLER_CELL, FIXED_COLUMNS, STUDY_ID
from baitwise.distributed.checkpoints import MaterializedFrame, materialize, measure
from baitwise.distributed.joins import join_summary
from baitwise.distributed.ordering import SortedGroups
from baitwise.functions.arrays import densify
from baitwise.operators.cells import (
    cell_totals,
    mean_length_from_totals,
    mean_quantity_from_totals,
)
from baitwise.operators.cleaning import clean_observations
from baitwise.operators.runs import simplify_run_names
from baitwise.session import get_task_count


@dataclass(frozen=True)
class Matrices:
    """A collection of sparse matrices, one per value of the ``by`` column.

    ``runs`` holds each ``run`` with its 1-based ``position``. ``cells`` holds the ``cell_totals``
    of each ``prey``, with the run's position and the matrix ``width``. A large matrix is mostly
    zeros, so only populated cells are shuffled. ``totals`` holds the same rows without position
    and width, which avoids a join when they are only counted.
    """

    cells: DataFrame
    runs: DataFrame
    by: str
    totals: DataFrame

    def only(self, filter_fn: Callable[[DataFrame], DataFrame]) -> Matrices:
        """Return the matrices selected by ``filter_fn``, which must filter on the ``by`` column."""
        return Matrices(
            filter_fn(self.cells), filter_fn(self.runs), self.by, filter_fn(self.totals)
        )

    @property
    def sparse(self) -> DataFrame:
        """Sparse rows: each ``prey`` with its ``length``, per-run ``entries`` and ``width``."""
        return collect_prey_rows(self.cells, self.by)

    @property
    def rows(self) -> DataFrame:
        """Sorted dense rows: each ``prey`` with its ``length``, ``quantities`` and ``runs``."""
        return fill_gaps(sort_preys(self).in_order_with(run_names(self.runs, self.by)))


@dataclass(frozen=True)
class Pivot:
    """Pivoted rows and their ``runs``. The rows stay ``sparse`` to keep joins cheap."""

    sparse: DataFrame
    runs: DataFrame
    by: str
    fill: float

    @property
    def rows(self) -> DataFrame:
        """Unsorted dense rows: each protein with its ``quantities`` for all its study's ``runs``."""
        run_arrays = measure(run_names(self.runs, self.by))
        return fill_gaps(
            join_summary(self.sparse, run_arrays.side(), [self.by]), fill=self.fill
        )


def array_positions(df: DataFrame, by: str, name: str) -> MaterializedFrame:
    """Assign each distinct ``name`` a 1-based ``position`` per group, in code point order.

    ``width`` is the group's distinct count. Each window partition has one row per array element,
    so it is never larger than one output row.
    """
    window = Window.partitionBy(by)
    distinct_values = df.select(by, name).dropna(subset=[name]).distinct()
    return measure(
        distinct_values.select(
            by,
            name,
            row_number().over(window.orderBy(name)).alias("position"),
            count("*").over(window).cast("int").alias("width"),
        )
    )


def run_names(runs: DataFrame, by: str = STUDY_ID) -> DataFrame:
    """Collect each matrix's run names into a sorted ``runs`` array aligned with ``quantities``."""
    return runs.groupBy(by).agg(sort_array(collect_list("run")).alias("runs"))


def collect_entries(
    indexed_df: DataFrame,
    keys: list[str],
    value: Column,
    *aggs: Column,
    ranges: Sequence[str] = (),
    hashes: Sequence[str] = (),
    n_tasks: int | None = None,
) -> DataFrame:
    """Collect sparse ``entries`` per key, pairing each ``value`` with its ``array_positions`` index.

    Rows with a null position contribute only to ``aggs``; keys with only such rows are dropped.
    ``ranges`` range-partitions by a prefix of the keys, so the result can be sorted without another
    shuffle. ``hashes`` hash-partitions by a prefix of the keys, which only co-locates their rows
    but needs no sampling pass.
    """
    entry = when(col("position").isNotNull(), struct("position", value.alias("value")))
    repartition = indexed_df.repartitionByRange if ranges else indexed_df.repartition
    # A few entries can expand into long arrays, so don't derive the partition count from input size.
    return (
        repartition(
            n_tasks or get_task_count(indexed_df.sparkSession),
            *(ranges or hashes or keys),
        )
        .groupBy(*keys)
        .agg(
            *aggs,
            sort_array(collect_list(entry)).alias("entries"),
            F.max("width").alias("width"),
        )
        .dropna(subset=["width"])
    )


def collect_prey_rows(
    cells: DataFrame,
    by: str,
    *aggs: Column,
    cut_at: str = "prey",
    n_tasks: int | None = None,
) -> DataFrame:
    """Pivot ``Matrices.cells`` into sparse rows, computing lengths in the same aggregation.

    A matrix is split across partitions only where the ``cut_at`` column changes. That column must
    be consistent with the prey sort order.
    """
    keys = list(dict.fromkeys([by, cut_at, "prey"]))
    length = mean_length_from_totals().alias("length")
    partitioning = {"hashes": [by]} if cut_at == by else {"ranges": [by, cut_at]}
    return collect_entries(
        cells,
        keys,
        mean_quantity_from_totals(),
        length,
        *aggs,
        n_tasks=n_tasks,
        **partitioning,
    )


def fill_gaps(
    sparse: DataFrame, name: str = "quantities", fill: float = 0.0
) -> DataFrame:
    """Replace ``entries`` and ``width`` with the dense array column ``name``."""
    dense_array = densify(col("entries"), col("width"), lit(fill))
    return sparse.withColumn(name, dense_array).drop("entries", "width")


def pivot_runs(cells: DataFrame, by: str = STUDY_ID, fill: float = 0.0) -> Pivot:
    """Pivot from long to wide format: one row per protein, using ``fill`` for missing runs."""
    cells = materialize(cells.select(by, "run", "accession", "mean_quantity"))
    runs = array_positions(cells, by, "run")
    indexed_cells = cells.join(runs.side(), [by, "run"])
    sparse = collect_entries(indexed_cells, [by, "accession"], col("mean_quantity"))
    return Pivot(sparse, runs.rows.drop("width"), by, fill)


def attach_length(pivot: Pivot, lengths: DataFrame) -> Pivot:
    """Left-join each protein's ``length``, leaving it null where unknown.

    The rows are already partitioned by protein, so only the lengths are shuffled.
    """
    join_keys = [pivot.by, "accession"]
    joined = pivot.sparse.join(lengths.select(*join_keys, "length"), join_keys, "left")
    return replace(pivot, sparse=joined)


def rename_accession_to_prey(df: DataFrame) -> DataFrame:
    """Rename the ``accession`` column to ``prey``."""
    return df.withColumnRenamed("accession", "prey")


def add_placeholder_columns(matrix: DataFrame) -> DataFrame:
    """Add placeholders for the two unused columns that the scorer's format requires."""
    return matrix.withColumns({"#": lit(FILLER_CELL), "BaitSims": lit(FILLER_CELL)})


def layout_matrix(matrix: DataFrame, by: str = STUDY_ID) -> DataFrame:
    """Rename and reorder columns to match the scorer's format: four fixed columns, then the runs."""
    renamed = add_placeholder_columns(matrix).withColumnsRenamed(
        {"prey": "Prey", "length": "Length"}
    )
    return renamed.select(by, *FIXED_COLUMNS, "runs", "quantities")


def sort_preys(matrices: Matrices) -> SortedGroups:
    """Sort sparse rows by matrix and prey in code point order. Large matrices span partitions."""
    return SortedGroups.of_ranges(matrices.sparse, [matrices.by], ["prey"])


def number_preys(matrices: Matrices) -> DataFrame:
    """Return the sparse rows with a 1-based ``row_no`` in ``sort_preys`` order."""
    return sort_preys(matrices).with_row_number("row_no").rows


def build_matrices(totals: DataFrame, by: str = STUDY_ID) -> Matrices:
    """Build matrices from materialized ``cell_totals``."""
    totals = totals.dropna(subset=["accession"])
    runs = array_positions(totals, by, "run")
    indexed_totals = totals.join(runs.side(), [by, "run"], "left")
    return Matrices(
        rename_accession_to_prey(indexed_totals),
        runs.rows.drop("width"),
        by,
        rename_accession_to_prey(totals),
    )


def report_to_matrix(
    report: DataFrame,
    by: str = STUDY_ID,
    remove: str | None = None,
    strict: bool = True,
) -> Matrices:
    """Convert raw report rows to matrices, end to end.

    The substring ``remove`` is first removed from run names. Runs whose names then collide are
    merged.
    """
    observations = clean_observations(report, strict)
    if remove:
        observations = simplify_run_names(observations, remove)
    return build_matrices(materialize(cell_totals(observations, by=by)), by)


def aggregate_matrices(matrices: Matrices, *aggs: Column) -> DataFrame:
    """Compute ``n_runs`` and ``aggs`` per non-empty matrix, over ``totals`` with a non-null run."""
    by = matrices.by
    run_counts = matrices.runs.groupBy(by).agg(
        F.max("position").cast("long").alias("n_runs")
    )
    return (
        matrices.totals.dropna(subset=["run"])
        .groupBy(by)
        .agg(*aggs)
        .join(run_counts, by)
    )


def matrix_shapes(matrices: Matrices) -> DataFrame:
    """Return ``n_preys``, ``n_runs`` and ``total_quantity`` for each non-empty matrix."""
    return aggregate_matrices(
        matrices,
        count_distinct("prey").alias("n_preys"),
        F.sum(mean_quantity_from_totals()).alias("total_quantity"),
    ).select(matrices.by, "n_preys", "n_runs", "total_quantity")


def to_wide_matrix(matrices: Matrices, key: int | str) -> DataFrame:
    """Return one study's or file's matrix with a named column per run, for use in notebooks."""
    key_filter = col(matrices.by) == key
    max_runs = int(matrices.runs.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    runs = [
        row.run
        for row in matrices.runs.filter(key_filter)
        .orderBy("position")
        .take(max_runs + 1)
    ]
    if len(runs) > max_runs:
        raise ValueError(
            f"matrix {key} has more runs than spark.sql.pivotMaxValues allows"
        )
    if collisions := sorted(set(runs) & set(FIXED_COLUMNS)):
        raise ValueError(
            f"runs named like a fixed matrix column: {', '.join(collisions)}"
        )
    matrix = matrices.only(lambda df: df.filter(key_filter))
    rows = layout_matrix(matrix.rows, matrix.by)
    # Run names may contain dots or differ only in case, so select by index instead of by name.
    run_cols = (expr(f"quantities[{index}]") for index in range(len(runs)))
    return rows.select(*FIXED_COLUMNS, *run_cols).toDF(*FIXED_COLUMNS, *runs)

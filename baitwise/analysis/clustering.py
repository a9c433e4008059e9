"""Average-linkage hierarchical clustering of each study's baits by prey-set Jaccard similarity.

Only clusters that share a prey have a *link*; all other pairs have similarity 0 and are not stored.
A merged cluster is never more similar to a third cluster than the closer of its two children was.
Mutual nearest neighbors are therefore merged regardless of other merges, and all such pairs can be
merged in parallel (Sumengen et al., 2021). This runs iteratively in Spark while a study has too
many linked clusters for one task; a single task then completes the clustering locally. The merge
order is recovered by sorting.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    first,
    greatest,
    lag,
    least,
    lit,
    row_number,
    struct,
)

from baitwise.analysis.similarity import JACCARD_EXPR
from baitwise.conventions import PREY_KEY, PULL_DOWN_KEY, STUDY_ID
from baitwise.distributed.checkpoints import materialize, measure
from baitwise.distributed.iteration import UnionAccumulator, LoopCheckpointer
from baitwise.distributed.joins import join_summary
from baitwise.distributed.set_joins import pairs_sharing
from baitwise.session import add_package_to_worker_path, get_task_count

# Similarities within this tolerance are treated as equal, so rounding errors cannot break ties.
TIE_TOLERANCE = 1e-12
# Maximum dimension of a task's in-memory similarity matrix. Affects performance only, not results.
CLUSTERS_PER_TASK = 2000

# Columns shared by links and merges. cluster_a < cluster_b; n_a and n_b are the cluster sizes.
LINK_COLUMNS = [STUDY_ID, "cluster_a", "cluster_b", "n_a", "n_b", "similarity"]
CLUSTER_KEY = [STUDY_ID, "cluster"]


def cluster_baits(
    members: DataFrame, clusters_per_task: int = CLUSTERS_PER_TASK
) -> DataFrame:
    """Cluster each study's baits and return the dendrogram's merges, numbered by ``merge_no``.

    Each merge combines the two most similar clusters, ``cluster_a`` and ``cluster_b``, each named
    after its smallest bait; ties are broken by ascending name. ``similarity`` is the mean over all
    cross-cluster bait pairs, and ``n_baits`` is the size of the merged cluster. Null preys are
    dropped, as are baits with no non-null prey. Duplicate rows are ignored.
    """
    members = materialize(members.select(*PULL_DOWN_KEY, "prey").dropna().distinct())
    sets = members.select(struct(*PULL_DOWN_KEY), struct(*PREY_KEY)).toDF(
        "owner", "element"
    )
    links = pairs_sharing(sets, 1).selectExpr(
        f"owner_a.{STUDY_ID}", "owner_a.bait", "owner_b.bait", "1L", "1L", JACCARD_EXPR
    )
    merges = _merge_linked_clusters(
        links.toDF(*LINK_COLUMNS), clusters_per_task
    ).selectExpr(
        STUDY_ID, "cluster_a", "cluster_b", "similarity", "n_a + n_b AS n_baits"
    )
    return _number_merges(merges.unionByName(_merge_unlinked_clusters(members, merges)))


def _merge_linked_clusters(links: DataFrame, clusters_per_task: int) -> DataFrame:
    """Return all merges with similarity above 0, unordered."""
    add_package_to_worker_path(links.sparkSession)
    n_tasks = get_task_count(links.sparkSession)
    checkpointer = LoopCheckpointer()
    links = checkpointer.next(links).rows
    merges = UnionAccumulator(links.limit(0))
    while True:
        cluster_counts = (
            _ends(links).groupBy(STUDY_ID).agg(count_distinct("cluster").alias("n"))
        )
        large_studies = measure(cluster_counts.filter(col("n") > clusters_per_task))
        small_study_links = links.join(
            large_studies.side(), STUDY_ID, "left_anti"
        ).repartition(n_tasks, STUDY_ID)
        merges.add(
            materialize(
                small_study_links.groupBy(STUDY_ID).applyInArrow(
                    _cluster_study_locally, links.schema
                )
            )
        )
        if not large_studies.n_rows:
            return merges.rows
        links = links.join(large_studies.side(), STUDY_ID, "left_semi")
        mutual_pairs = materialize(_find_mutual_nearest_neighbors(links))
        merges.add(mutual_pairs)
        links = checkpointer.next(_update_links(links, mutual_pairs)).rows


def _ends(links: DataFrame) -> DataFrame:
    """Explode each link into two rows, one per endpoint ``cluster``."""
    return links.withColumn("cluster", explode(array("cluster_a", "cluster_b")))


def _find_mutual_nearest_neighbors(links: DataFrame) -> DataFrame:
    endpoints = _ends(links)
    max_similarities = endpoints.groupBy(*CLUSTER_KEY).agg(
        F.max("similarity").alias("best")
    )
    return (
        join_summary(endpoints, max_similarities, CLUSTER_KEY)
        .filter(col("similarity") >= col("best") - TIE_TOLERANCE)
        .groupBy(*CLUSTER_KEY)
        .agg(F.min(struct(*LINK_COLUMNS)).alias("link"))
        .groupBy("link")
        .count()
        .filter("count = 2")
        .select("link.*")
    )


def _update_links(links: DataFrame, merges: DataFrame) -> DataFrame:
    """Recompute the links between clusters after applying ``merges``."""
    merged_cluster = expr("struct(cluster_a AS name, n_a + n_b AS n) AS joined")
    cluster_mapping = measure(_ends(merges).select(*CLUSTER_KEY, merged_cluster))
    links = links.withColumn("total", expr("similarity * n_a * n_b"))
    for side in "ab":
        original_cluster = expr(f"struct(cluster_{side} AS name, n_{side} AS n)")
        lookup = cluster_mapping.side().toDF(STUDY_ID, f"cluster_{side}", side)
        links = links.join(lookup, lookup.columns[:2], "left").withColumn(
            side, coalesce(side, original_cluster)
        )
    return (
        links.filter("a != b")
        .groupBy(STUDY_ID, least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .agg(F.sum("total").alias("total"))
        .selectExpr(STUDY_ID, "a.name", "b.name", "a.n", "b.n", "total / (a.n * b.n)")
        .toDF(*LINK_COLUMNS)
    )


def _cluster_study_locally(links: pa.Table) -> pa.Table:
    """Merge one study's linked clusters sequentially in memory."""
    names = (
        pa.chunked_array(links["cluster_a"].chunks + links["cluster_b"].chunks)
        .unique()
        .sort()
    )
    a, b = (pc.index_in(links[f"cluster_{side}"], names).to_numpy() for side in "ab")
    sizes = np.zeros(len(names), np.int64)
    similarities = np.zeros((len(names), len(names)))
    sizes[a], sizes[b] = links["n_a"], links["n_b"]
    similarities[a, b] = similarities[b, a] = links["similarity"]
    row_max, merges = similarities.max(axis=1), []
    while (max_similarity := row_max.max()) > 0:
        tie_threshold = max(max_similarity - TIE_TOLERANCE, np.finfo(float).tiny)
        a = np.argmax(row_max >= tie_threshold)
        b = np.argmax(similarities[a] >= tie_threshold)
        merges.append((a, b, sizes[a], sizes[b], similarities[a, b]))

        pair_rows = similarities[[a, b]]
        is_stale = (row_max > 0) & (pair_rows.max(axis=0) == row_max)
        merged_row = np.average(pair_rows, axis=0, weights=sizes[[a, b]])
        merged_row[[a, b]], is_stale[[a, b]] = 0, True
        similarities[a] = similarities[:, a] = merged_row
        similarities[b] = similarities[:, b] = 0
        sizes[a] += sizes[b]
        # Floating-point rounding can make the mean of equal values slightly exceed those values.
        row_max = np.maximum(row_max, merged_row)
        row_max[is_stale] = similarities[is_stale].max(axis=1)
    a, b, *metrics = map(pa.array, zip(*merges))
    return pa.table(
        [links[STUDY_ID][: len(merges)], names.take(a), names.take(b), *metrics],
        LINK_COLUMNS,
    )


def _merge_unlinked_clusters(members: DataFrame, merges: DataFrame) -> DataFrame:
    """Merge the remaining clusters into the first one in name order, as all tie at similarity 0."""
    sizes = merges.groupBy(STUDY_ID, col("cluster_a").alias("bait")).agg(
        F.max("n_baits").alias("n")
    )
    cumulative_window = Window.partitionBy(STUDY_ID).orderBy("bait")
    return (
        members.select(*PULL_DOWN_KEY)
        .distinct()
        .join(
            merges.select(STUDY_ID, col("cluster_b").alias("bait")),
            PULL_DOWN_KEY,
            "left_anti",
        )
        .join(sizes, PULL_DOWN_KEY, "left")
        .select(
            STUDY_ID,
            first("bait").over(cumulative_window).alias("cluster_a"),
            col("bait").alias("cluster_b"),
            lit(0.0).alias("similarity"),
            F.sum(coalesce("n", lit(1))).over(cumulative_window).alias("n_baits"),
        )
        .filter("cluster_a != cluster_b")
    )


def _number_merges(merges: DataFrame) -> DataFrame:
    """Number merges by descending similarity, then name. Window partitions hold one row per bait."""
    similarity_window = Window.partitionBy(STUDY_ID).orderBy(desc("similarity"))
    merge_order_window = Window.partitionBy(STUDY_ID).orderBy(
        "level", "cluster_a", "cluster_b"
    )
    return (
        merges.withColumn(
            "drop", lag("similarity").over(similarity_window) - col("similarity")
        )
        .withColumn(
            "level", count_if(col("drop") > TIE_TOLERANCE).over(similarity_window)
        )
        .select(
            STUDY_ID,
            row_number().over(merge_order_window).alias("merge_no"),
            "cluster_a",
            "cluster_b",
            F.min("similarity").over(merge_order_window).alias("similarity"),
            "n_baits",
        )
    )

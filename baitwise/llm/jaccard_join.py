"""Exact Jaccard similarity self-join on word shingles, using signature trees.

Bitmaps of unrelated documents saturate within a few levels, so a single tree over the corpus would
prune little. Spark therefore groups candidate documents first:

1. Identical shingle sets are deduplicated into one equivalence class.
2. Two linked sets must share one of their rarest shingles (the prefix and position filters of
   Xiao et al., WWW 2008). Sets with such a shingle and a compatible size form a bucket.
3. Buckets with the same first member, their *anchor*, are merged into a group. Near-duplicates
   share many buckets but few groups, so their texts are shuffled only a few times.
4. Large groups are split into blocks. Each pair of blocks in a group forms a tile of bounded size,
   in which the two signature trees are traversed together.
5. Each tile emits link counts and a spanning forest instead of its pairs. Connected components are
   computed from the forests.

Unless link counts are requested, a large group is first compared against just one of its blocks.
This connects most near-duplicates, and tiles between blocks of those documents are skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    md5,
    min_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from baitwise.distributed.checkpoints import (
    measure,
    release_finished_jobs,
    stage,
    staged,
)
from baitwise.distributed.joins import join_summary
from baitwise.llm.batches import (
    MAX_BATCH_ROWS,
    Columns,
    add_columns,
    split_batches,
    sum_counters,
    to_valid_utf8,
)
from baitwise.llm.shingles import shingle_sets
from baitwise.llm.signature_tree import (
    common_bits,
    shared_token_bitmaps,
    find_similar_pairs,
)
from baitwise.network.components import contract
from baitwise.session import get_task_count

# Forests with up to this many links are resolved in one task. Affects performance, not results.
LINKS_PER_TASK = 1 << 19


@dataclass(frozen=True)
class SimilarityConfig:
    """Criteria for linking two documents. The last three settings only affect performance."""

    width: int = 5
    threshold: float = 0.8
    # Number of hashed counters used to estimate shingle frequencies.
    n_counters: int = 1 << 20
    block_documents: int = 400
    block_shingles: int = 250_000

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, so that pairs exactly at the threshold are linked."""
        return Fraction(self.threshold).limit_denominator(10**6)


LinkSearch = Callable[[DataFrame, DataFrame, DataFrame, SimilarityConfig], DataFrame]


def jaccard_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
    count_links: bool = False,
) -> DataFrame:
    """Return ``key``, ``n_shingles`` and ``component_id`` for each document.

    ``component_id`` is the smallest key in the document's connected component. By default, texts
    already known to be connected are not compared. With ``count_links`` they are, at a cost
    quadratic in a group's distinct near-duplicates, and ``n_links`` counts the other documents at
    or above the threshold, including exact duplicates.

    Shingles are compared by 64-bit hashes. Texts that are null or have no words are never linked.
    Every row is a separate document, so duplicate rows link to each other. ``component_id`` is null
    only if all keys in the component are null. Other columns are ignored, and empty input returns
    no rows.
    """
    find_links = _find_all_links if count_links else _find_spanning_links
    components = _cluster_documents(docs, similarity, key, text, find_links).select(
        col("key").alias(key),
        col("size").alias("n_shingles"),
        "component_id",
        "n_links",
    )
    return components if count_links else components.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key in each component, preserving all columns.

    Ties on key are broken by text digest, and rows with the same key and text are deduplicated.
    Texts without words each form their own component, so they are kept. Components match those of
    ``jaccard_components``; texts already known to be connected are not compared.
    """
    representatives = (
        _cluster_documents(docs, similarity, key, text, _find_spanning_links)
        .filter(col("key").eqNullSafe(col("component_id")))
        .groupBy("key", coalesce("component", "digest"))
        .agg(F.min("digest").alias("digest"))
        .select(struct("key", "digest").alias("identity"))
    )
    join_key = struct(col(key).alias("key"), _digest(text))
    rows = docs.select(join_key.alias("identity"), struct("*").alias("row"))
    return (
        rows.dropDuplicates(["identity"])
        .join(representatives, "identity", "left_semi")
        .select("row.*")
    )


def _cluster_documents(
    docs: DataFrame,
    similarity: SimilarityConfig,
    key: str,
    text: str,
    find_links: LinkSearch,
) -> DataFrame:
    """Assign each row to a connected component.

    Returns ``key``, ``digest``, ``size``, ``component``, ``component_id`` and ``n_links``.
    ``n_links`` is exact only if ``find_links`` finds every link exactly once.
    """
    texts = docs.select(
        col(key).alias("key"), _digest(text), to_valid_utf8(text).alias("text")
    )
    signatures = _materialize_step(_compute_set_signatures(texts, similarity))
    by_class = (
        signatures.filter("size > 0")
        .groupBy("class", "member", "size")
        .agg(
            F.min("digest").alias("digest"),
            F.min("key").alias("first"),
            F.count("*").alias("n_copies"),
            first("prefix").alias("prefix"),
        )
    )
    with staged(by_class) as classes:
        with staged(
            _find_shared_prefix_postings(classes, similarity.ratio)
        ) as postings:
            members = _materialize_step(
                _build_candidate_groups(postings, similarity.ratio)
            )
        links = find_links(texts, classes, members, similarity)
        class_summary = _materialize_step(_summarize_class_links(classes, links))
    component_ids = class_summary.groupBy("component").agg(F.min("first").alias("name"))
    return signatures.join(
        join_summary(class_summary, component_ids, ["component"]), "class", "left"
    ).selectExpr(
        "key",
        "digest",
        "size",
        "component",
        "coalesce(name, key) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )


def _materialize_step(df: DataFrame) -> DataFrame:
    """Materialize an intermediate result and release finished jobs.

    The search has many steps, whose jobs would otherwise accumulate on the driver.
    """
    result = stage(df)
    release_finished_jobs(df.sparkSession)
    return result


def _find_all_links(
    texts: DataFrame,
    classes: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Find all links by comparing every pair of blocks within each group."""
    assignments = _assign_blocks(members.withColumn("is_open", lit(True)), similarity)
    return _search_tiles(
        _join_representative_texts(texts, classes, assignments), similarity
    )


def _find_spanning_links(
    texts: DataFrame,
    classes: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Find a subset of links that yields the same connected components as the full set.

    Every block is first compared with block 0, which holds the anchor and a random sample of the
    group. Members outside the group's largest component are then compared with the whole group.
    """
    assignments = _assign_blocks(members.withColumn("is_open", lit(True)), similarity)
    with staged(
        _join_representative_texts(texts, classes, assignments)
    ) as assigned_texts:
        probe_links = _search_tiles(
            assigned_texts.withColumn(
                "seats", transform("seats", _to_probe_assignment)
            ),
            similarity,
        )
        multi_block_texts = assigned_texts.filter(array_max("seats.n_met") > 1)
        if multi_block_texts.isEmpty():
            return probe_links
        reassignments = _assign_blocks(
            _materialize_step(_flag_unresolved_members(multi_block_texts, probe_links)),
            similarity,
        )
        return probe_links.union(
            _search_tiles(
                multi_block_texts.drop("seats").join(reassignments, "member"),
                similarity,
            )
        )


def _to_probe_assignment(seat: Column) -> Column:
    return seat.withField("n_met", when(seat.block == 0, seat.n_met).otherwise(1))


def _flag_unresolved_members(assigned_texts: DataFrame, links: DataFrame) -> DataFrame:
    """Return members of multi-block groups, with ``is_open`` set outside the largest component."""
    members = _materialize_step(
        _with_components(assigned_texts.drop("text"), links)
        .select("member", "size", "component", inline("seats"))
        .filter("n_met > 1")
    )
    largest_components = (
        members.groupBy("anchor", "component")
        .count()
        .groupBy("anchor")
        .agg(F.max(struct("count", "component")).component.alias("largest"))
    )
    return (
        join_summary(members, largest_components, ["anchor"])
        .groupBy("anchor", "member")
        .agg(
            F.max("size").alias("size"),
            expr("bool_or(component != largest) AS is_open"),
        )
    )


def _with_components(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Add each class's connected ``component``, computed from ``links``."""
    forest = links.filter("class != root").select("class", "root")
    joined = classes.join(
        _compute_components(forest).toDF("class", "component"), "class", "left"
    )
    return joined.withColumn("component", coalesce("component", "class"))


def _compute_components(forest: DataFrame) -> DataFrame:
    """Map each link endpoint to a representative of its connected component.

    Graph contraction takes many stages even for few links, so it is only used for large forests.
    """

    def compute_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if link_batches := list(filter(len, batches)):
            endpoints = pa.concat_arrays(
                [batch[column] for column in (0, 1) for batch in link_batches]
            )
            nodes = endpoints.dictionary_encode()
            roots = _find_component_roots(
                len(nodes.dictionary), *nodes.indices.to_numpy().reshape(2, -1)
            )
            components = nodes.dictionary.take(roots)
            yield pa.record_batch({"class": nodes.dictionary, "component": components})

    measured = measure(forest)
    if measured.n_rows > LINKS_PER_TASK:
        return contract(measured.rows)
    return stage(
        measured.rows.coalesce(1).mapInArrow(
            compute_local_components, "class binary, component binary"
        )
    )


def _summarize_class_links(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each class with its ``component`` and per-document link count ``n_links``."""
    partner_counts = links.groupBy("class").agg(F.sum("n_partners").alias("n_partners"))
    n_links_expr = "n_copies - 1 + coalesce(n_partners, 0) AS n_links"
    joined = _with_components(classes, links).join(partner_counts, "class", "left")
    return joined.selectExpr("class", "first", "component", n_links_expr)


def _digest(text: str) -> Column:
    return unhex(md5(to_valid_utf8(text))).alias("digest")


def _compute_set_signatures(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Replace each text with its shingle set's ``size``, fingerprint ``class`` and rarest shingles.

    ``member`` is a compact class id; a collision only adds extra members to a group. Sets whose
    rarest shingles are the most frequent sort first. Such a set is central to its near-duplicates
    and appears in all their buckets, so using it as the anchor puts them in a single group.
    """
    shingle_counts = sum_counters(
        texts, col("text"), similarity.n_counters, partial(_count_shingles, similarity)
    )
    # Any ordering is correct as long as all tasks share it. 16-bit ranks keep sorting cheap.
    frequency = (
        np.unique(shingle_counts, return_inverse=True)[1]
        .clip(max=0xFFFF)
        .astype(np.uint16)
    )
    compute_signatures = partial(_compute_batch_signatures, similarity, frequency)
    schema = "size long, class binary, member long, prefix array<long>"
    return add_columns(texts, col("text"), schema, compute_signatures).drop("text")


def _count_shingles(similarity: SimilarityConfig, texts: pa.Array) -> np.ndarray:
    shingles = np.concatenate(shingle_sets(texts, similarity.width))
    return np.bincount(
        shingles % similarity.n_counters, minlength=similarity.n_counters
    )


def _compute_batch_signatures(
    similarity: SimilarityConfig, frequency: np.ndarray, texts: pa.Array
) -> Columns:
    numerator, denominator = similarity.ratio.as_integer_ratio()
    rows = []
    for shingles in shingle_sets(texts, similarity.width):
        max_missing = len(shingles) * (denominator - numerator) // denominator
        frequencies = frequency[shingles % len(frequency)]
        prefix_indices = np.argsort(frequencies, kind="stable")[: max_missing + 1]
        mean_frequency = int(frequencies[prefix_indices].sum()) // (max_missing + 1)
        member = (xxh3_64_intdigest(shingles) >> 17) - (mean_frequency << 47)
        rows.append(
            (len(shingles), xxh3_128_digest(shingles), member, shingles[prefix_indices])
        )
    return list(map(list, zip(*rows)))


def _find_shared_prefix_postings(classes: DataFrame, ratio: Fraction) -> DataFrame:
    """Return a (``shingle``, ``member``) posting for each occurrence of a shared prefix shingle.

    ``reach`` is the maximum size of a set that can link to the member when this is their first
    common shingle (the position filter).
    """
    numerator, denominator = ratio.as_integer_ratio()
    postings = classes.select(
        "member", "size", posexplode("prefix").alias("at", "shingle")
    )
    shared_shingles = (
        postings.groupBy("shingle").count().filter("count > 1").select("shingle")
    )
    max_size_expr = (
        f"(size - at) * {denominator + numerator} div {numerator} - size AS reach"
    )
    return join_summary(postings, shared_shingles, ["shingle"]).selectExpr(
        "shingle", "member", "size", max_size_expr
    )


def _build_candidate_groups(postings: DataFrame, ratio: Fraction) -> DataFrame:
    """Return each ``anchor`` with the ``member`` and ``size`` of every candidate in its buckets."""
    numerator, denominator = ratio.as_integer_ratio()

    def size_band(size_expr: str) -> Column:
        return floor(log(max(denominator / numerator, 1.1), expr(size_expr)))

    # Buckets index the smaller set of each pair; the larger set looks them up by size band.
    buckets = (
        postings.filter("reach >= size")
        .groupBy("shingle", size_band("size").alias("band"))
        .agg(
            F.min("member").alias("anchor"),
            min_by("size", "member").alias("anchor_size"),
            F.min("size").alias("smallest"),
            F.max("reach").alias("farthest"),
        )
    )
    min_size_expr = f"(size * {numerator} + {denominator - 1}) div {denominator}"
    bands = sequence(size_band(min_size_expr), size_band("least(size, reach)"))
    member_and_anchor_expr = (
        "array(struct(member, size), struct(anchor AS member, anchor_size AS size))"
    )
    return (
        join_summary(
            postings.withColumn("band", explode(bands)), buckets, ["shingle", "band"]
        )
        .filter("member != anchor AND smallest <= reach AND size <= farthest")
        .select("anchor", inline(expr(member_and_anchor_expr)))
        .distinct()
    )


def _assign_blocks(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each ``member`` to a block in each of its groups.

    ``seats`` holds one assignment per group: the block and the number of blocks it is compared with
    (``n_met``). Blocks of ``is_open`` members come first and are compared with all blocks. The rest
    are compared only with open blocks, and groups without open members get no assignments.
    """
    block_fraction = greatest(
        least(col("size") / similarity.block_shingles, lit(1)),
        lit(1 / similarity.block_documents),
    )

    def count_blocks(condition: Column) -> Column:
        # Decimal sums are order-independent, so a retried task produces the same blocks.
        return ceil(
            F.sum(when(condition, block_fraction).otherwise(0).cast("decimal(8, 7)"))
        ).cast("long")

    groups = members.groupBy("anchor").agg(
        count_blocks(col("is_open")).alias("n_open"),
        count_blocks(~col("is_open")).alias("n_closed"),
    )
    hash_expr = "if(member = anchor, 0, xxhash64(member, anchor))"
    assignment = struct(
        "anchor",
        expr(
            f"if(is_open, pmod({hash_expr}, n_open), n_open + pmod({hash_expr}, n_closed)) AS block"
        ),
        expr("if(is_open, n_open + n_closed, n_open) AS n_met"),
    )
    # The collected set is bounded: a class has no more groups than its prefix has buckets.
    return (
        join_summary(members, groups.filter("n_open > 0"), ["anchor"])
        .groupBy("member")
        .agg(sort_array(collect_set(assignment)).alias("seats"))
    )


def _join_representative_texts(
    texts: DataFrame, classes: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Join one representative text to each class that has block assignments."""
    assigned_classes = assignments.join(classes, "member").drop("first", "prefix")
    distinct_texts = texts.select("digest", "text").dropDuplicates(["digest"])
    return distinct_texts.join(assigned_classes, "digest").drop("digest")


def _search_tiles(assigned_texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replicate each text to every ``tile`` of its assigned blocks and find the links in each."""
    tiles = (
        assigned_texts.select("*", posexplode("seats").alias("n_earlier", "seat"))
        .withColumn("other", expr("explode(sequence(0, seat.n_met - 1))"))
        .selectExpr(
            "array(seat.anchor, least(seat.block, other), greatest(seat.block, other)) AS tile",
            "seat.block < other AS side",
            "slice(seats.anchor, 1, n_earlier) AS earlier_groups",
            "class",
            "n_copies",
            "text",
        )
    )
    return _materialize_step(_traverse_tiles(tiles, similarity))


def _traverse_tiles(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each linked ``class`` per tile, with its tile-local ``root`` and ``n_partners``."""

    def iter_shingled_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for chunk in split_batches(batch):
                rows = chunk.drop_columns("text").to_pylist()
                for row, shingles in zip(
                    rows, shingle_sets(chunk["text"], similarity.width)
                ):
                    yield {**row, "shingles": shingles}

    def find_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        links = (
            row
            for (_, low_block, high_block), tile in groupby(
                iter_shingled_rows(batches), itemgetter("tile")
            )
            for row in _find_tile_links(
                list(tile), low_block != high_block, similarity.ratio
            )
        )
        while rows := list(islice(links, MAX_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(rows)

    return (
        tiles.repartition(get_task_count(tiles.sparkSession), "tile")
        .sortWithinPartitions("tile", "class")
        .mapInArrow(find_partition_links, "class binary, root binary, n_partners long")
    )


def _find_tile_links(
    tile: list[dict], has_two_blocks: bool, ratio: Fraction
) -> Iterator[dict]:
    sides = np.array([row["side"] for row in tile]) if has_two_blocks else None
    a, b = find_similar_pairs([row["shingles"] for row in tile], ratio, sides)
    if not len(a):
        return
    roots = _find_component_roots(len(tile), a, b)
    # Avoid double counting: a pair that shares several groups is counted only in the first.
    earlier_group_bitmaps = shared_token_bitmaps(
        [np.array(row["earlier_groups"], np.int64) for row in tile]
    )
    is_new = common_bits(earlier_group_bitmaps, earlier_group_bitmaps, a, b) == 0
    a, b = a[is_new], b[is_new]

    n_copies = np.array([row["n_copies"] for row in tile])
    n_partners = np.zeros(len(tile), np.int64)
    np.add.at(n_partners, np.concatenate([a, b]), n_copies[np.concatenate([b, a])])
    for row, root, count in zip(tile, roots, n_partners.tolist()):
        if count:
            yield {
                "class": row["class"],
                "root": tile[root]["class"],
                "n_partners": count,
            }


def _find_component_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, using hooking and pointer jumping."""
    roots = np.arange(n_nodes)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots

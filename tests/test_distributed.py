"""Tests for the distributed primitives on groups that span multiple partitions."""

import random
import statistics
from itertools import accumulate
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id
from baitwise.distributed.checkpoints import materialize, measure
from baitwise.distributed.folders import get_shared_folder
from baitwise.distributed.joins import join_summary, salted_join
from baitwise.distributed.ordering import (
    SLICE_COLUMN,
    SortedGroups,
    build_range_predicates,
    top_n_per_group,
)
from baitwise.distributed.statistics import (
    compute_medians_from_counts,
    compute_group_medians,
    with_q_values,
)
from tests.building import make_df, settings
from tests.comparing import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("as_at_scale")

GROUP_SIZES = {"a": 1, "b": 2, "hot": 1000, "warm": 301, "z": 7}


@pytest.fixture(scope="module")
def groups():
    randrange = random.Random(3).randrange
    return {
        key: [float(randrange(400)) for _ in range(size)]
        for key, size in GROUP_SIZES.items()
    }


@pytest.fixture
def values(spark, groups):
    rows = [
        (key, *entry) for key, group in groups.items() for entry in enumerate(group)
    ]
    return make_df(spark, rows, "key string, turn bigint, x double")


@pytest.fixture(scope="module")
def sets():
    rng = random.Random(4)
    base_sets = {
        f"s{i:02d}": set(rng.sample(range(25), rng.randint(1, 6))) for i in range(90)
    }
    skewed_sets = {
        key: elements | {99} if rng.random() < 0.9 else elements
        for key, elements in base_sets.items()
    }
    return skewed_sets | {
        "only hub": {99},
        "twin": skewed_sets["s00"],
        "all": set(range(25)),
    }


@pytest.fixture
def members(spark, sets):
    rows = [
        (owner, element) for owner, elements in sets.items() for element in elements
    ]
    return make_df(spark, rows, "owner string, element bigint")


def get_query_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out


def test_running_aggregates_span_slices_of_skewed_group(values, groups):
    sorted_groups = SortedGroups.of(values, ["key"], ["turn"])
    assert (
        sorted_groups.sliced.filter("key = 'hot'")
        .select(SLICE_COLUMN)
        .distinct()
        .count()
        > 2
    )
    result = (
        sorted_groups.with_row_number("n")
        .with_running_sum("total", "x")
        .with_running_min("low", "x")
        .with_running_max("high", "x")
    )
    expected = [
        (key, index, group[index], index + 1, *aggregates)
        for key, group in groups.items()
        for index, aggregates in enumerate(
            zip(accumulate(group), accumulate(group, min), accumulate(group, max))
        )
    ]
    assert_same_rows(result.rows, expected)


@pytest.mark.parametrize("n", [3, 5000])
def test_top_rows_per_group(values, groups, n):
    top_df = top_n_per_group(values, ["key"], [desc("x"), "turn"], n, "rank")
    expected = [
        (key, rank, x)
        for key, group in groups.items()
        for rank, x in enumerate(sorted(group, reverse=True)[:n], 1)
    ]
    assert_same_rows(collect_rows(top_df, "key", "rank", "x"), expected)


def test_medians_are_exact_with_low_sketch_accuracy(values, groups):
    expected = [(key, statistics.median(group)) for key, group in groups.items()]
    assert_same_rows(
        compute_group_medians(values, ["key"], "x", "median", accuracy=20), expected
    )
    counts_df = values.groupBy("key", "x").count()
    assert_same_rows(
        compute_medians_from_counts(counts_df, ["key"], "x", "count", "median"),
        expected,
    )


def test_q_values_match_benjamini_hochberg(spark):
    rng = random.Random(5)
    rows = [
        (i % 3 // 2, i, rng.choice([None, 0.01, rng.random() ** 3])) for i in range(200)
    ]
    expected = []
    for key, name, p in rows:
        p_values = sorted(
            other for k, _, other in rows if k == key and other is not None
        )
        adjusted = (
            x * len(p_values) / rank for rank, x in enumerate(p_values, 1) if x >= p
        )
        expected.append((key, name, p, None if p is None else min(1.0, *adjusted)))
    df = make_df(spark, rows, "key bigint, name bigint, p_value double")
    assert_same_rows(with_q_values(df, ["key"], "name"), expected)


def test_range_predicates_cover_every_row_once(values):
    sizes = [
        values.filter(predicate).count()
        for predicate in build_range_predicates(values, "x", 4)
    ]
    assert sum(sizes) == values.count()
    assert len(sizes) == 4 and max(sizes) < 1.2 * min(sizes)


def test_salted_join_distributes_hot_key_across_partitions(spark):
    left_df = make_df(
        spark, [(index // 600, index) for index in range(603)], "key bigint, a bigint"
    )
    joined_df = salted_join(
        left_df, left_df.toDF("key", "b"), ["key"], rows_per_salt=20
    )
    partition_sizes = dict(
        collect_rows(joined_df.groupBy(spark_partition_id()).count())
    )
    assert (
        sum(partition_sizes.values()) == joined_df.distinct().count() == 600**2 + 3**2
    )
    assert max(partition_sizes.values()) < 600**2 / 2


def test_join_summary_uses_skew_join_for_hot_key(spark, capsys):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 10 > 0, 0, id) AS key", "hash(id) AS x"
    )
    summary_df = df.groupBy("key").agg(F.max("x").alias("top"))
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_query_plan(
            join_summary(df, summary_df, ["key"]), capsys
        )


@pytest.mark.parametrize(
    ("limit", "broadcast"), [("1MB", True), ("1k", False), ("-1", False)]
)
def test_join_side_is_broadcast_only_below_size_threshold(
    spark, values, capsys, limit, broadcast
):
    lookup = measure(values.select("key", "turn"), last=F.max("turn"))
    assert (lookup.n_rows, lookup.figures) == (sum(GROUP_SIZES.values()), {"last": 999})
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert (
            "Broadcast"
            in get_query_plan(values.join(lookup.side(), ["key", "turn"]), capsys)
        ) == (broadcast)


def test_checkpoints_are_written_to_shared_folder(spark, values):
    checkpoint = (
        materialize(values)._jdf.queryExecution().analyzed().rdd().getCheckpointFile()
    )
    assert checkpoint.get().startswith(get_shared_folder(spark))


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)

import math
import random
from collections import Counter, defaultdict

from baitwise.analysis.cover import compute_bait_cover
from baitwise.operators import overlap
from baitwise.operators.hits import prey_sets, filter_significant
from tests.building import MEMBERS_SCHEMA, make_df
from tests.comparing import assert_same_rows, collect_rows


def make_members_df(spark, **sets):
    rows = [(1, bait, prey) for bait, preys in sets.items() for prey in preys]
    return make_df(spark, rows, MEMBERS_SCHEMA)


def make_random_members(seed, n_studies=3):
    randrange = random.Random(seed).randrange
    return sorted(
        {
            (randrange(n_studies), f"b{randrange(12)}", f"p{randrange(60)}")
            for _ in range(300)
        }
    )


def test_hit_threshold_is_inclusive_and_excludes_nan(spark):
    scores = [0.75, 0.7499, math.nan, None]
    rows = [
        (1, "A", None, 0.8),
        (1, "A", None, 0.9),
        (1, None, "x", 1.0),
        (1, "B", "x", 1.0),
    ]
    rows += [(1, "A", f"p{index}", score) for index, score in enumerate(scores)]
    hits_df = filter_significant(
        make_df(spark, rows, f"{MEMBERS_SCHEMA}, score double"), baits=["A"]
    )
    assert_same_rows(
        prey_sets(hits_df), [(1, "A", None, 0.9, 2), (1, "A", "p0", 0.75, 1)]
    )


def test_small_sets_are_dropped_before_computing_intersections(spark):
    chart = overlap.bait_overlap(
        make_members_df(spark, A="xyz", B="xy", C="xw"), n_sets=2
    )
    assert_same_rows(chart.set_sizes, [(1, "A", 3, 1), (1, "B", 2, 2)])
    assert_same_rows(chart.intersections, [(1, 1, "A&B", 2, 2), (1, 2, "A", 1, 1)])


def test_bait_without_hits_is_retained(spark):
    members_df = make_members_df(spark, A="xy", C="x")
    baits_df = make_df(
        spark, [(1, bait) for bait in "ABC"], "study_id bigint, bait string"
    )
    assert_same_rows(
        overlap.set_sizes(members_df, baits_df), [(1, "A", 2), (1, "B", 0), (1, "C", 1)]
    )
    flags_df = overlap.membership_matrix(members_df, baits_df).rows
    assert_same_rows(flags_df, [(1, "x", [1, 0, 1], 2), (1, "y", [1, 0, 0], 1)])
    assert_same_rows(
        overlap.membership_columns(members_df, "ABC"), [("x", 1, 0, 1), ("y", 1, 0, 0)]
    )


def test_intersection_sizes_sum_to_set_and_union_sizes(spark, as_at_scale):
    members = make_random_members(1)
    chart = overlap.bait_overlap(
        make_df(spark, members, MEMBERS_SCHEMA), n_sets=None, n_intersections=None
    )
    set_sizes, union_sizes = Counter(), Counter()
    for study, baits, size in collect_rows(
        chart.intersections, "study_id", "baits", "size"
    ):
        union_sizes[study] += size
        set_sizes.update({(study, bait): size for bait in baits.split("&")})
    assert set_sizes == Counter((study, bait) for study, bait, _ in members)
    assert union_sizes == Counter(
        study for study, _ in {(s, prey) for s, _, prey in members}
    )


def test_pooled_intersections_break_ties_on_subsequent_baits(spark, as_at_scale):
    sets = {f"b{index:02d}": ["hub", f"p{index}"] for index in range(30)}
    members_df = make_members_df(spark, a=[f"p{index}" for index in range(30)], **sets)
    expected = [(rank + 1, f"a&b{rank:02d}", 2, 1) for rank in range(5)]
    assert_same_rows(overlap.pooled_intersections(members_df, n=5), expected)


def test_bait_cover_matches_sequential_greedy_set_cover(spark):
    chain = [(9, f"b{i}", f"p{j}") for i in range(7) for j in (i, i + 1)]
    members = make_random_members(2) + chain
    sets = defaultdict(lambda: defaultdict(set))
    for study, bait, prey in members:
        sets[study][bait].add(prey)
    expected = []
    for study, preys_by_bait in sets.items():
        covered, n_selected = set(), 0
        while (
            best := min(
                (-len(preys - covered), bait) for bait, preys in preys_by_bait.items()
            )
        )[0]:
            covered |= preys_by_bait[best[1]]
            n_selected += 1
            expected.append((study, n_selected, best[1], -best[0], len(covered)))
    assert_same_rows(
        compute_bait_cover(make_df(spark, [*members, (0, "z", None)], MEMBERS_SCHEMA)),
        expected,
    )

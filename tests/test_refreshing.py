"""Test stale matrix detection against hand-computed examples."""

from baitwise.cli import main
from baitwise.distributed.checkpoints import measure
from baitwise.jobs import refreshing
from tests.building import (
    at,
    make_df,
    make_measurement,
    settings,
    write_test_table,
    make_tsv,
    read_partition_texts,
)
from tests.comparing import assert_same_rows
from tests.test_physical_plans import measure_shuffle_bytes

EARLY = at(1)
SCORED = at(2)
LATE = at(2, microseconds=1)


def row(study, run, accession, quantity="1", received=EARLY, weight="110"):
    return make_measurement(study, run, accession, weight, quantity, received=received)


def make_revision(revision, study, *values):
    return study, revision, *row(study, *values)[1:]


REPORT = [
    *(row(study, "r", "A") for study in range(1, 9)),
    # A row received exactly at the scoring time, and a late row that does not change the mean.
    row(1, "r", "B", received=SCORED),
    row(1, "r", "A", received=LATE),
    row(2, "r", "A", "3", LATE),
    row(2, "new", "A", "5", LATE),
    row(3, "r", "B", weight="990"),
    row(3, None, "B", weight="330"),
    row(3, "r", "B;broken"),
    row(5, "r", "B;broken"),
    row(6, "Prey", "A", received=LATE),
    row(7, "r", "B;broken"),
]
REVISIONS = [
    make_revision(1, 1, "NA", "B;broken", "1", LATE),
    make_revision(2, 3, "r", "B", "7", LATE),
    # Out-of-order revisions: the lower one arrives after the higher one has been scored.
    make_revision(-1, 8, "r", "C"),
    make_revision(-2, 8, "r", "D", "1", LATE),
    make_revision(1, 9, None, "A"),
]
SHEET = [
    (1, "r", "Q1", EARLY),
    (1, "r", " Q1", LATE),
    (2, "new", "Q2", LATE),
    (4, "r", "Q1", SCORED),
    (4, "r", "Q4", LATE),
]


def refresh(data_dir, scoring_times):
    tables = {
        "peptide_report": REPORT,
        "report_revisions": REVISIONS,
        "run_baits": SHEET,
        "bait_scores": [
            (study, None, None, None, scored_at) for study, scored_at in scoring_times
        ],
    }
    main(
        [
            "refresh",
            *(write_test_table(data_dir, *table) for table in tables.items()),
            f"{data_dir}/out",
        ]
    )
    return read_partition_texts(data_dir / "out/matrices")


def matrix(runs, baits, *body):
    header = (
        f"#|#|#|Exps{runs}",
        f"#|#|#|Baits{baits}",
        f"Prey|#|Length|BaitSims{baits}",
    )
    return make_tsv(*header, *body)


def test_refresh_writes_only_stale_studies_until_rescored(spark, tmp_path):
    scoring_times = [
        (study, scored_at)
        for study in (1, 2, 3, 4, 5, 6, 8, 99)
        for scored_at in (EARLY, SCORED)
    ]
    assert refresh(tmp_path, scoring_times) == {
        "2": matrix("|new|r", "|Q2|[INSERT BAIT]", "A|#|1.0|#|5.0|2.0"),
        "3": matrix("|r", "|[INSERT BAIT]", "B|#|2.0|#|7.0"),
        "4": matrix("|r", "|Q4", "A|#|1.0|#|1.0"),
        "9": matrix("", ""),
    }
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/changes"),
        [
            (1, SCORED, 0, 0, 0, 0, "current"),
            (2, SCORED, 1, 0, 1, 0, "written"),
            (3, SCORED, 0, 1, 1, 0, "written"),
            (4, SCORED, 0, 0, 0, 1, "written"),
            (5, SCORED, 0, 0, 0, 0, "current"),
            (6, SCORED, 1, 0, 0, 0, "refused"),
            (7, None, 1, 0, 0, 0, "refused"),
            (8, SCORED, 0, 0, 0, 0, "current"),
            (9, None, 0, 0, 0, 0, "written"),
        ],
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/out/refused")
    assert_same_rows(rejected_df, [(6, "reserved_run", 0), (7, "arity_mismatch", 1)])
    assert refresh(
        tmp_path, [*scoring_times, (2, LATE), (3, LATE), (9, LATE)]
    ).keys() == {"4"}


def test_cells_of_unrevised_runs_are_compared_without_shuffle(spark):
    report_df = make_df(
        spark, [row(1, "r", "A"), row(1, "r", "A", "3", LATE)], "peptide_report"
    )
    scoring_times = measure(
        make_df(spark, [(1, SCORED)], "study_id bigint, scored_at timestamp_ntz")
    )
    totals = refreshing._compute_revision_totals(
        report_df, make_df(spark, [], "report_revisions"), scoring_times
    )
    means_df = refreshing._compute_current_and_scored_means(totals)
    assert measure_shuffle_bytes(spark, means_df.collect) == 0
    assert_same_rows(means_df, [(1, "r", "A", 2.0, 1.0)])


def test_reading_cells_does_not_shuffle_with_many_studies_and_revisions(
    spark, tmp_path
):
    tables = {
        "peptide_report": [
            *(row(study, "r", "A") for study in range(40)),
            row(0, "Prey", "A"),
        ],
        "report_revisions": [
            make_revision(1, study, "r", "B", "7", LATE) for study in range(40)
        ],
        "run_baits": [],
        "bait_scores": [(study, None, None, None, SCORED) for study in range(40)],
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200"}):
        input_dfs = (
            spark.read.parquet(write_test_table(tmp_path, *table))
            for table in tables.items()
        )
        changes_df, conversion = refreshing.find_stale_studies(*input_dfs)
        cells_df = conversion.matrices.totals.select("study_id", "prey")
        assert measure_shuffle_bytes(spark, cells_df.collect) == 0
    assert_same_rows(cells_df, [(study, "B") for study in range(1, 40)])
    expected = [
        (s, SCORED, 1, 1, 0, 0, "written" if s else "refused") for s in range(40)
    ]
    assert_same_rows(changes_df, expected)

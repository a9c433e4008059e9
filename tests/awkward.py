"""Test tables extended with synthetic edge-case rows that push the limits of each format.

Values are drawn from small pools, so duplicates, ties and near matches are frequent.
"""

from __future__ import annotations

import math
import random

import pyarrow as pa
import pyarrow.parquet as pq

from baitwise.sources.report_files import REPORT_HEADER
from baitwise.sources.tables import SCHEMAS, table_path
from tests.building import make_arrow_table, at

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
NBSP = "\N{NO-BREAK SPACE}"

# In code point order the ligature comes first; in UTF-16 order it would come last.
HIGH_CODE_POINT_NAMES = ["\N{LATIN SMALL LIGATURE FI}", "\N{MICROSCOPE}"]

STUDIES = [-7, 0, 1, 2, 3, 4]
NAMES = [
    "A",
    "a",
    "B",
    "A&B",
    "A!",
    "C",
    "Bait1",
    "Bait2",
    "CONTROL",
    "ZC0001",
    *HIGH_CODE_POINT_NAMES,
]
TOKENS = [*NAMES, " A", f"B{NBSP}", "\tC", "", "NA", 'q"t', "#"]
RUNS = [
    "r1",
    "R1",
    "r1 ",
    "x.r1",
    "x.x.",
    "x.NA",
    "001",
    "NA",
    None,
    "A_rep1",
    "x._rep2.raw",
]
SPECIAL_CHAR_RUNS = ["tab\there", 'say "r"', "two\nlines", "B_rep1\n", "end\r"]
WEIGHTS = [
    "110",
    "219.9",
    " 55000 ",
    "5.5e4",
    "0",
    "-0",
    "-1",
    "unknown",
    "",
    "NaN",
    "1e999",
]
QUANTITIES = [
    "8",
    "8",
    "64",
    "+7.",
    ".5",
    " 12 ",
    "1.2E+05",
    "123456789.5",
    "0",
    "-4",
    "0.00025",
]
INVALID_NUMBERS = [
    "Filtered",
    "1,5",
    "1d",
    "0x1p3",
    "inf",
    "NaN",
    "",
    "\N{ARABIC-INDIC DIGIT ONE}",
]
SHEET_BAITS = ["A", " A", f"A{NBSP}", "a", "CONTROL", "", "[INSERT BAIT]"]
SCORES = [0.75, 0.75, 0.9, 0.9, 1.0, 0.7499999, 0.55, 0.0, -1.0, 7.0, math.nan, None]
TIMESTAMPS = [
    at(),
    at(hours=6),
    at(hours=12, microseconds=1),
    at(1),
    at(7),
    at(9, hours=2.5),
    at(250),
]


class EdgeCaseGenerator:
    """Generates edge-case rows, with one method per table."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def _group(self, aligned: bool = True) -> tuple[str | None, str | None, str | None]:
        size = self.pick([1, 1, 1, 2, 3])
        accession = ";".join(self.random.choices(TOKENS, k=size))
        weight = ";".join(
            self.random.choices(WEIGHTS, k=size if aligned else self.pick([1, 2]))
        )
        if size == 1:
            accession = self.pick([accession] * 9 + [None])
            weight = self.pick([weight, weight, None])
        return accession, weight, self.pick([*QUANTITIES * 3, *INVALID_NUMBERS, None])

    def _measurement(self) -> tuple:
        study = self.pick(STUDIES)
        run = self.pick(
            RUNS + {2: SPECIAL_CHAR_RUNS, 3: ["x.Length"], -7: ["Prey"]}.get(study, [])
        )
        peptide = self.pick(["K", "k", "", None])
        acquired = self.pick([*TIMESTAMPS, None])
        return (
            study,
            run,
            *self._group(study != 4),
            None,
            peptide,
            acquired,
            self.pick(TIMESTAMPS),
        )

    def peptide_report(self) -> list[tuple]:
        rows = [self._measurement() for _ in range(700)]
        redelivered = [(*row[:-1], at(300)) for row in rows[:40]]
        without_cells = [(5, None, "A", "1", "1"), (5, "r1", None, "1", "1")]
        return (
            rows
            + rows[:20]
            + redelivered
            + [(*row, None, None, None, at()) for row in without_cells]
        )

    def report_revisions(self) -> list[tuple]:
        rows = (self._measurement() for _ in range(80))
        return [(study, self.pick([1, 2, 3]), *rest) for study, *rest in rows]

    def studies(self) -> list[tuple]:
        return [
            (0, None, None, None, None),
            (1, "", "(none)", "x.", ["A", "A", None, "never", *NAMES[2:]]),
            (2, None, "lab", "", None),
            (3, None, "", "x.", []),
            (6, None, "lab", "[", ["A"]),
        ]

    def run_baits(self) -> list[tuple]:
        valid_baits = ["A", "B", "CONTROL"]
        runs = [
            (study, run) for study in [*STUDIES, 5] for run in RUNS + SPECIAL_CHAR_RUNS
        ]
        base_rows = [
            (*run, self.pick(valid_baits[: 2 + (run[0] != 0)]), self.pick(TIMESTAMPS))
            for run in runs
        ]
        extra_rows = [
            (*self.pick(runs), self.pick([*SHEET_BAITS, None]), self.pick(TIMESTAMPS))
            for _ in range(60)
        ]
        return base_rows[3:] + extra_rows

    def bait_scores(self) -> list[tuple]:
        baits = [*NAMES, " A", "", None]
        preys = [*baits, *(f"P{index}" for index in range(12))]
        pools = (STUDIES, baits, preys, SCORES, TIMESTAMPS[:3])
        rows = [tuple(map(self.pick, pools)) for _ in range(900)]
        return [*rows, *rows[:20], (8, None, None, None, at())]

    def proteins(self) -> list[tuple]:
        terms = [None, [], ["T1"], ["T1", "T1", None], ["T1", "T2"], ["t2", ""]]
        names = [*NAMES[:6], *HIGH_CODE_POINT_NAMES, "", "P1", "P2"]
        return [
            (name, "GENE", None, self.pick([2, 500, None]), self.pick(terms))
            for name in names
        ]

    def contaminants(self) -> list[tuple]:
        return [("C", None), ("C", "skin")]

    def known_pairs(self) -> list[tuple]:
        pools = ([*NAMES, None], [*NAMES, "P1", "P2"], [True, False, None], TIMESTAMPS)
        return [(index, *map(self.pick, pools)) for index in range(120)]

    def _archive(self, files: list[list[list[str]]]) -> list[tuple]:
        def format_field(field: str) -> str:
            should_quote = "\t" in field or '"' in field or self.random.random() < 0.2
            return '"' + field.replace('"', '""') + '"' if should_quote else field

        file_lines = [[""], [BOM + "\r", "\r"]]
        for index, rows in enumerate(files):
            lines = [
                "\t".join(map(format_field, row)) + self.pick(["", "\r"])
                for row in rows
            ]
            lines.insert(self.random.randint(1, len(lines)), self.pick(["", "\r"]))
            header_variants = [
                [lines[0]],
                [BOM + lines[0]],
                [BOM, "", "\r", "", "", "", lines[0]],
            ]
            file_lines.append(header_variants[index % 3] + lines[1:])
            if index == 0:
                file_lines.append(["", BOM + lines[0], *lines[1:]])
        return [
            (file_id, 3 * line_no - 4, line)
            for file_id, lines in enumerate(file_lines)
            for line_no, line in enumerate(lines)
        ]

    def _shuffled(self, header: list[str], rows: list[list[str]]) -> list[list[str]]:
        column_order = self.random.sample(range(len(header)), len(header))
        return [[row[index] for index in column_order] for row in [header, *rows]]

    def report_lines(self) -> list[tuple]:
        header = [*REPORT_HEADER.values(), "Comment"]

        def make_rows(n: int, aligned: bool = True) -> list[list[str]]:
            runs = RUNS + SPECIAL_CHAR_RUNS[:2]
            rows = (
                [self.pick(runs), *self._group(aligned), "NA", "a\tb"] for _ in range(n)
            )
            return [[field or "" for field in row] for row in rows]

        return self._archive(
            [
                *(self._shuffled(header, make_rows(40)) for _ in range(3)),
                [header],
                [header, *make_rows(9, aligned=False)],
                [header, ["r1"], ["r1", "A"], ["Length", "NA"], [" "], ["", "", ""]],
                [header, ["#", "A", "1", "1"]],
                [header[:4], *make_rows(2)],
                [[name.lower() for name in header], *make_rows(2)],
                [[*header[:4], header[0]], ["first", "A", "110", "1", "second"]],
            ]
        )

    def score_lines(self) -> list[tuple]:
        header = [" Bait", "Prey\t", "Score", "Note"]
        scores = ["0.75", " .9 ", "1e0", "0.7499", f"1{NBSP}"] * 3 + INVALID_NUMBERS

        def make_rows(n: int) -> list[list[str]]:
            return [
                [self.pick(TOKENS), self.pick(TOKENS), self.pick(scores), ""]
                for _ in range(n)
            ]

        return self._archive(
            [
                *(self._shuffled(header, make_rows(120)) for _ in range(3)),
                [header],
                [header[:3], *make_rows(5), ["A"], ["A", "N/A", "1"]],
                [["Bait", "prey", "Score"], *make_rows(2)],
            ]
        )

    def matrix_lines(self) -> list[tuple]:
        def make_matrix(
            baits: list[str], values: list[str], n_runs: int, preys: list[str]
        ) -> list:
            def sample_per_run(pool: list[str]) -> list[str]:
                return self.random.choices(pool, k=n_runs)

            return [
                [
                    "#",
                    "#",
                    "#",
                    "Exps",
                    *sample_per_run(RUNS[:3] + SPECIAL_CHAR_RUNS[:2]),
                ],
                ["#", "#", "#", "Baits", *sample_per_run(baits)],
                ["Prey", "#", "Length", "BaitSims", *sample_per_run(baits)],
                *(
                    [prey, "#", self.pick(WEIGHTS), "#", *sample_per_run(values)]
                    for prey in preys
                ),
            ]

        valid_matrix = make_matrix(["A", " A"], QUANTITIES, 3, NAMES)
        dirty_matrix = make_matrix(
            SHEET_BAITS,
            [*QUANTITIES, *INVALID_NUMBERS, "-0", "0e5"],
            12,
            TOKENS + NAMES[:3],
        )
        return self._archive(
            [
                valid_matrix,
                [*dirty_matrix, ["A"], [*dirty_matrix[-1], "1"]],
                valid_matrix[:3],
                valid_matrix[:2],
                valid_matrix[1:],
                [valid_matrix[0][:-1], *valid_matrix[1:]],
                make_matrix(SHEET_BAITS, QUANTITIES, 0, NAMES),
            ]
        )


def write_edge_case_tables(source_dir: str, data_dir: str, seed: int = 0) -> None:
    """Copy a data directory, adding edge-case rows to every table and randomizing row order."""
    generator = EdgeCaseGenerator(seed)
    for name, schema in SCHEMAS.items():
        edge_cases = make_arrow_table(getattr(generator, name)(), schema)
        source_table = pq.read_table(table_path(source_dir, name)).cast(
            edge_cases.schema
        )
        table = pa.concat_tables([source_table, edge_cases])
        row_order = generator.random.sample(range(len(table)), len(table))
        pq.write_table(table.take(row_order), table_path(data_dir, name))

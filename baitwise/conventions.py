"""Column names, keys and defaults shared by the file formats and analyses."""

# ID columns for an independent experiment: either a study or a standalone file.
STUDY_ID = "study_id"
FILE_ID = "file_id"

# Composite keys for each entity. Run and protein names are not unique across studies.
RUN_KEY = [STUDY_ID, "run"]
PROTEIN_KEY = [STUDY_ID, "accession"]
CELL_KEY = [STUDY_ID, "run", "accession"]
PULL_DOWN_KEY = [STUDY_ID, "bait"]
PREY_KEY = [STUDY_ID, "prey"]
PAIR_KEY = [STUDY_ID, "bait", "prey"]

# Delimiter for the proteins of a group, and for their weights, within a report field.
GROUP_DELIMITER = ";"

# Mean mass of an amino-acid residue, in daltons.
RESIDUE_MASS = 110

# Bait labels for unlabelled runs and for control runs, which have no bait.
PLACEHOLDER_BAIT = "[INSERT BAIT]"
CONTROL_BAIT = "CONTROL"

# Reference baits that many studies include so that their results can be compared.
STANDARD_BAITS = ("Bait1", "Bait2", "Bait3")

# Default significance threshold, and the number of sets and bars in an intersection chart.
SCORE_THRESHOLD = 0.75
CHART_SETS = 5
CHART_INTERSECTIONS = 40

# Fixed leading fields of the three header lines in a matrix file.
FILLER_CELL = "#"
RUN_HEADER = ("#", "#", "#", "Exps")
BAIT_HEADER = ("#", "#", "#", "Baits")
FIXED_COLUMNS = ("Prey", "#", "Length", "BaitSims")

# Placeholder for studies with no recorded lab.
NO_LAB = "(none)"

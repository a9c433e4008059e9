"""Parsimonious protein inference: find a small set of proteins that explains a study's peptides.

The converter treats every member of a protein group as a prey. Most such members have no unique
peptide, so there is no evidence that they were in the sample (Nesvizhskii and Aebersold, 2005).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from baitwise.analysis.cover import greedy_set_cover
from baitwise.conventions import PROTEIN_KEY, STUDY_ID
from baitwise.distributed.checkpoints import materialize, measure
from baitwise.distributed.joins import join_summary
from baitwise.distributed.set_joins import contained_sets

GROUP_KEY = [STUDY_ID, "leader"]
FINGERPRINT_COLUMNS = [f"word_{seed}" for seed in range(4)]


def infer_proteins(observations: DataFrame) -> DataFrame:
    """Return each study's proteins with their protein group and its inference status.

    Proteins with an identical set of ``n_peptides`` peptides form a group of ``n_members``, whose
    ``leader`` is the smallest accession. Groups are selected greedily by number of new peptides
    until all are covered; ties are broken by higher peptide count, then by smaller leader. A
    selected group has status ``kept``, and ``n_credited`` counts the peptides it added. Any other
    group is either a ``subset`` of a single larger group or ``covered`` by several.

    Only observations with a run, a peptide and a non-empty accession are used, ignoring duplicates.
    """
    evidence = materialize(
        observations.filter(
            "run IS NOT NULL AND peptide IS NOT NULL AND accession != ''"
        )
        .select(*PROTEIN_KEY, "peptide")
        .distinct()
    )
    proteins = materialize(_group_by_peptide_set(evidence))
    peptide_sets = materialize(
        evidence.join(proteins.filter("accession = leader"), PROTEIN_KEY)
    )
    members = peptide_sets.select(struct(*GROUP_KEY), struct(STUDY_ID, "peptide")).toDF(
        "owner", "element"
    )
    subsets = measure(
        contained_sets(members).select("owner.*", lit(True).alias("is_subset"))
    )

    # Prune subsets: they never gain more than their superset and lose ties, so are never selected.
    candidates = peptide_sets.join(subsets.side(), GROUP_KEY, "left_anti")
    selected = greedy_set_cover(
        candidates.withColumn("precedence", -col("n_peptides")),
        owner=[STUDY_ID, "precedence", "leader"],
        element=[STUDY_ID, "peptide"],
    )
    status = when(col("n_new") > 0, "kept").when(col("is_subset"), "subset")
    return (
        proteins.join(selected, GROUP_KEY, "left")
        .join(subsets.side(), GROUP_KEY, "left")
        .select(
            *PROTEIN_KEY,
            "leader",
            "n_members",
            "n_peptides",
            zeroifnull("n_new").alias("n_credited"),
            status.otherwise("covered").alias("status"),
        )
    )


def _group_by_peptide_set(evidence: DataFrame) -> DataFrame:
    """Group proteins by peptide-set size and 256-bit fingerprint, to avoid collecting the sets."""
    hash_aggs = (
        bit_xor(xxhash64(lit(seed), "peptide")).alias(name)
        for seed, name in enumerate(FINGERPRINT_COLUMNS)
    )
    proteins = materialize(
        evidence.groupBy(*PROTEIN_KEY).agg(count("*").alias("n_peptides"), *hash_aggs)
    )
    fingerprint_key = [STUDY_ID, "n_peptides", *FINGERPRINT_COLUMNS]
    groups = proteins.groupBy(*fingerprint_key).agg(
        F.min("accession").alias("leader"), count("*").alias("n_members")
    )
    return join_summary(proteins, groups, fingerprint_key).drop(*FINGERPRINT_COLUMNS)

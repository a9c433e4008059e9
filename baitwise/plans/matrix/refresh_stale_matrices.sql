WITH scorings AS (SELECT study_id, max(scored_at) AS scored_at FROM bait_scores GROUP BY study_id),
present_rows AS {{replaced_rows}},
present AS {{labelled_cells}},
early_report AS (
    FROM peptide_report JOIN scorings USING (study_id) WHERE received_at <= scored_at
),
early_revisions AS (
    FROM report_revisions JOIN scorings USING (study_id) WHERE received_at <= scored_at
),
early_baits AS (FROM run_baits JOIN scorings USING (study_id) WHERE entered_at <= scored_at),
earlier AS (
    WITH peptide_report AS (FROM early_report),
    report_revisions AS (FROM early_revisions),
    run_baits AS (FROM early_baits)
    FROM {{labelled_cells}}
),
runs AS (
    SELECT study_id,
           count(*) FILTER (e.bait IS NULL) AS added,
           count(*) FILTER (p.bait IS NULL) AS removed,
           count(*) FILTER (abs(p.mean_quantity - e.mean_quantity)
                            > 1e-9 * greatest(abs(p.mean_quantity), abs(e.mean_quantity))
           ) AS changed,
           (min(p.bait) <> min(e.bait))::INT AS relabelled
    FROM present p FULL JOIN earlier e USING (study_id, run, accession)
    GROUP BY study_id, run
),
verdicts AS (
    WITH peptide_report AS (FROM present_rows)
    SELECT study_id, status = 'converted' AS is_sound FROM {{conversion_ledger}} WHERE n_rows > 0
)
SELECT study_id, scored_at,
       coalesce(sum(added), 0)::BIGINT AS n_added,
       coalesce(sum(removed), 0)::BIGINT AS n_removed,
       coalesce(sum(changed), 0)::BIGINT AS n_changed,
       coalesce(sum(relabelled), 0)::BIGINT AS n_relabelled,
       CASE WHEN scored_at IS NOT NULL AND n_added + n_removed + n_changed + n_relabelled = 0
            THEN 'current'
            WHEN NOT is_sound THEN 'refused' ELSE 'written' END AS status
FROM (SELECT study_id FROM peptide_report UNION SELECT study_id FROM report_revisions)
LEFT JOIN scorings USING (study_id)
LEFT JOIN verdicts USING (study_id)
LEFT JOIN runs USING (study_id)
GROUP BY study_id, scored_at, is_sound

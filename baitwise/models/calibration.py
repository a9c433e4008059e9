"""Probability calibration for interaction scores."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from baitwise.analysis.curation import labelled_score_counts
from baitwise.distributed.checkpoints import measure
from baitwise.distributed.ordering import SortedGroups


def calibrate_scores(scores: DataFrame, known_pairs: DataFrame) -> DataFrame:
    """Estimate the ``probability`` of a true interaction per distinct score by isotonic regression.

    The feature is ``step``, the number of distinct training scores at or below a score. A score
    between two training scores shares the lower one's step, so the fit is piecewise constant
    rather than linearly interpolated.
    """
    distinct_scores = (
        scores.filter("NOT isnan(score) AND score IS NOT NULL")
        .select("score")
        .distinct()
    )
    label_stats = distinct_scores.join(
        labelled_score_counts(scores, known_pairs), "score", "left"
    ).selectExpr(
        "score",
        "coalesce(n_true + n_false, 0) AS n_training",
        "n_true / (n_true + n_false) AS share_true",
    )
    steps = measure(
        SortedGroups.of(label_stats, [], ["score"])
        .with_running_sum("step", expr("double(n_training > 0)"))
        .rows,
        n_training=F.sum("n_training"),
    )
    if not steps.figures["n_training"]:
        return steps.rows.selectExpr(
            "score", "n_training", "double(NULL) AS probability"
        )
    model = IsotonicRegression(
        featuresCol="step",
        labelCol="share_true",
        weightCol="n_training",
        predictionCol="fit",
    ).fit(steps.rows.filter("n_training > 0"))
    return model.transform(steps.rows).selectExpr(
        "score", "n_training", "least(fit, 1D) AS probability"
    )

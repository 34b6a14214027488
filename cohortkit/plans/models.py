"""Risk models over clean rows, scored on held-out rows.

Rows whose line number is divisible by 5 are held out for testing; the others train the model.
The test AUC is saved in the ``report`` folder beside the scores, and also returned by the ``*_with_auc`` variants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.model import area_under_roc, fit_and_score
from cohortkit.plans.tables import clean_feed
from cohortkit.schema import LINE_KEY, flag_columns
from cohortkit.workspace import new_run_folder

HOLDOUT_EVERY = 5


def risk_model_with_auc(spark: SparkSession, folder: str, label: str) -> tuple[DataFrame, float]:
    """Scores of the held-out clean rows for ``label`` and the test AUC.

    The clean rows are written once to the shared folder, so the optimizer's iterations, the
    scoring and the evaluation read that table instead of repeating the cleaning shuffle; the
    scores are written too and returned from their folder.
    """
    base = new_run_folder(spark, f"risk_model_{label}")
    clean_feed(spark, folder).write.parquet(f"{base}/clean")
    clean = spark.read.parquet(f"{base}/clean")
    is_test = (F.col("line_no") % HOLDOUT_EVERY) == 0
    scores, _ = fit_and_score(clean, label, flag_columns(clean), is_test, [*LINE_KEY, label], evaluate=False)
    scores.write.parquet(f"{base}/scores")
    written = spark.read.parquet(f"{base}/scores")
    auc = area_under_roc(written, "score", label)
    spark.createDataFrame([(label, float(auc))], "label string, test_auc double").write.json(f"{base}/report")
    return written.select(*LINE_KEY, "score"), auc


def heart_failure_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Heart-failure scores of held-out clean rows from age, sex and the other flags."""
    return risk_model_with_auc(spark, folder, "dx_heart_failure")[0]


def hypertension_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Hypertension scores of held-out clean rows from age, sex and the other flags."""
    return risk_model_with_auc(spark, folder, "dx_hypertension")[0]

"""Risk models: learn to predict one diagnosis flag from age, sex and the other flags.

Built on Spark ML, so fitting and scoring are distributed. Features:

* age as given, plus its square and a marker for implausible ages (below 0 or above 120), so
  typing errors such as 1040 do not dominate a linear model;
* sex reduced to ``F``, ``M``, ``other`` or ``missing`` (see ``normalised_sex``), one-hot
  encoded;
* every other flag column as a 0/1 input.

Training and test rows are split by a rule on their line number supplied by the caller, so the
split is reproducible and never uses the label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import normalised_sex


def risk_features(df: DataFrame, label: str, flags: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add model inputs to ``df``; returns it with the numeric input column names."""
    age = F.col("age").cast("double")
    plausible = (age >= 0) & (age <= 120)
    inputs = {
        "__age": F.when(plausible, age).otherwise(F.lit(None)),
        "__age_sq": F.when(plausible, age * age / 100.0),
        "__age_bad": F.when(plausible, 0.0).otherwise(1.0),
        "__sex": normalised_sex("sex"),
    }
    others = [f for f in flags if f != label]
    out = df.withColumns(inputs)
    # Median-free imputation: implausible or missing ages take 0 with the marker set.
    out = out.withColumns({"__age": F.coalesce("__age", F.lit(0.0)), "__age_sq": F.coalesce("__age_sq", F.lit(0.0))})
    out = out.withColumns({f"__x_{f}": F.coalesce(F.col(f), F.lit(0)).cast("double") for f in others})
    return out, ["__age", "__age_sq", "__age_bad", *[f"__x_{f}" for f in others]]


def _risk_pipeline(numeric: Sequence[str]) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="__sex", outputCol="__sex_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["__sex_idx"], outputCols=["__sex_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=[*numeric, "__sex_vec"], outputCol="__raw"),
            StandardScaler(inputCol="__raw", outputCol="__features", withMean=False, withStd=True),
            LogisticRegression(featuresCol="__features", labelCol="__label", maxIter=50, regParam=1e-4),
        ]
    )


def risk_scores(df: DataFrame, label: str, flags: Sequence[str]) -> DataFrame:
    """``df`` with ``logit``, each row's log odds of ``label`` under a model of all rows.

    Meant for comparing rows, not for prediction: the model has seen their labels.
    """
    data, numeric = risk_features(df, label, flags)
    data = data.withColumn("__label", F.col(label).cast("double"))
    scored = _risk_pipeline(numeric).fit(data).transform(data)
    return scored.select(*df.columns, vector_to_array("rawPrediction")[1].alias("logit"))


def fit_and_score(
    df: DataFrame,
    label: str,
    flags: Sequence[str],
    is_test: Column,
    keep: Sequence[str],
    evaluate: bool = True,
) -> tuple[DataFrame, float | None]:
    """Fit a logistic model on rows where ``is_test`` is false and score the test rows.

    Returns (``keep`` columns plus ``score`` in [0, 1] for every test row, test AUC, or None
    when ``evaluate`` is off). The model never sees test labels; the AUC uses them only after
    scoring.
    """
    data, numeric = risk_features(df, label, flags)
    data = data.withColumn("__label", F.col(label).cast("double")).withColumn("__test", is_test)
    train = data.where(~F.col("__test"))
    test = data.where(F.col("__test"))
    model = _risk_pipeline(numeric).fit(train)
    scored = model.transform(test).withColumn("score", vector_to_array("probability")[1])
    auc = area_under_roc(scored, "score", "__label") if evaluate else None
    return scored.select(*keep, "score"), auc


def area_under_roc(scored: DataFrame, score: str, label: str) -> float:
    """Area under the ROC curve of ``score`` against a 0/1 ``label``, ties counted half."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC")
    return float(evaluator.evaluate(scored.withColumn(label, F.col(label).cast("double"))))

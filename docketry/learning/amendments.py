"""Predicting from a filing's original header whether it will be amended."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.ratios import sum_where
from docketry.functions.text import yes_or_no
from docketry.learning.features import size_band
from docketry.models.versions import get_latest_headers_for_version, versions_seen
from docketry.runtime import materialise, new_scratch_path
from docketry.schema import FILING_KEY, ORIGINAL

REGULARISATION = 0.002

# The score when there is nothing to learn from.
DEFAULT_PROBABILITY = 0.5


def score_latest_year(raw_headers: DataFrame, slots: int = 2**12) -> DataFrame:
    """Fit a logistic regression to all earlier years, and give the latest year's `probability`.

    Filings with equal features and outcome are merged into one weighted example beforehand, so
    the fit's many passes read a small table, however many filings there are. Feature values are
    hashed into `slots` weights, so the model has that size whatever text turns up in them.
    """
    features = _feature_columns()
    examples = materialise(
        get_latest_headers_for_version(raw_headers, ORIGINAL)
        .join(versions_seen(raw_headers), FILING_KEY)
        .select(
            *FILING_KEY,
            "amended",
            *(value.alias(name) for name, value in features.items())
        )
    )
    latest_year = examples.agg(F.max("funding_year")).first()[0]
    label = F.col("amended").cast("double").alias("label")
    earlier = examples.where(F.col("funding_year") < latest_year)
    training = materialise(earlier.groupBy(*features, label).count())
    scored = examples.where(F.col("funding_year") == latest_year)

    rate = training.agg(
        sum_where(F.col("label") == 1, F.col("count")) / F.sum("count")
    ).first()[0]
    if rate in (None, 0, 1):
        probability = F.lit(DEFAULT_PROBABILITY if rate is None else rate)
    else:
        hasher = FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=slots
        )
        scored = _fit_model(hasher.transform(training)).transform(
            hasher.transform(scored)
        )
        probability = vector_to_array(F.col("probability"))[1]
    return scored.select(*FILING_KEY, "amended", probability.alias("probability"))


def _feature_columns() -> dict[str, Column]:
    has_rfp = F.col("rfp_identifier").isNotNull().cast("string")
    return {
        "applicant": F.col("applicant_type"),
        "has_rfp": has_rfp,
        "applicant_with_rfp": F.concat_ws("/", "applicant_type", has_rfp),
        "restricted": yes_or_no("state_or_local_restrictions").cast("string"),
        "size_band": size_band().cast("string"),
    }


def _fit_model(training: DataFrame) -> LogisticRegressionModel:
    """Fit, save and reload. A fresh model holds on to its session, which tasks cannot carry."""
    regression = LogisticRegression(
        weightCol="count",
        regParam=REGULARISATION,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    path = new_scratch_path(training.sparkSession, "model")
    regression.fit(training).save(path)
    return LogisticRegressionModel.load(path)

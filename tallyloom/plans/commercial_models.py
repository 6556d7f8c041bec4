"""Statistical models of commercial load: trend, standard error and entry classification."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import broadcast_if_small
from tallyloom.operators.sampling import bootstrap_ratio
from tallyloom.plans.airtime import daily_service_totals
from tallyloom.plans.broadcast import (
    class_labels,
    flag_commercials,
    with_duration_seconds,
)
from tallyloom.sources.scratch import materialize

# Ad spots are sold in standard lengths, so durations up to this limit are kept exact, not bucketed.
_LONGEST_SPOT_SECONDS = 180

# Feature hashing fixes the number of model weights, regardless of title cardinality.
_NUM_FEATURES = 1 << 16


def _entries_with_duration(logs: DataFrame) -> DataFrame:
    logs_with_service = logs.filter(F.col("LogServiceID").isNotNull())
    return with_duration_seconds(logs_with_service).filter(
        F.col("duration_seconds") > 0
    )


def ratio_trend(logs: DataFrame, classes: DataFrame) -> DataFrame:
    """Fit a least-squares line to each service's daily commercial ratio.

    ``slope`` is the change per day. ``forecast`` is the prediction for the day after the last
    observation and is not clipped to [0, 1]. Services with only one day of data are excluded.
    """
    ratio = F.col("duration_commercial") / F.col("duration_total")
    day = F.unix_date("LogDate")
    slope = F.regr_slope(ratio, day)
    # Extrapolating from the mean is more numerically stable than from the Unix epoch intercept.
    forecast = F.avg(ratio) + slope * (F.max(day) + 1 - F.avg(day))
    return (
        daily_service_totals(_entries_with_duration(logs), classes)
        .groupBy("LogServiceID")
        .agg(
            F.count("*").alias("days"), slope.alias("slope"), forecast.alias("forecast")
        )
        .filter(F.col("days") >= 2)
    )


def ratio_standard_error(
    logs: DataFrame, classes: DataFrame, resamples: int = 200, seed: int = 42
) -> DataFrame:
    """Compute each service's commercial ratio and its standard error by bootstrapping entries."""
    seconds = F.col("duration_seconds")
    entries = flag_commercials(_entries_with_duration(logs), classes).withColumn(
        "commercial_seconds", F.when(F.col("is_commercial"), seconds).otherwise(0)
    )
    estimates = bootstrap_ratio(
        entries,
        "LogServiceID",
        "commercial_seconds",
        "duration_seconds",
        resamples=resamples,
        seed=seed,
    )
    return estimates.withColumnRenamed("ratio", "commercial_ratio")


def _categorical_features() -> dict[str, Column]:
    """Build the categorical feature columns, treating missing values as their own category."""
    seconds = F.col("duration_seconds")
    duration_bucket = F.pow(2, F.ceil(F.log2(seconds))).cast("int")
    features = {
        "title": F.upper(F.trim("ProgramTitle")),
        "length": F.when(seconds > _LONGEST_SPOT_SECONDS, duration_bucket).otherwise(
            seconds
        ),
        "category": F.col("CategoryID"),
        "captions": F.col("ClosedCaptionID"),
    }
    return {
        name: F.coalesce(value.cast("string"), F.lit(""))
        for name, value in features.items()
    }


def classify_entries(
    logs: DataFrame, classes: DataFrame, train_cutoff: date
) -> DataFrame:
    """Train a commercial classifier on labelled entries before ``train_cutoff`` and score the rest.

    Every entry outside the training set gets its ``label`` (null if its class is missing or
    unknown), the ``probability`` that it is a commercial and the ``predicted`` label. The model is
    a logistic regression on the title, length, category and captions.
    """
    features = _categorical_features()
    entries = (
        with_duration_seconds(logs)
        .join(broadcast_if_small(class_labels(classes)), "ProgramClassID", "left")
        .withColumns({"label": F.col("is_commercial"), **features})
        .select("BroadcastLogID", "LogDate", "label", *features)
    )
    is_train = F.col("label").isNotNull() & (
        F.col("LogDate") < train_cutoff
    ).eqNullSafe(True)
    # The same spot airs many times. Collapsing duplicates into one weighted row speeds up training.
    train_df = materialize(
        entries.filter(is_train)
        .groupBy(*features, F.col("label").cast("double").alias("target"))
        .agg(F.count("*").alias("weight"))
    )
    scored = _with_probability(entries.filter(~is_train), train_df, list(features))
    predicted = (F.col("probability") >= 0.5).alias("predicted")
    return scored.select("BroadcastLogID", "LogDate", "label", "probability", predicted)


def _with_probability(
    entries: DataFrame, train_df: DataFrame, features: list[str]
) -> DataFrame:
    min_label, max_label = train_df.agg(F.min("target"), F.max("target")).first()
    if min_label == max_label:
        # Use a constant probability when the training set is empty or has only one class.
        return entries.withColumn(
            "probability", F.lit(0.5 if min_label is None else min_label)
        )
    hasher = FeatureHasher(
        inputCols=features, outputCol="features", numFeatures=_NUM_FEATURES
    )
    model = LogisticRegression(
        labelCol="target",
        weightCol="weight",
        probabilityCol="chances",
        regParam=1e-5,
        standardization=False,
        maxIter=30,
    ).fit(hasher.transform(train_df))
    scored = model.transform(hasher.transform(entries))
    return scored.withColumn("probability", vector_to_array(F.col("chances"))[1])

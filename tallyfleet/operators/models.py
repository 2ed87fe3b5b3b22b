"""Models trained on fleet data. All are fitted with Spark aggregations and give reproducible results."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfleet.functions.clock import (
    HOUR,
    MINUTE,
    DatetimeLike,
    bucket_start,
    subtract_seconds,
    timestamp_literal,
    add_seconds,
)
from tallyfleet.functions.text import all_non_empty, present
from tallyfleet.measurements import APPLICATION, HOST_KEY
from tallyfleet.operators.health import idle_samples
from tallyfleet.operators.joins import salted_join
from tallyfleet.operators.keyed import latest
from tallyfleet.operators.kmeans import nearest_centroid, fit_centroids
from tallyfleet.operators.ordered import slice_by_range
from tallyfleet.operators.points import (
    filter_chartable,
    filter_by_measurement,
    filter_recent,
    filter_up_to,
)
from tallyfleet.operators.quantiles import compute_medians
from tallyfleet.operators.tree import PATH_COLUMNS, holdings
from tallyfleet.sources.folders import materialize

MIN_HISTORY_POINTS = 10
ANOMALY_THRESHOLD = 6

WORKLOAD_CLUSTERS = 5

_LOAD_FEATURES = ("last_sample", "minute_before", "recent_level", "usual_level")
_RIDGE_PENALTY = 0.01


def compute_anomaly_scores(points: DataFrame, now: DatetimeLike) -> DataFrame:
    """Score the last hour's counter points against their series' historical median and median absolute deviation.

    Both medians are exact and come from one histogram of the series' distinct values.
    """
    series_keys = ["node_ip", "instance"]
    counters_df = filter_chartable(filter_by_measurement(points, APPLICATION.name))
    histogram_df = (
        filter_up_to(counters_df, subtract_seconds(now, HOUR))
        .groupBy(*series_keys, "point_value")
        .agg(F.count("*").alias("weight"))
    )
    sliced_df = slice_by_range(histogram_df, [*series_keys, "point_value"])
    baselines_df = compute_medians(sliced_df, series_keys, "point_value").filter(
        F.col("total") >= MIN_HISTORY_POINTS
    )
    deviations_df = salted_join(
        sliced_df, baselines_df, series_keys, by=["point_value"]
    ).selectExpr(
        *series_keys,
        "median AS baseline",
        "abs(point_value - median) AS deviation",
        "weight",
    )
    mad_df = compute_medians(
        slice_by_range(deviations_df, [*series_keys, "deviation"]),
        [*series_keys, "baseline"],
        "deviation",
    )
    return (
        salted_join(
            filter_recent(counters_df, HOUR, now), mad_df, series_keys, by=["point_id"]
        )
        .selectExpr(
            "point_id",
            *series_keys,
            "baseline",
            "median AS spread",
            "(point_value - baseline) / greatest(median, 1D) AS score",
        )
        .withColumn("is_anomaly", F.abs("score") > ANOMALY_THRESHOLD)
    )


def cluster_workloads(points: DataFrame, k: int = WORKLOAD_CLUSTERS) -> DataFrame:
    """Return each host's CPU and memory profile and its k-means cluster, fitted on standardized features."""

    def metric_mean(measurement: str, instance: str) -> Column:
        return F.avg(
            F.when(
                (F.col("measurement") == measurement) & (F.col("instance") == instance),
                F.col("point_value"),
            )
        )

    features = {
        **{
            f"mean_{field}": metric_mean("cpu", field)
            for field in ("user", "kernel", "iowait")
        },
        "memory_share": F.when(
            metric_mean("memory", "total") > 0,
            metric_mean("memory", "used") / metric_mean("memory", "total"),
        ),
    }
    hosts_df = materialize(
        filter_by_measurement(points, "cpu", "memory")
        .filter(
            F.col("instance").isin("user", "kernel", "iowait", "used", "total")
            & all_non_empty(*HOST_KEY)
        )
        .groupBy(*HOST_KEY)
        .agg(*[feature.alias(name) for name, feature in features.items()])
        .filter(present(*features))
    )
    scaled_features = _standardize_features(hosts_df, list(features))
    scaled_df = hosts_df.withColumns(scaled_features)
    centroids = fit_centroids(scaled_df, HOST_KEY, list(scaled_features), k)
    return scaled_df.select(
        *hosts_df.columns,
        nearest_centroid(list(scaled_features), centroids).alias("cluster_no"),
    )


def _standardize_features(df: DataFrame, features: Sequence[str]) -> dict[str, Column]:
    """Scale each feature to zero mean and unit variance. A feature that varies only by rounding error becomes 0."""
    moments = df.agg(
        *[F.array(F.avg(name), F.stddev_pop(name)) for name in features]
    ).first()
    scaled = {}
    for name, (mean, stddev) in zip(features, moments):
        has_variance = stddev is not None and stddev > 1e-12 * abs(mean)
        scaled[f"scaled_{name}"] = (
            F.rint((F.col(name) - mean) / stddev * 1e8) / 1e8
            if has_variance
            else F.lit(0.0)
        )
    return scaled


def forecast_load(points: DataFrame, train_before: DatetimeLike) -> DataFrame:
    """Predict each host's load one minute ahead, for every minute from `train_before` on.

    A single ridge regression is fitted for the whole fleet. It learns how far the load moves from the previous
    minute towards the host's last sample, its load two minutes earlier, its rolling mean and its cumulative mean.
    """
    examples_df = materialize(_build_load_examples(points))
    is_training = F.col("minute_start") < timestamp_literal(train_before)
    deltas = [F.col(name) - F.col("previous_busy") for name in _LOAD_FEATURES]
    weights = _fit_ridge_weights(
        examples_df.filter(is_training),
        deltas,
        F.col("actual_busy") - F.col("previous_busy"),
    )
    prediction = sum(
        (delta * weight for delta, weight in zip(deltas, weights)),
        F.col("previous_busy"),
    )
    clipped_prediction = F.least(F.greatest(prediction, F.lit(0.0)), F.lit(100.0))
    return examples_df.filter(~is_training).select(
        *HOST_KEY,
        "minute_start",
        "actual_busy",
        "previous_busy",
        clipped_prediction.alias("predicted_busy"),
    )


def _build_load_examples(points: DataFrame) -> DataFrame:
    """Build lag and rolling features for each host and minute, where the preceding minute also has data.

    A host has one row per minute, so the time range bounds the size of its window partition.
    """
    busy_percent = 100 - F.col("point_value")
    host_window = Window.partitionBy(*HOST_KEY).orderBy("minute_start")
    return (
        idle_samples(points)
        .filter(F.col("point_value").between(0, 100))
        .groupBy(*HOST_KEY, bucket_start("sample_time", MINUTE).alias("minute_start"))
        .agg(
            F.avg(busy_percent).alias("actual_busy"),
            F.max_by(busy_percent, F.struct("sample_time", "point_value")).alias(
                "closing"
            ),
        )
        .withColumns(
            {
                "follows": F.lag("minute_start").over(host_window)
                == add_seconds("minute_start", -MINUTE),
                "previous_busy": F.lag("actual_busy").over(host_window),
                "last_sample": F.lag("closing").over(host_window),
                "minute_before": F.first("actual_busy").over(
                    host_window.rowsBetween(-2, -1)
                ),
                "recent_level": F.avg("actual_busy").over(
                    host_window.rowsBetween(-10, -1)
                ),
                "usual_level": F.avg("actual_busy").over(
                    host_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
            }
        )
        .filter("follows")
    )


def _fit_ridge_weights(
    df: DataFrame, features: Sequence[Column], target: Column
) -> list[float]:
    """Solve the ridge normal equations from a single aggregation pass. All weights are 0 for empty input."""
    sums = df.agg(
        *[
            F.zeroifnull(F.sum(left * right))
            for left in features
            for right in (*features, target)
        ]
    ).first()
    moments = np.array(sums).reshape(len(features), len(features) + 1)
    gram = moments[:, :-1]
    weights = np.linalg.solve(
        gram + np.diag(_RIDGE_PENALTY * np.diag(gram) + 1.0), moments[:, -1]
    )
    return weights.round(8).tolist()


def suggest_modules(
    instances: DataFrame, mapping: DataFrame, entries: DataFrame
) -> DataFrame:
    """Suggest a module, with `confidence` and `evidence`, for every unowned counter in the catalog.

    The model is a decision list. Each piece of evidence (a name prefix, a name token or a node) becomes a rule
    that predicts the module owning the most counters with that evidence. Each counter uses its highest-confidence
    rule, which gives the best of its (evidence, module) pairs without enumerating them.
    Counters shared by several modules contribute only name evidence, since their nodes do not identify any one module.
    """
    ownership_df = holdings(entries)
    owned_df = ownership_df.groupBy("instance").agg(F.count("*").alias("owners"))
    unowned_df = instances.select("instance").join(owned_df, "instance", "left_anti")
    training_df = _extract_evidence(
        owned_df, mapping.join(owned_df.filter("owners = 1"), "instance", "left_semi")
    )
    support_df = (
        training_df.join(ownership_df, "instance")
        .groupBy("evidence", *PATH_COLUMNS)
        .agg(F.count("*").alias("support"))
    )
    rules_df = (
        latest(support_df, ["evidence"], ["support", *PATH_COLUMNS])
        .join(
            training_df.groupBy("evidence").agg(F.count("*").alias("seen")), "evidence"
        )
        .selectExpr("evidence", *PATH_COLUMNS, "support / (seen + 1) AS confidence")
    )
    matched_rules_df = salted_join(
        _extract_evidence(unowned_df, mapping), rules_df, ["evidence"], by=["instance"]
    )
    best_rules_df = latest(matched_rules_df, ["instance"], ["confidence", "evidence"])
    return unowned_df.join(best_rules_df, "instance", "left").select(
        "instance", *PATH_COLUMNS, "confidence", "evidence"
    )


def _extract_evidence(instances: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return distinct (instance, evidence) rows. The fallback evidence "any" gives every counter a suggestion."""
    name_evidence_df = instances.withColumn(
        "words", F.array_remove(F.split(F.lower("instance"), r"[\s.@:/]+"), "")
    ).selectExpr(
        "instance",
        """explode(array_distinct(concat(
            array('any'),
            transform(words, (word, place) -> concat('prefix ', array_join(slice(words, 1, place + 1), '.'))),
            transform(words, word -> concat('word ', word))
        ))) AS evidence""",
    )
    node_evidence_df = mapping.join(instances, "instance", "left_semi").selectExpr(
        "instance", "concat('node ', node_ip) AS evidence"
    )
    return name_evidence_df.unionByName(node_evidence_df)

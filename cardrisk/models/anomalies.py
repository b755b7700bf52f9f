"""Unsupervised anomaly scoring of card-days, without fraud labels or rule thresholds."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, covar_pop, log1p, sqrt, zeroifnull

from cardrisk.operators.indicators import CARD_DAY_KEYS, DAILY_METRICS
from cardrisk.sources.workspace import materialize

# Added to every variance so that scores stay finite when a metric is constant.
_RIDGE = 1e-6

# Round model parameters, since the last digits of a floating-point sum depend on task order.
_MODEL_DECIMALS = 8


def score_card_day_anomalies(card_days: DataFrame) -> DataFrame:
    """Return each card-day with an ``anomaly_score`` measuring its distance from the mean.

    The score is the Mahalanobis distance under a Gaussian fitted to the five log-transformed daily
    metrics. The log transform prevents one extreme card from dominating the fit. The covariance
    highlights rare combinations, such as a high total from a single purchase.
    """
    metrics_df = materialize(
        card_days.select(*CARD_DAY_KEYS, *DAILY_METRICS), "card-days"
    )
    log_metrics = [log1p(name) for name in DAILY_METRICS]
    mean, covariance = _fit_gaussian(metrics_df, log_metrics)
    whitening = np.linalg.inv(
        np.linalg.cholesky(covariance + _RIDGE * np.eye(len(log_metrics)))
    )

    centered = {
        f"_offset_{i}": metric - mean[i].item() for i, metric in enumerate(log_metrics)
    }
    whitened = [
        sum(factor * col(name) for factor, name in zip(row, centered, strict=True))
        for row in whitening.tolist()
    ]
    distance = sqrt(sum(value * value for value in whitened))
    return metrics_df.withColumns(centered).select(
        *metrics_df.columns, distance.alias("anomaly_score")
    )


def _fit_gaussian(
    df: DataFrame, columns: list[Column]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean vector and covariance matrix in a single aggregation."""
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    moments = df.agg(
        array(*[zeroifnull(avg(column)) for column in columns]),
        array(*[zeroifnull(covar_pop(columns[i], columns[j])) for i, j in pairs]),
    )
    means, covariances = moments.first()
    matrix = np.empty((len(columns), len(columns)))
    for (i, j), covariance in zip(pairs, covariances, strict=True):
        matrix[i, j] = matrix[j, i] = covariance
    return np.round(means, _MODEL_DECIMALS), np.round(matrix, _MODEL_DECIMALS)

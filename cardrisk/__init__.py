"""Fraud analytics for payment-card transactions on Apache Spark."""

from cardrisk.settings import ExportLayout, RuleLimits, ScoreWeights

__all__ = ["ExportLayout", "RuleLimits", "ScoreWeights"]

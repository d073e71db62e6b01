"""Survival and impact analysis of nest-monitoring logs on Apache Spark."""

from clutchwork.study import Study

__all__ = ["Study"]

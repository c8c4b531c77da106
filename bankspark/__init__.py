"""Spark reports, batch jobs, data quality checks and streaming jobs for a bank's card business."""

from bankspark.session import build_session
from bankspark.sources.bank import Bank

__all__ = ["Bank", "build_session"]

"""Spark SQL access to the tables and reports, and to the views and functions built on them."""

from bankspark.views.session import definitions, run_sql

__all__ = ["definitions", "run_sql"]

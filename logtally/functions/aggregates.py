"""Aggregate functions with deterministic tie-breaking, which Spark's built-in versions lack."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def arg_max(value_col: str, score_col: str) -> Column:
    """Return `value_col` of the row with the highest `score_col`, taking the minimum on ties."""
    return F.min(struct(-col(score_col), col(value_col)))[value_col]

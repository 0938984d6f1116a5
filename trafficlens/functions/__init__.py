"""Column expressions shared by the operators.

Everything here is a plain ``pyspark.sql.functions`` composition, so it runs
in the JVM inside whole-stage code generation, in batch and in streaming.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c

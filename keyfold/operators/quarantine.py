"""Validation with quarantine: split rows into good ones and rejects with a reason.

Each rule is a boolean column that is true for a good row; a row's reason is
the first rule it fails.  Both outputs come from one pass over the input when
written together with ``write_split``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.functions import first_failed_rule

REASON = "reason"


def with_reason(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """``df`` plus a ``reason`` column: the first failed rule, null for a valid row."""
    return df.withColumn(REASON, first_failed_rule(list(rules)))


def rejects(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Rows failing a rule, one per input occurrence, with their reason."""
    return with_reason(df, rules).where(F.col(REASON).isNotNull())


def valid(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Rows passing every rule."""
    return with_reason(df, rules).where(F.col(REASON).isNull()).drop(REASON)

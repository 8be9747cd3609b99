"""Fee expressions.  A successful attempt pays the provider's success fee,
a failed one its failure fee."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fee_charged(success="success", success_fee="success_fee", failure_fee="failure_fee") -> Column:
    s = F.col(success) if isinstance(success, str) else success
    return (F.when(s == 1, F.col(success_fee))
            .when(s == 0, F.col(failure_fee)))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def expected_fee(p, success_fee="success_fee", failure_fee="failure_fee") -> Column:
    """Fee expected at success probability p (names or columns)."""
    p = _col(p)
    return p * _col(success_fee) + (F.lit(1.0) - p) * _col(failure_fee)

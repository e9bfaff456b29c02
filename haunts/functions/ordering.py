"""Sort order for scored rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_DECIMALS = 8


def quantize_score(score_col: str) -> Column:
    """Quantize a non-negative score to an integer number of 1e-8 steps.

    Floating-point sums vary in their low bits with the order of addition. Comparing quantized
    scores keeps that noise out of the ranking, and a long sorts faster than the result of ``round``.
    """
    return F.expr(f"floor({score_col} * 1e{SCORE_DECIMALS} + 0.5)")


def score_desc_order(score_col: str, *tie_breakers: str) -> list[Column]:
    """Return sort keys: quantized score descending with nulls last, then tie breakers ascending."""
    return [quantize_score(score_col).desc_nulls_last(), *map(F.col, tie_breakers)]

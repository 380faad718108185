"""Display formatting for report pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_text(amount: Column) -> Column:
    """Amount with a comma every three integer digits and two decimals; NULL or NaN gives NULL."""
    return F.when(~F.isnan(amount), F.format_number(amount, 2))


def score_text(score: Column) -> Column:
    """Score with exactly three decimals, for example '0.700'."""
    return F.format_number(score, 3)

"""Feature encoding and the stand-in forest score as column expressions.

The vocabulary codes are computed once per row into the columns
``currency_enc``, ``type_enc`` and ``category_enc`` (see ``with_codes``);
the score, the status and the feature array then refer to those columns.
Expressions are Spark SQL text, each built in the JVM in one call.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txsentry.config import (
    CURRENCIES, MERCHANT_CATEGORIES, MISSING_VALUE, SCORED, TRANSACTION_TYPES,
    UNKNOWN_CATEGORY, sorted_vocabulary,
)
from txsentry.functions.sqltext import text

CODE_COLUMNS = ("currency_enc", "type_enc", "category_enc")
_VOCABULARIES = (("currency_enc", "currency", CURRENCIES), ("type_enc", "transaction_type", TRANSACTION_TYPES),
                 ("category_enc", "merchant_category", MERCHANT_CATEGORIES))


def vocabulary_code_sql(column: str, vocabulary: tuple[str, ...]) -> str:
    """0-based position of the column's value in the code-point-sorted vocabulary.

    Matching is exact; NULL or a value outside the vocabulary gives NULL.
    """
    pairs = ", ".join(f"{text(word)}, {i}" for i, word in enumerate(sorted_vocabulary(vocabulary)))
    return f"try_element_at(map({pairs}), `{column}`)"


def currency_code() -> Column:
    return F.expr(vocabulary_code_sql("currency", CURRENCIES))


def type_code() -> Column:
    return F.expr(vocabulary_code_sql("transaction_type", TRANSACTION_TYPES))


def category_code() -> Column:
    return F.expr(vocabulary_code_sql("merchant_category", MERCHANT_CATEGORIES))


def with_codes(df: DataFrame) -> DataFrame:
    """Add the three vocabulary codes as columns."""
    return df.withColumns({name: F.expr(vocabulary_code_sql(column, vocabulary))
                           for name, column, vocabulary in _VOCABULARIES})


def _finite(column: str) -> str:
    return f"({column} IS NOT NULL AND NOT isnan({column}) AND abs({column}) < CAST('Infinity' AS DOUBLE))"


NUMBERS_PRESENT = f"({_finite('amount')} AND {_finite('latitude')} AND {_finite('longitude')})"
CATEGORIES_PRESENT = "(currency IS NOT NULL AND transaction_type IS NOT NULL AND merchant_category IS NOT NULL)"
CATEGORIES_KNOWN = "(currency_enc IS NOT NULL AND type_enc IS NOT NULL AND category_enc IS NOT NULL)"
SCORABLE = f"({NUMBERS_PRESENT} AND {CATEGORIES_KNOWN})"

# The fixed three-tree forest: each tree votes thousandths, the score is their sum over 3000.
STAND_IN_SCORE = f"""CASE WHEN {SCORABLE} THEN CAST(
    (CASE WHEN amount <= 400 THEN 50 WHEN amount <= 2000 THEN 700 ELSE 950 END)
  + (CASE WHEN type_enc = 0 THEN (CASE WHEN amount <= 150 THEN 100 ELSE 900 END)
          ELSE (CASE WHEN category_enc = 13 THEN 800 ELSE 200 END) END)
  + (CASE WHEN latitude <= 45 THEN (CASE WHEN currency_enc = 0 THEN 100 ELSE 500 END)
          ELSE (CASE WHEN longitude <= 10 THEN 600 ELSE 950 END) END)
  AS DOUBLE) / 3000.0D ELSE 0.0D END"""

SCORE_STATUS = (f"CASE WHEN NOT ({NUMBERS_PRESENT} AND {CATEGORIES_PRESENT}) THEN {text(MISSING_VALUE)} "
                f"WHEN NOT {CATEGORIES_KNOWN} THEN {text(UNKNOWN_CATEGORY)} ELSE {text(SCORED)} END")


def score_status() -> Column:
    """Why a row can or cannot be scored: scored, missing_value or unknown_category. Needs the code columns."""
    return F.expr(SCORE_STATUS)


def scorable() -> Column:
    """Needs the code columns."""
    return F.expr(SCORABLE)


def stand_in_forest_score() -> Column:
    """Score of the fixed three-tree forest that stands in for the fraud model.

    Every score is a multiple of 1/60 from 250/3000 to 2800/3000; unscorable
    rows score 0.0. Needs the code columns.
    """
    return F.expr(STAND_IN_SCORE)


def features_array() -> Column:
    """The six model features in model order, or NULL when any is unusable. Needs the code columns."""
    return F.expr(f"CASE WHEN {SCORABLE} THEN array(amount, latitude, longitude, CAST(currency_enc AS DOUBLE), "
                  "CAST(type_enc AS DOUBLE), CAST(category_enc AS DOUBLE)) END")

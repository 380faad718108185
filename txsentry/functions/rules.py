"""The fraud rules F1 to F7 as boolean column expressions.

A rule holds when its predicate is true; a NULL predicate is no hit. Amounts
are compared raw, in the row's own currency, and a NaN amount counts as
missing: Spark orders NaN above every number, so each amount test is paired
with ``NOT isnan(amount)``. Predicates are plain comparisons, so a filter on
one rule reaches the Parquet scan as pushed filters, and every expression
stays inside whole-stage code generation.

The predicates are written as Spark SQL text: each becomes one expression
built in the JVM in a single call, which keeps plan building cheap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txsentry.config import DEFAULT_SETTINGS, FRAUD_CODES, ScreeningSettings
from txsentry.functions.sqltext import number, text

# Hour of day (0-23) of the transaction time in UTC, whatever the session zone.
UTC_HOUR = "(pmod(unix_micros(`timestamp`), 86400000000) div 3600000000)"


def clean_amount(amount: Column) -> Column:
    """The amount with NaN turned into NULL."""
    return F.when(~F.isnan(amount), amount)


def _above(threshold: float) -> str:
    return f"(amount > {number(threshold)} AND NOT isnan(amount))"


def rule_conditions(settings: ScreeningSettings = DEFAULT_SETTINGS) -> list[tuple[str, str]]:
    """(code, SQL condition) for every rule, in rule order."""
    s = settings
    identity = [f"startswith(ip_address, {text(s.loopback_prefix)})"]
    if s.null_device_is_unknown:
        identity.append("device_fingerprint IS NULL")
    if s.unknown_device is not None:
        identity.append(f"device_fingerprint = {text(s.unknown_device)}")
    conditions = [
        f"{_above(s.card_amount)} OR {UTC_HOUR} BETWEEN {int(s.night_first_hour)} AND {int(s.night_last_hour)}",
        f"transaction_type = 'TRANSFER' AND {_above(s.wire_amount)}",
        " OR ".join(identity),
        "transaction_type = 'PAYMENT' AND merchant_category = 'travel'",
        f"transaction_type = 'CASH_OUT' AND {_above(s.refund_amount)}",
        f"amount >= {number(s.laundering_low)} AND amount < {number(s.laundering_high)} AND NOT isnan(amount)",
        f"transaction_type = 'TRANSFER' AND {_above(s.instant_amount)}",
    ]
    return [(code, f"({condition})") for code, condition in zip(FRAUD_CODES, conditions)]


def rule_predicates(settings: ScreeningSettings = DEFAULT_SETTINGS) -> list[tuple[str, Column]]:
    """(code, predicate) for every rule, in rule order."""
    return [(code, F.expr(condition)) for code, condition in rule_conditions(settings)]


def rule_predicate(code: str, settings: ScreeningSettings = DEFAULT_SETTINGS) -> Column:
    """The predicate of one rule; NULL means no hit, as a filter treats it."""
    for rule_code, condition in rule_conditions(settings):
        if rule_code == code:
            return F.expr(condition)
    raise ValueError(f"unknown rule code {code!r}")


def rule_hits(settings: ScreeningSettings = DEFAULT_SETTINGS) -> Column:
    """Array of the codes whose rule holds, in rule order; empty, never NULL."""
    parts = [f"CASE WHEN {condition} THEN array({text(code)}) ELSE CAST(array() AS ARRAY<STRING>) END"
             for code, condition in rule_conditions(settings)]
    return F.expr("concat(" + ", ".join(parts) + ")")


def primary_type(hits: Column) -> Column:
    """The first rule hit, or NULL when there is none."""
    return F.get(hits, 0)

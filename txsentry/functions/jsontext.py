"""Strict decoding of JSON object text into typed fields.

``from_json`` in permissive mode nulls a field whose value cannot be
converted and reports the record as corrupt. It is lenient in ways the
decoders here must not be: a string field accepts any JSON value as its
text, a double field accepts the strings "NaN" and "Infinity", and a
timestamp field accepts a number of seconds. So timestamps are parsed as
text and converted here, and a field's true JSON type is looked up only
when its parsed value could have come from a wrong JSON type: a string that
reads as a number, a boolean or a container, or a NaN or infinite number.
Such rows are rare, so almost every row costs one JSON parse and a few
checks on short values.

Decoding takes three projections: the first parses each value once into a
struct, the second checks the fields, the third picks them. Spark keeps them
apart because the parse is expensive and used by every field. The check
projection also carries the task's partition id, an expression Spark treats
as nondeterministic: a filter on decoded fields is then kept above the checks
instead of being pushed below them, which would copy the parse and the checks
into the filter once per referenced field. The per-field expressions are
Spark SQL text, each built in the JVM in one call.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txsentry.functions.sqltext import raw_pattern
from txsentry.functions.timeutil import utc_timestamp_sql

CORRUPT = "_corrupt_record"
PARSED = "_parsed"
RAW = "_raw"
AFTER = "_after_the_object"
IS_EMPTY = "_is_empty"
IS_MALFORMED = "_is_malformed"

# Text a non-string JSON value turns into when read as a string field (a
# number, a boolean, a container, or NaN / Infinity, which Spark writes back
# quoted), and the first characters such text can start with.
_NON_STRING_TEXT = r'^(-?\d+(\.\d+)?([eE][+-]?\d+)?|true|false|[\[{].*|"?[+-]?(NaN|Infinity|INF)"?)$'
_NON_STRING_FIRST = "('-', '+', '0', '1', '2', '3', '4', '5', '6', '7', '8', '9', 't', 'f', '[', '{', '\"', 'N', 'I')"


# A bare NaN or infinite number as a value; the same inside a text does no harm.
_NON_NUMBER = r'([:\[,]\s*)[+-]?(NaN|Infinity|INF)(?=\s*[,}\]])'


def _wrong_string(name: str) -> str:
    # The field's value in the raw text starts with anything but a quote or null.
    return r'"' + name + r'"\s*:\s*[^"\sn]'


def _wrong_number(name: str) -> str:
    # The field's value in the raw text is a JSON string.
    return r'"' + name + r'"\s*:\s*"'


def _top_level_type(name: str) -> str:
    # The JSON type of the top-level field, read exactly; NULL when the text is
    # not strict JSON (bare NaN or Infinity tokens are not).
    return f"schema_of_variant(try_variant_get(try_parse_json({RAW}), '$.{name}', 'variant'))"


def _check_sql(field: T.StructField) -> tuple[str, str | None]:
    """SQL of the field's wrong-type flag, and of its typed value when it needs converting.

    Only rows whose parsed value could come from a wrong JSON type are
    checked further: exactly, through the field's top-level type in a
    variant parse of the text, or, for text that is not strict JSON, by a
    pattern on the raw text.
    """
    value = f"{PARSED}.`{field.name}`"
    strict = f"try_parse_json({RAW}) IS NOT NULL"
    if isinstance(field.dataType, (T.StringType, T.TimestampType)):
        bad = (f"substring({value}, 1, 1) IN {_NON_STRING_FIRST} "
               f"AND {value} RLIKE {raw_pattern(_NON_STRING_TEXT)} "
               f"AND CASE WHEN {strict} THEN {_top_level_type(field.name)} NOT IN ('STRING', 'VOID') "
               f"ELSE {RAW} RLIKE {raw_pattern(_wrong_string(field.name))} END")
    elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        bad = (f"(isnan({value}) OR abs({value}) = CAST('Infinity' AS DOUBLE)) "
               f"AND CASE WHEN {strict} THEN {_top_level_type(field.name)} = 'STRING' "
               f"ELSE {RAW} RLIKE {raw_pattern(_wrong_number(field.name))} END")
    else:
        bad = "false"
    typed = None
    if isinstance(field.dataType, T.TimestampType):
        typed = utc_timestamp_sql(value)
        bad = f"({bad}) OR ({value} IS NOT NULL AND ({typed}) IS NULL)"
    return f"coalesce({bad}, false)", typed


def decode_json(df: DataFrame, raw: Column, schema: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Decode JSON object text into the fields of ``schema``.

    Returns ``keep``, one column per schema field, and the flags
    ``_is_empty`` and ``_is_malformed``. Missing keys and JSON null give
    NULL. A wrongly typed field, or timestamp text that does not parse,
    becomes NULL and marks the row malformed; text that is not a JSON object
    or is cut off gives all fields NULL and is malformed. NULL or empty text
    gives all fields NULL and is not malformed. Timestamps without a zone
    are read as UTC.
    """
    as_text = T.StructType(
        [T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.TimestampType) else f.dataType)
         for f in schema.fields] + [T.StructField(CORRUPT, T.StringType())])
    options = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"}
    parsed = df.select(*keep, raw.alias(RAW), F.from_json(raw, as_text, options).alias(PARSED))

    checks = []
    for f in schema.fields:
        bad, typed = _check_sql(f)
        checks.append(F.expr(bad).alias(f"_bad_{f.name}"))
        if typed is not None:
            checks.append(F.expr(typed).alias(f"_typed_{f.name}"))
    # What stands behind the object in an array that starts with it; strict JSON has no NaN or Infinity.
    behind = f"get_json_object(concat('[', regexp_replace({RAW}, {raw_pattern(_NON_NUMBER)}, '$1 0'), ',\"{AFTER}\"]'), '$[1]')"
    checked = parsed.select(
        *keep, RAW, PARSED, *checks,
        # The parser stops at the object's end. Where anything follows a closing brace, the text has to be
        # one element of an array too.
        F.expr(f"startswith(ltrim({RAW}), '{{') AND {RAW} RLIKE r'\\}}\\s*$' AND CASE WHEN {RAW} RLIKE r'\\}}\\s*\\S' "
               f"THEN coalesce({behind} = '{AFTER}', false) ELSE true END").alias("_is_object"),
        F.expr(f"{RAW} IS NULL OR length({RAW}) = 0").alias(IS_EMPTY),
        F.spark_partition_id().alias("_decode_task"))

    values = []
    for f in schema.fields:
        typed = f"_typed_{f.name}" if isinstance(f.dataType, T.TimestampType) else f"{PARSED}.`{f.name}`"
        values.append(F.expr(f"CASE WHEN NOT _is_object OR _bad_{f.name} THEN NULL ELSE {typed} END")
                      .alias(f.name))
    any_wrong = " OR ".join(f"_bad_{f.name}" for f in schema.fields) or "false"
    # A partition id is never negative; referencing it keeps the check
    # projection, and so the barrier, in the plan.
    malformed = F.expr(f"CASE WHEN {IS_EMPTY} THEN false ELSE {PARSED}.{CORRUPT} IS NOT NULL OR NOT _is_object "
                       f"OR {any_wrong} OR _decode_task < 0 END")
    return checked.select(*keep, *values, IS_EMPTY, malformed.alias(IS_MALFORMED))

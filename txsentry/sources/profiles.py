"""Stored user profiles, parsed into typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txsentry.functions.timeutil import utc_timestamp_from_text
from txsentry.schema import PROFILE

# A JSON array whose elements are all strings (possibly empty). Possessive, so that long text needs no deep stack.
_STRING_ARRAY = r'^\s*+\[\s*+(?:"(?:[^"\\]++|\\.)*+"\s*+(?:,\s*+"(?:[^"\\]++|\\.)*+"\s*+)*+)?+\]\s*+$'


def parse_category_list(text):
    """Array of strings from JSON text; NULL for NULL, broken or non-string-array JSON."""
    return F.when(text.rlike(_STRING_ARRAY), F.from_json(text, T.ArrayType(T.StringType())))


def parse_stored_profiles(stored: DataFrame) -> DataFrame:
    """Stored profiles with the category list and creation time typed."""
    cols = []
    for field in PROFILE.fields:
        if field.name == "usual_categories":
            cols.append(parse_category_list(F.col(field.name)).alias(field.name))
        elif field.name == "created_at":
            cols.append(utc_timestamp_from_text(field.name).alias(field.name))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return stored.select(*cols)

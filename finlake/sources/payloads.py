"""Company profile payloads: JSON text landed from the provider.

A payload counts when it is exactly one well-formed JSON object.  Every
other landed row (NULL, truncated text, an HTML error page, JSON null, an
array, a number or a string) is quarantined with a reason, so one bad fetch
never stops a load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finlake.schemas import PAYLOAD_SCHEMA


def is_json_object(payload: Column) -> Column:
    """True when ``payload`` is exactly one well-formed JSON object.

    ``json_object_keys`` is NULL unless the text starts with a whole
    object.  Anything after it breaks the text as the one element of an array
    or as the one value of an object: a bracket or brace that closes one of
    them early is an error in the other.  Single quotes aren't JSON.
    """
    strict = {"allowSingleQuotes": "false"}
    keys_ok = F.json_object_keys(payload).isNotNull()
    element = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), "array<string>", strict)
    value = F.from_json(F.concat(F.lit('{"value":'), payload, F.lit("}")), "map<string, string>", strict)
    return F.coalesce(keys_ok & (F.size(element) == 1) & (F.size(value) == 1), F.lit(False))


def payload_rejects(payloads: DataFrame) -> DataFrame:
    """Landed rows whose payload is missing or is not a JSON object, with the reason."""
    p = F.col("payload")
    return payloads.filter(~is_json_object(p)).select(
        "ticker",
        "load_id",
        "fetched_at",
        "payload",
        F.when(p.isNull(), F.lit("missing")).otherwise(F.lit("malformed")).alias("reason"),
    )


def parsed_payloads(payloads: DataFrame) -> DataFrame:
    """Landed rows that parse, with ``j`` the parsed keys and ``keys`` the present key names."""
    p = F.col("payload")
    return payloads.filter(is_json_object(p)).select(
        "*",
        F.from_json(p, PAYLOAD_SCHEMA).alias("j"),
        F.json_object_keys(p).alias("keys"),
    )

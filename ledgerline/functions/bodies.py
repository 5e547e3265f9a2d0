"""Which API response bodies can be read: one test, shared by the loads and the quarantine."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# What the load of each source needs in a body that is complete JSON.
NEEDED = {
    "order_payloads": lambda body: F.from_json(body, "struct<orders:array<string>>")["orders"].isNotNull(),
    "country_payloads": lambda body: F.from_json(body, "array<string>").isNotNull(),
    "position_payloads": lambda body: _position(F.from_json(
        body, "struct<timestamp:string,iss_position:struct<latitude:string,longitude:string>>")),
    "position_weather_payloads": lambda body: F.from_json(body, "map<string,string>").isNotNull(),
}


def _position(body: Column) -> Column:
    place = body["iss_position"]
    return body["timestamp"].isNotNull() & place["latitude"].isNotNull() & place["longitude"].isNotNull()


def is_complete_json(body: Column) -> Column:
    """Whether a text is exactly one JSON value, never null.

    The parser stops after the first value and would read ``{} {"or`` as ``{}``.
    So the text is read as the first element of an array whose second element
    is its own hash: that is found there only if the text is one whole value.
    """
    mark = F.xxhash64(body).cast("string")
    pair = F.from_json(F.concat(F.lit("["), body, F.lit(',"'), mark, F.lit('"]')), "array<string>", STRICT)
    return F.coalesce(F.get(pair, F.lit(1)) == mark, F.lit(False))


def unreadable_reason(body: Column, source: str) -> Column:
    """``empty``, ``not_json`` or ``wrong_shape``; null for a body that the load of ``source`` reads."""
    return (F.when(F.coalesce(body.rlike(r"^\s*$"), F.lit(True)), "empty").when(~is_complete_json(body), "not_json")
            .when(~F.coalesce(NEEDED[source](body), F.lit(False)), "wrong_shape"))

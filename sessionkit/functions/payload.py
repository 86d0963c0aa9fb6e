"""Column expressions that read an event out of one JSON payload.

The payload is parsed once into a VARIANT, which keeps the JSON type of every
field, so a quoted number, a fraction and an out-of-range integer can be told
apart without a second parse. Everything here is a built-in expression and
runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config

# Reasons a record cannot become an event, in the order they are tested.
MALFORMED = "malformed"
NO_USER = "no_user"
NO_DEVICE = "no_device"
NO_EVENT_TIME = "no_event_time"
REASONS = (MALFORMED, NO_USER, NO_DEVICE, NO_EVENT_TIME)

# The four fields of the declared event schema.
DECLARED_FIELDS = ("user_id", "action", "event_time_raw", "device")

_DIGITS = r"\A[0-9]+\z"
_EVENT_TIME_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"
_OBJECT_START = r"\A[ \t\r\n]*\{"


def parsed(value: Column) -> Column:
    """The payload as a VARIANT; null when the text is not one valid JSON value.

    The parser stops after the first complete value. The text is therefore
    parsed as the first item of an array whose second item is its own hash:
    whatever follows a complete value in the text breaks the array or moves
    the hash from its place. The test is a filter over that one pair, so that
    the plan names, and runs, the parse once.
    """
    mark = F.xxhash64(value)
    pair = F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = F.filter(F.array(pair), lambda p: F.try_variant_get(p, "$[1]", "bigint") == mark)
    return F.try_variant_get(F.get(whole, F.lit(0)), "$[0]", "variant")


def is_object(value: Column, variant: Column) -> Column:
    """The payload parsed and its top-level value is a JSON object."""
    return variant.isNotNull() & value.rlike(_OBJECT_START)


def field_type(variant: Column, name: str) -> Column:
    """JSON type of a top-level field (``BIGINT``, ``STRING``, ...); null if absent."""
    return F.schema_of_variant(F.variant_get(variant, f"$.{name}", "variant"))


def _string_field(variant: Column, name: str) -> Column:
    return F.try_variant_get(variant, f"$.{name}", "string")


def user_id(variant: Column) -> Column:
    """A JSON integer, or a string of ASCII digits, within signed 32 bits."""
    kind = field_type(variant, "user_id")
    text = _string_field(variant, "user_id")
    return (
        F.when(kind == "BIGINT", F.try_variant_get(variant, "$.user_id", "int"))
        .when((kind == "STRING") & text.rlike(_DIGITS), text.try_cast("int"))
    )


def string_or_null(variant: Column, name: str) -> Column:
    """The field's text when it is a JSON string, else null."""
    return F.when(field_type(variant, name) == "STRING", _string_field(variant, name))


def event_time(raw: Column) -> Column:
    """Parse exactly ``yyyy-MM-ddTHH:mm:ss.SSS`` as UTC; null unless a real time.

    The shape is checked first, so no other precision, zone or separator
    passes. The appended ``Z`` makes the result independent of the session
    time zone; impossible dates such as 30 February parse to null.
    """
    pattern = config.EVENT_TIME_PATTERN + "X"
    return F.when(
        raw.rlike(_EVENT_TIME_SHAPE),
        F.try_to_timestamp(F.concat(raw, F.lit("Z")), F.lit(pattern)),
    )


def reason(value_is_object: Column, user: Column, device: Column, ts: Column) -> Column:
    """First reason that applies, or null for a valid event."""
    return (
        F.when(~value_is_object, F.lit(MALFORMED))
        .when(user.isNull(), F.lit(NO_USER))
        .when(device.isNull(), F.lit(NO_DEVICE))
        .when(ts.isNull(), F.lit(NO_EVENT_TIME))
    )

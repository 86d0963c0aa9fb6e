"""JSON text in the producer's style, built from built-in expressions.

The producer writes ``{"k": v, ...}`` with ``", "`` and ``": "`` separators and
ASCII-only strings: quotes, backslashes and control characters escaped, every
non-ASCII character as ``\\uXXXX`` (lower-case hex, surrogate pairs above
U+FFFF). Spark's ``to_json`` writes raw UTF-8, so strings are escaped here.
Strings made only of printable ASCII without quotes or backslashes, the usual
case, skip the per-character path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Short escapes JSON defines for control characters.
_SHORT_ESCAPES = {8: "\\b", 9: "\\t", 10: "\\n", 12: "\\f", 13: "\\r"}

_NEEDS_ESCAPE = r'[^\x20-\x7E]|["\\]'


def _hex4(n: Column) -> Column:
    return F.lower(F.lpad(F.hex(n), 4, "0"))


def _escape_char(c: Column) -> Column:
    cp = F.ascii(c)
    expr = F.when(c == F.lit('"'), F.lit('\\"')).when(c == F.lit("\\"), F.lit("\\\\"))
    for code, text in _SHORT_ESCAPES.items():
        expr = expr.when(cp == code, F.lit(text))
    high = F.lit(0xD800) + F.shiftright(cp - 0x10000, 10)
    low = F.lit(0xDC00) + (cp - 0x10000).bitwiseAND(F.lit(0x3FF))
    return (
        expr.when(cp < 0x20, F.concat(F.lit("\\u"), _hex4(cp)))
        .when(cp < 0x7F, c)
        .when(cp <= 0xFFFF, F.concat(F.lit("\\u"), _hex4(cp)))
        .otherwise(F.concat(F.lit("\\u"), _hex4(high), F.lit("\\u"), _hex4(low)))
    )


def ascii_json_string(s: Column) -> Column:
    """``s`` as a quoted JSON string with only ASCII characters; ``null`` for null."""
    chars = F.regexp_extract_all(s, F.lit("(?s)."), 0)
    escaped = F.array_join(F.transform(chars, _escape_char), "")
    body = F.when(s.rlike(_NEEDS_ESCAPE), escaped).otherwise(s)
    return F.when(s.isNull(), F.lit("null")).otherwise(F.concat(F.lit('"'), body, F.lit('"')))


def producer_object(pairs: list[tuple[str, Column]]) -> Column:
    """``{"k1": v1, "k2": v2}`` from already-encoded JSON values, in order."""
    parts = []
    for i, (key, encoded) in enumerate(pairs):
        sep = "{" if i == 0 else ", "
        parts.append(F.lit(f'{sep}"{key}": '))
        parts.append(encoded)
    parts.append(F.lit("}"))
    return F.concat(*parts)

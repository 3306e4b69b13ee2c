"""Strict JSON decoding.

Spark's JSON readers stop after the first value and ignore trailing text, so
``{"a":1} tail`` would pass as an object. The text is therefore read as the one
element of a list, in an envelope object with a trailing sentinel member. Any
trailing text is then a syntax error or a second element, so one ``from_json``
call both decodes the payload and proves that the whole text is exactly one JSON
value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SENTINEL = "#eor"
# Texts that may close the envelope's list and open another: few objects have a
# list, then another member, then a list.
_OTHER_LIST = r'(?s)\]\s*,\s*".*:\s*\['

STRICT_OPTIONS = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def envelope(text: Column, value_schema: str) -> Column:
    """``text`` decoded in its envelope; see ``opened``."""
    return F.from_json(_wrapped(text), f"v array<{value_schema}>, `{_SENTINEL}` boolean", STRICT_OPTIONS)


def _wrapped(text: Column) -> Column:
    return F.concat(F.lit('{"v":['), text, F.lit(f'],"{_SENTINEL}":true}}'))


def opened(parsed: Column, text: Column) -> Column:
    """The struct ``<v, ok>`` of ``parse_envelope`` from a decoded envelope, which
    should be a column of its own: it is looked at several times."""
    # The list is null if a value isn't of the shape asked for.
    single = F.coalesce(F.array_size(parsed["v"]), F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))) == 1
    one = single & (~text.rlike(_OTHER_LIST) | (F.size(F.json_object_keys(_wrapped(text))) == 2))
    return F.struct(F.get(parsed["v"], F.lit(0)).alias("v"),
                    (F.coalesce(parsed[_SENTINEL], F.lit(False)) & F.coalesce(one, F.lit(False))).alias("ok"))


def parse_envelope(text: Column, value_schema: str) -> Column:
    """Parse ``text`` as one whole JSON value.

    Returns a struct ``<v, ok>``: ``ok`` is true exactly when the entire text
    is a single JSON value; ``v`` is the value read with ``value_schema``
    (null when it is not of that shape).
    """
    return F.get(F.transform(F.array(envelope(text, value_schema)), lambda parsed: opened(parsed, text)), F.lit(0))


def has_key(text: Column, parsed_field: Column, key: str) -> Column:
    """The object text has top-level ``key``, even when its value is null.

    A non-null parsed field settles it; otherwise only texts that mention the
    key at all pay for a scan of the top-level key list.
    """
    return F.when(parsed_field.isNotNull(), F.lit(True)).when(
        text.contains(f'"{key}"'),
        F.coalesce(F.array_contains(F.json_object_keys(text), key), F.lit(False)),
    ).otherwise(F.lit(False))


def ddl_struct(ddl: str) -> str:
    """Turn a ``name type, ...`` field list into ``struct<name:type, ...>``."""
    out, depth, buf = [], 0, ""
    for ch in ddl:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(buf.strip())
            buf = ""
        else:
            buf += ch
    out.append(buf.strip())
    fields = []
    for f in out:
        if f.startswith("`"):
            end = f.index("`", 1)
            name, rest = f[: end + 1], f[end + 1:].strip()
        else:
            name, rest = f.split(" ", 1)
        fields.append(f"{name}:{rest.strip()}")
    return "struct<" + ", ".join(fields) + ">"

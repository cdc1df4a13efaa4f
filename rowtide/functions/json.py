"""JSON helpers for message keys and values."""

from __future__ import annotations

import json
import re
from json.decoder import scanstring

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def decoded_text(binary: Column | str) -> Column:
    """Bytes as UTF-8 text, invalid sequences replaced by U+FFFD; NULL stays NULL."""
    b = F.col(binary) if isinstance(binary, str) else binary
    return F.make_valid_utf8(b.cast("string"))


def compact_json(text: Column) -> Column:
    """A JSON object re-serialised compactly, members in their original order.

    Parsing ``[text]`` as ``array<string>`` copies the object back through
    the JSON generator, which normalises whitespace and escapes while keeping
    member order and value types.  Non-JSON text gives NULL.
    """
    arr = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")
    first = F.get(arr, 0)
    return F.when(F.size(arr) == 1, F.when(F.startswith(first, F.lit("{")), first))


def unwrap_object(compact: Column) -> Column:
    """The ``payload`` member when it is an object, else the object itself."""
    payload = F.from_json(compact, "struct<payload: string>").getField("payload")
    return F.when(F.startswith(payload, F.lit("{")), payload).otherwise(compact)


#: Finds where a JSON value ends; numbers stay text, so that their length does not matter.
_value_at = json.JSONDecoder(parse_float=str, parse_int=str).raw_decode
_first, _colon, _next = (re.compile(mark.replace(" ", r"[ \t\r\n]*")).match for mark in (' { "', " : ", ' , "'))
_closing = re.compile(r"[ \t\r\n]*}[ \t\r\n]*").fullmatch


def payload_text(text: str) -> str:
    """The text of a JSON object's member ``payload``, if that is an object too; else the whole text, unchanged.

    >>> payload_text('{"schema": null, "payload": {"price": 1.50}}')
    '{"price": 1.50}'
    """
    found, at = text, _first(text)
    try:
        while at:
            name, end = scanstring(text, at.end())
            start = _colon(text, end).end()
            end = _value_at(text, start)[1]
            if name == "payload":
                found = text[start:end] if text[start] == "{" else text
            at = _next(text, end)
        return found if found is text or _closing(text, end) else text
    except (AttributeError, ValueError, RecursionError):  # not one whole object
        return text


def bare_text(text: Column) -> Column:
    """``payload_text`` of a column; only texts that may have such a member go through Python.

    The member is cut out as it stands, so its numbers and NULLs stay as written,
    which Spark's own JSON functions do not promise.
    """
    cut = F.arrow_udf(lambda column: pa.array([t if t is None else payload_text(t) for t in column.to_pylist()], pa.string()), "string")
    may = text.contains('payload"') | text.contains("\\u00")
    return F.coalesce(cut(F.when(may, text)), text)

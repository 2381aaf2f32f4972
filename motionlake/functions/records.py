"""Parsing of feed messages into records, and record-level helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motionlake.functions.text import decode_utf8
from motionlake.schemas import RECORD_SCHEMA_OF_TYPE

# Closes each message for the parser; new in every process, so no message can hold it.
_END = f"end_{uuid.uuid4().hex}"


def parse_record(value: Column, record_type: str, fields: list[str] | None = None) -> Column:
    """The message bytes as one record struct of the record type's fixed schema.

    Field names are case-sensitive and undeclared fields are ignored.  A
    string field keeps a JSON string, or the text of any other JSON value; an
    integer field accepts only a JSON integer, anything else nulls that field
    alone.  Text that is not one JSON object gives null for every field.

    ``fields`` limits the struct to the fields a query needs; the parser then
    skips the others (such as the large task arrays) without building them.
    """
    schema = RECORD_SCHEMA_OF_TYPE[record_type]
    if fields is not None:
        schema = T.StructType([schema[f] for f in fields])
    # The text is read as the first of two array elements.  Whatever else than one object it
    # holds, the parser then does not find the closing element in second place.
    text = F.trim(decode_utf8(value), F.lit(" \t\r\n"))
    closed = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":true}}]'))
    kind = T.ArrayType(T.StructType([*schema.fields, T.StructField(_END, T.BooleanType())]))

    def parsed(text: Column) -> Column:
        closed = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":true}}]'))
        return F.from_json(F.when(F.startswith(text, F.lit("{")) & F.endswith(text, F.lit("}")), closed), kind, {"mode": "PERMISSIVE"})

    # An array of one element names a value, which is then worked out once.
    whole = lambda a: (F.size(a) == 2) & F.get(a, F.lit(1))[_END]
    return F.get(F.transform(F.transform(F.array(text), parsed), lambda a: F.when(whole(a), F.get(a, F.lit(0)).dropFields(_END))), F.lit(0))


def task_count(tasks: Column) -> Column:
    """Size of the task array, null when the array is null."""
    return F.when(tasks.isNotNull(), F.size(tasks))

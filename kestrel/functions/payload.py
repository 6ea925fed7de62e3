"""Decoding of incident payloads.

A payload must be a JSON object.  Members are found by exact name; a missing
member or JSON null gives null and other members are ignored.  Text members
keep their text exactly.  ``pdid``, ``latitude`` and ``longitude`` accept a
JSON number or a string holding one; ``pdid`` must be whole.  Every member is read as text first and
cast with ``try_cast``, so a quoted number is not a corrupt record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.schemas import PAYLOAD_NUMERIC_FIELDS, PAYLOAD_TEXT_FIELDS

#: Marks the element put behind a payload; no incident field has this name.
END = "end of payload"

READ_SCHEMA = T.ArrayType(T.StructType(
    [T.StructField(n, T.StringType()) for n in PAYLOAD_TEXT_FIELDS + list(PAYLOAD_NUMERIC_FIELDS) + [END]]
))

FIELDS = ["pdid", "pddistrict", "category", "dayofweek", "descript", "resolution", "address", "latitude", "longitude", "location"]


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


NUMBER_PATTERN = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def json_number(text, kind: T.DataType) -> Column:
    """The number that ``text`` holds in JSON's form, else null; null too if a whole ``kind`` cannot hold it."""
    v = F.trim(_c(text))
    v = F.when(v.rlike(NUMBER_PATTERN), v)
    if not isinstance(kind, T.LongType):
        return v.try_cast(kind)
    exact = v.try_cast("decimal(38,10)")
    return F.when(exact == F.floor(exact), exact).try_cast("bigint")


def decode_payload(payload) -> Column:
    """The payload as a struct of the incident fields, with numbers cast; null if it is not one JSON object and nothing else.

    The payload is read as the first of two elements of an array.  The second
    one holds a hash of the payload, which the payload cannot hold itself, so
    text behind the object shows as another end or a longer array.
    """
    mark = F.xxhash64(_c(payload)).cast("string")
    array = F.from_json(F.concat(F.lit("["), _c(payload), F.lit(f',{{"{END}":"'), mark, F.lit('"}]')), READ_SCHEMA, {"allowSingleQuotes": "false"})

    def record(read: Column) -> Column:
        whole = (F.size(read) == 2) & (F.get(read, 1)[END] == mark)
        first = F.get(read, 0)
        fields = [(json_number(first[n], PAYLOAD_NUMERIC_FIELDS[n]) if n in PAYLOAD_NUMERIC_FIELDS else first[n]).alias(n) for n in FIELDS]
        return F.when(whole & first.isNotNull(), F.struct(*fields))

    # as the argument of a lambda function, the payload is parsed once and not once for each field
    return F.get(F.transform(F.array(array), record), 0)

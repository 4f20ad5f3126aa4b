"""Declared schema of a weather API response body.

Bodies are parsed in two steps. The envelope step reads only ``timezone`` and the raw
text of ``days``; because every field there is a string, the only way it can fail is a
body that is not a JSON object, which is what the corrupt-record column reports. The
second step reads ``days`` with the full hourly schema, where a value of the wrong type
becomes NULL for that field alone.

The JSON reader stops after the first value and ignores what follows it. So a body is read
as a field of a larger object whose last field must be found as well.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesflow.config import EPOCH_FIELD, METRIC_NAMES

CORRUPT_FIELD = "_corrupt_record"

def _whole(body: T.DataType) -> T.StructType:
    return T.StructType([
        T.StructField("body", body), T.StructField("body_ends", T.BooleanType()), T.StructField(CORRUPT_FIELD, T.StringType()),
    ])


ENVELOPE = _whole(T.StructType([T.StructField("timezone", T.StringType()), T.StructField("days", T.StringType())]))
ANY_JSON = _whole(T.StringType())

HOUR = T.StructType(
    [T.StructField("datetime", T.StringType()), T.StructField(EPOCH_FIELD, T.LongType())]
    + [T.StructField(name, T.DoubleType()) for name in METRIC_NAMES]
)

DAY = T.StructType(
    [T.StructField("datetime", T.StringType()), T.StructField(EPOCH_FIELD, T.LongType())]
    + [T.StructField(name, T.DoubleType()) for name in METRIC_NAMES]
    + [T.StructField("hours", T.ArrayType(HOUR))]
)

DAYS = T.ArrayType(DAY)

ENVELOPE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD, "allowSingleQuotes": "false"}


def read_body(body: Column, schema: T.StructType) -> Column:
    return F.from_json(F.concat(F.lit('{"body":'), body, F.lit(',"body_ends":true}')), schema, ENVELOPE_OPTIONS)


def is_whole(read: Column) -> Column:
    """Whether all of the body was one JSON value of the expected kind."""
    return F.coalesce(read[CORRUPT_FIELD].isNull() & read["body_ends"], F.lit(False))

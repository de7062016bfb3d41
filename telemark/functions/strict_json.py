"""Strict JSON checks, run where the lenient Spark parse cannot tell.

Spark's reader accepts single quotes and trailing text and turns numbers into
text for string members. Audits that must know whether a payload is standard
JSON use these Arrow-batched helpers, applied only to rows the JVM side has
already narrowed down.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F, types as T

# Ship these helpers to Python workers by value, so executors need only
# PySpark and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _reject_constant(name):
    raise ValueError(f"non-standard constant {name}")


def _loads(text):
    """Standard JSON only: no NaN/Infinity, nothing after the value but white space."""
    return json.loads(text, parse_constant=_reject_constant)


def load_object(text):
    """The parsed object, or None when the text is not one standard JSON object."""
    if text is None:
        return None
    try:
        v = _loads(text)
    except (ValueError, RecursionError):
        return None
    return v if isinstance(v, dict) else None


def _conforms(value, dtype: T.DataType) -> bool:
    if value is None:
        return True
    if isinstance(dtype, T.StringType):
        return isinstance(value, str)
    if isinstance(dtype, T.BooleanType):
        return isinstance(value, bool)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return isinstance(value, int) and not isinstance(value, bool) and -(2 ** 63) <= value < 2 ** 63
    if isinstance(dtype, T.DoubleType):
        return isinstance(value, (int, float)) and not isinstance(value, bool)
    if isinstance(dtype, T.StructType):
        if not isinstance(value, dict):
            return False
        return all(_conforms(value.get(f.name), f.dataType) for f in dtype.fields)
    return True


def conforms(text, schema: T.StructType) -> bool:
    """True when text is one standard JSON object whose schema members have the schema's types."""
    obj = load_object(text)
    return obj is not None and _conforms(obj, schema)


def conforms_udf(schema: T.StructType):
    @F.pandas_udf(T.BooleanType())
    def _check(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: conforms(t, schema)).astype(bool)
    return _check


@F.pandas_udf(T.StringType())
def object_kind(texts: pd.Series) -> pd.Series:
    """'object_with_event_id', 'object_without_event_id' or 'invalid' for each text."""
    def kind(t):
        obj = load_object(t)
        if obj is None:
            return "invalid"
        return "object_with_event_id" if obj.get("event_id") is not None else "object_without_event_id"
    return texts.map(kind)


@F.pandas_udf(T.ArrayType(T.StringType()))
def object_members(texts: pd.Series) -> pd.Series:
    """Top-level member names of a standard JSON object; NULL for anything else."""
    def members(t):
        obj = load_object(t)
        return None if obj is None else list(obj.keys())
    return texts.map(members)

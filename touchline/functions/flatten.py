"""Leaf flattening of arbitrary JSON values.

A JSON value becomes (path, text) leaves: object keys are joined with '_',
lists of scalars become one leaf joined by ', ', lists holding objects or
lists become one leaf of JSON text, and empty objects vanish. Numbers keep
their JSON text. Duplicate keys are all kept, which rules out Spark's
VARIANT (it rejects them), so the walk is a small vectorised Python helper
that returns an array of leaves for Spark to explode.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

LEAF = T.ArrayType(T.StructType([T.StructField("path", T.StringType()), T.StructField("value_text", T.StringType())]))


class _Num(str):
    """A number kept as its JSON text."""


class _Obj(list):
    """A JSON object as its list of (key, value) pairs, duplicates included."""


def _load(text: str):
    return json.loads(text, object_pairs_hook=_Obj, parse_float=_Num, parse_int=_Num, parse_constant=_Num)


def _dump(x) -> str:
    if isinstance(x, _Obj):
        return "{" + ", ".join(f"{json.dumps(k)}: {_dump(v)}" for k, v in x) + "}"
    if isinstance(x, list):
        return "[" + ", ".join(_dump(i) for i in x) + "]"
    if isinstance(x, _Num):
        return str(x)
    return json.dumps(x)


def _text(x) -> str | None:
    if x is None:
        return None
    if isinstance(x, bool):
        return "true" if x else "false"
    return str(x)


def _walk(x, path: str, out: list):
    if isinstance(x, _Obj):
        for k, v in x:
            _walk(v, f"{path}_{k}" if path else k, out)
    elif isinstance(x, list):
        if any(isinstance(i, list) for i in x):
            out.append((path, _dump(x)))
        else:
            out.append((path, ", ".join("" if i is None else _text(i) for i in x)))
    else:
        out.append((path, _text(x)))


def flatten_json_text(text: str | None, prefix: str | None) -> list[tuple[str, str | None]]:
    """Leaves of one JSON text under ``prefix``; unparseable text gives no leaves."""
    if text is None:
        return []
    try:
        value = _load(text)
    except ValueError:
        return []
    out: list = []
    _walk(value, prefix or "", out)
    return out


@pandas_udf(LEAF)
def _flatten_udf(texts: pd.Series, prefixes: pd.Series) -> pd.Series:
    return pd.Series([[{"path": p, "value_text": v} for p, v in flatten_json_text(t, pre)]
                      for t, pre in zip(texts, prefixes)])


def json_leaves(text: str | Column, prefix: str | Column) -> Column:
    """Array of (path, value_text) leaves of a JSON text column."""
    t = F.col(text) if isinstance(text, str) else text
    p = F.col(prefix) if isinstance(prefix, str) else prefix
    return _flatten_udf(t, p)

"""Reuse of built column expressions within one Spark context.

Building a parse expression from Python costs one py4j round trip per
function call, tens of thousands for a slate page, and every job builds the
same expressions from the same column names. ``reused`` keeps the result of a
column function per Spark context, keyed by the text of its arguments, so the
second job to ask for ``text(col("__g"), " ")`` gets the expression already
built. Calls on array-lambda variables are never kept: those names are fresh
for every lambda and would never be asked for again. Nor are calls on columns
bound to one DataFrame, whose text does not tell which.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column

F_ = TypeVar("F_", bound=Callable[..., object])

_LAMBDA_VAR = re.compile(r"\b[xyz]_\d+\b")
_built: dict[tuple, object] = {}
_context: list[SparkContext | None] = [None]


def _key_part(value: object) -> str | None:
    if isinstance(value, Column):
        text = str(value)
        if _LAMBDA_VAR.search(text):
            return None
        # A column taken from a DataFrame reads like one of another with the same name.
        return text if "ExpressionColumnNode(" not in value._jc.node().toString() else None
    if isinstance(value, (list, tuple)):
        parts = [_key_part(v) for v in value]
        return None if any(p is None for p in parts) else repr(parts)
    return repr(value)


def reused(fn: F_) -> F_:
    """Keep ``fn``'s column (or columns) per Spark context and argument text."""

    @functools.wraps(fn)
    def wrapper(*args: object) -> object:
        sc = SparkContext._active_spark_context
        if sc is None:
            return fn(*args)
        if _context[0] is not sc:
            _built.clear()
            _context[0] = sc
        parts = [_key_part(a) for a in args]
        if any(p is None for p in parts):
            return fn(*args)
        key = (fn.__module__, fn.__qualname__, *parts)
        col = _built.get(key)
        if col is None:
            col = fn(*args)
            _built[key] = col
        return col

    return wrapper  # type: ignore[return-value]

"""Derived columns, defined by row-wise SQL expressions that can reference earlier ones."""

from __future__ import annotations

import threading
from collections.abc import Iterable, Mapping
from contextlib import ExitStack

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from logloom.functions.sql import identifier, may_reference_column
from logloom.operators.frames import with_columns

# Whole-stage code generation puts a chain of projections into one Java method, and the JVM does not
# JIT-compile methods over 8,000 bytes. A generator starts a new method; this much SQL fits in one.
_MAX_SQL_CHARS_PER_METHOD = 2000
_METHOD_SPLIT_MARKER = "_next_method"
_DEFINITION_LOCK = threading.Lock()


class UndefinedFunctionError(LookupError):
    """Raised when a derived column calls a function that is neither built in nor supplied."""


def derive(
    df: DataFrame,
    steps: Iterable[tuple[str, str]],
    functions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Apply ``(column, SQL)`` steps in order; each adds or replaces a column that later steps can reference.

    ``functions`` maps SQL UDF names to definitions, such as ``"(x INT) RETURNS INT RETURN x + 1"``. Spark
    inlines them into the plan, so they add no runtime overhead, and they are dropped from the session
    afterwards. An undefined function raises ``UndefinedFunctionError`` during analysis, before any row is read.
    """
    spark = df.sparkSession
    try:
        with ExitStack() as stack:
            if functions:
                stack.enter_context(_DEFINITION_LOCK)
            for name, definition in (functions or {}).items():
                spark.sql(f"CREATE TEMPORARY FUNCTION {identifier(name)}{definition}")
                stack.callback(spark.sql, f"DROP TEMPORARY FUNCTION {identifier(name)}")
            return _apply_projections(df, steps)
    except AnalysisException as error:
        if error.getCondition() != "UNRESOLVED_ROUTINE":
            raise
        raise UndefinedFunctionError(
            f"no definition of {error.getMessageParameters()['routineName']}"
        ) from error


def _apply_projections(df: DataFrame, steps: Iterable[tuple[str, str]]) -> DataFrame:
    """Batch consecutive steps into projections, splitting on a column dependency or at the code size limit."""
    projection: dict[str, str] = {}
    sql_length = 0
    for name, sql in steps:
        exceeds_limit = (
            sql_length > 0 and sql_length + len(sql) > _MAX_SQL_CHARS_PER_METHOD
        )
        if exceeds_limit or any(
            may_reference_column(f"{name} {sql}", column) for column in projection
        ):
            df, projection = with_columns(df, **projection), {}
        if exceeds_limit:
            projection[_METHOD_SPLIT_MARKER], sql_length = "explode(array(0))", 0
        projection[name] = sql
        sql_length += len(sql)
    return with_columns(df, **projection).drop(_METHOD_SPLIT_MARKER)

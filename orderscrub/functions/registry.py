"""Cleaners as SQL scalar functions.

Large rule expressions (the city rules alone have 59 branches) would take
hundreds of calls from Python to build as Column objects.  Instead each
cleaner is written once as Spark SQL text and registered in the session as a
temporary SQL function.  Spark's analyser inlines such functions, so the
physical plan holds plain built-in expressions that stay inside whole-stage
code generation; there is no Python and no UDF at run time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SqlFunction:
    name: str
    params: str
    returns: str
    body: str

    def ddl(self) -> str:
        return (
            f"CREATE OR REPLACE TEMPORARY FUNCTION {self.name}({self.params}) "
            f"RETURNS {self.returns} RETURN {self.body}"
        )


_DEFINITIONS: dict[str, SqlFunction] = {}


def sql_string(text: str) -> str:
    """A Spark SQL string literal for ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def define(name: str, params: str, returns: str, body: str) -> str:
    """Record a SQL function; it is registered in a session on first use."""
    _DEFINITIONS[name] = SqlFunction(name, params, returns, body)
    return name


def definition(name: str) -> SqlFunction:
    return _DEFINITIONS[name]


def register_all(spark: SparkSession) -> None:
    """Register every defined function in ``spark`` (idempotent).

    Streaming micro-batches run on a clone of the session that started the
    query; the clone sees the functions registered before the start, and a
    ``foreachBatch`` handler calls this on its batch's session to be sure.
    """
    from orderscrub.functions import load_all

    load_all()
    for fn in list(_DEFINITIONS.values()):
        if not spark.catalog.functionExists(fn.name):
            spark.sql(fn.ddl())


def _ensure(spark: SparkSession, name: str) -> None:
    if not spark.catalog.functionExists(name):
        spark.sql(_DEFINITIONS[name].ddl())


def call(name: str, *cols: Column | str) -> Column:
    """Call a defined SQL function on columns of the active session."""
    spark = SparkSession.getActiveSession() or SparkSession.active()
    _ensure(spark, name)
    return F.call_function(name, *[F.col(c) if isinstance(c, str) else c for c in cols])

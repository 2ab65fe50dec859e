"""Session-scoped user functions: compiled JVM functions and Python ones.

A JVM function (a class implementing Spark's ``UDF1`` .. ``UDF22``) runs
inside the executors' JVM next to the generated code, with no Python worker
and no serialization of rows. This is Hive's ``ADD JAR`` plus ``CREATE
TEMPORARY FUNCTION``; the function lives as long as the session.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def register_jvm_function(
    spark: SparkSession, name: str, class_name: str, return_type: str, jar: str | None = None
) -> None:
    """Make ``name`` callable from SQL and ``F.call_function`` for this session.

    ``jar`` (a path or URL) is added to the session first, which ships it to
    every executor.
    """
    if jar is not None:
        spark.sql(f"ADD JAR '{jar}'")
    spark.udf.registerJavaFunction(name, class_name, return_type)


def register_text_function(spark: SparkSession, name: str, function: Callable[[str], str]) -> None:
    """Make a Python function from text to text callable from SQL as ``name``, for this session.

    Rows reach the Python workers in Arrow batches, but each value still costs a
    call, so this is for what no built-in function can do. NULL stays NULL.
    """

    def apply(values: pd.Series) -> pd.Series:
        return values.map(function, na_action="ignore")

    spark.udf.register(name, F.pandas_udf(apply, "string"))

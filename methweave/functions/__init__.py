"""Spark SQL expressions shared by the operators and reports.

Expressions are written as SQL strings, which are sent to the JVM in a single call. Building the same plans from
``Column`` operators takes thousands of calls and a second or two.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, for methods such as ``agg`` that do not accept SQL strings."""
    return [expr(expression) for expression in expressions]


def array_literal(elements: Iterable[object]) -> str:
    """Build a SQL array from expressions or integers."""
    return f"array({', '.join(map(str, elements))})"


def double_literal(value: float) -> str:
    """Format ``value`` as a double literal. Spark SQL would parse a plain ``0.999`` as a decimal."""
    return f"{float(value)!r}D"

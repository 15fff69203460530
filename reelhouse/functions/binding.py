"""Let bindings for reusing an intermediate value inside a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside a conditional branch. This helper is intended for the
    slow path that handles rare dirty values. It also makes Spark generate code for the enclosing projection
    column by column: fused into one method, a feed's parsers would exceed the JVM's 8,000-byte JIT limit.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]

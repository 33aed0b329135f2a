"""Projection helper that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def pushdown_barrier(**columns: Column) -> Column:
    """Project the named columns through a generator so downstream filters reuse their values.

    Catalyst pushes a filter through a plain projection by inlining the expressions, which would
    re-parse a line or refit a model for every predicate. A generator blocks this pushdown.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )

"""Column expressions. All use Spark's built-in functions and run in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, isnull, xxhash64

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def optimizer_barrier(value: ColumnOrName) -> Column:
    """Block predicate pushdown through a value. Use as a top-level column of a ``select``.

    Spark pushes a filter down by inlining the expressions it tests, once per reference. Wrapping
    an expensive expression in a single-element generator makes Spark reuse its result instead.
    """
    return explode(array(value))


def row_hash(*columns: ColumnOrName) -> Column:
    """Return a 64-bit hash of the columns that is sensitive to the position of nulls."""
    return xxhash64(*columns, *map(isnull, columns))

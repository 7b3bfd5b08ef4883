"""Numeric expressions that normalize NaN, infinities and unparseable strings to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from linepack.functions.names import quoted

# Stricter than Spark's cast, which also accepts 'inf', 'NaN', '2d' and hexadecimal floats.
DECIMAL_NUMBER = r"^ *[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *\z"


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    if isinstance(value, str):
        return expr(f"IF(abs({quoted(value)}) < double('inf'), {quoted(value)}, NULL)")
    return when(F.abs(value) < float("inf"), value)


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a finite decimal number, or return null if it is invalid."""
    return when(text.rlike(DECIMAL_NUMBER), finite(text.try_cast("double")))

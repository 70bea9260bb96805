"""Strict number parsing. A plain cast would accept ``482D`` and ``NaN`` as numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterbell.functions.text import ColumnOrName, as_column

AMOUNT_TYPE = "decimal(24,4)"

_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
# Fast path for the common format, which is cheaper to match and cannot overflow.
_PLAIN_NUMBER_PATTERN = r"\A[0-9]{1,99}+(?:\.[0-9]*+)?+\z"


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number in ASCII digits as a double; return null for anything else."""
    text = as_column(text)
    number = text.try_cast("double")
    return F.when(text.rlike(_PLAIN_NUMBER_PATTERN), number).when(
        text.rlike(_NUMBER_PATTERN), finite_or_null(number)
    )


def parse_amount(text: ColumnOrName) -> Column:
    """Parse like ``parse_number``, but as a decimal with scale 4; return null on overflow."""
    text = as_column(text)
    # The decimal cast treats ``0E50`` as an overflow and is very slow on ``1E-99999999``.
    is_near_zero = F.abs(text.try_cast("double")) < 1e-5
    return F.when(
        text.rlike(_NUMBER_PATTERN),
        F.when(is_near_zero, "0").otherwise(text).try_cast(AMOUNT_TYPE),
    )


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def positive_or_null(number: ColumnOrName) -> Column:
    """Replace zero and negative values with null."""
    number = as_column(number)
    return F.when(number > 0, number)


def clip(number: Column, limit: float) -> Column:
    """Clamp a number to ``±limit``, preserving nulls."""
    return F.signum(number) * F.least(F.abs(number), F.lit(float(limit)))

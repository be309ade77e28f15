"""Column expressions for exact decimal monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, raise_error, when

from starmart.functions import ColumnOrName, as_column
from starmart.schema.table import MONEY

MONEY_TOTAL_TYPE = "decimal(30,2)"


def to_money(value: ColumnOrName) -> Column:
    """Round a double's shortest decimal form to cents, half away from zero (1.005 becomes 1.01).

    Fails the job on non-finite or out-of-range values, which a plain cast may silently convert to
    null.
    """
    value = as_column(value)
    error_msg = concat(lit("not an amount of money: "), value.cast("string"))
    return coalesce(
        value.try_cast(MONEY), when(value.isNotNull(), raise_error(error_msg))
    )


def cast_money_total(amount: ColumnOrName) -> Column:
    """Cast a monetary total to the reporting type, replacing null (an empty sum) with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL_TYPE)


def total(amount: ColumnOrName) -> Column:
    """Sum a monetary amount over a group."""
    return cast_money_total(F.sum(amount))

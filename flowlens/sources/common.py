"""Parsing helpers shared by the decoders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Patterns end in \z, since $ also matches before a final line break.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
NUMBER_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def utc_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text as a UTC time, independent of the session time zone;
    null when it does not have exactly that form or is not a real date and time.

    The form is checked with a regular expression and the value cast with its zone named,
    which is much cheaper than a pattern formatter.
    """
    return F.when(text.rlike(DATETIME_TEXT), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def decimal_number(text: Column) -> Column:
    """Text in decimal or scientific notation as a float; null for anything else, such as ``12.5d`` or ``NaN``."""
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast("float"))


def first_error(*checks: tuple[Column, str]) -> Column:
    """The message of the first failing check, else null. A check is (ok_condition, message)."""
    expr = None
    for ok, message in reversed(checks):
        fail = F.coalesce(~ok, F.lit(True))
        expr = F.when(fail, F.lit(message)) if expr is None else F.when(fail, F.lit(message)).otherwise(expr)
    return expr


def nulls_on_error(error: Column, columns: dict[str, Column]) -> list[Column]:
    """Project typed columns, nulled when the row has an error."""
    return [F.when(error.isNull(), c).alias(name) for name, c in columns.items()]


def rows_to_json(df: DataFrame, column: str = "json") -> DataFrame:
    """Every row as one JSON object (nested structs as objects, decimals as numbers, null
    fields omitted); ``from_json`` with the same schema loads it back."""
    return df.select(F.to_json(F.struct(*df.columns)).alias(column))

"""Encode event log categories as integer codes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    lit,
    nullif,
    substring,
    when,
)

from wearwatch.schema import SENSORS


def sensor_code(name: Column) -> Column:
    """Return the code (1 to 4) for an exact sensor name, or null if there is no match."""
    return nullif(array_position(lit(list(SENSORS)), name), lit(0)).cast("int")


def category_code(category: Column) -> Column:
    """Return the last character as an integer if it is an ASCII digit, otherwise null.

    For example, ``comp3`` maps to 3 and ``comp12`` maps to 2.
    """
    last_char = substring(category, -1, 1)
    return when(last_char.between("0", "9"), last_char.try_cast("int"))


def event_code(kind: str, category: Column) -> Column:
    """Return the category code for the given kind of event log. Sensor names are accepted only for errors."""
    return (
        coalesce(sensor_code(category), category_code(category))
        if kind == "e"
        else category_code(category)
    )


def error_label(error_id: Column) -> Column:
    """Map sensor names to ``error1`` through ``error4``, leaving other values unchanged."""
    return coalesce(
        concat(lit("error"), sensor_code(error_id).cast("string")), error_id
    )

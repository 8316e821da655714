"""Parsers for the two text formats: ``u,v`` edge lines and single-integer item lines.

A valid integer is an optional sign followed by ASCII digits, fits in 64 bits, and is padded only
by spaces and tabs. Spark's cast also accepts control characters and throws an exception internally
for every value it rejects, so lines are validated by regex and only well-formed numbers are cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ANY_INTEGER = r"[ \t]*+[+-]?+[0-9]++[ \t]*+"
_INTEGER = r"[ \t]*+[+-]?+(?>0*[0-9]{1,19})[ \t]*+"
_ITEM_LINE = rf"\A{_INTEGER}\z"
_EDGE_LINE = rf"\A{_INTEGER},{_INTEGER}(?:,|\z)"
_TWO_INTEGERS = rf"\A{_ANY_INTEGER},{_ANY_INTEGER}(?:,|\z)"
_BLANK_LINE = r"\A[ \t]*+\z"


def parse_item(line: Column) -> Column:
    """Parse a line as a single integer, returning null if it is malformed."""
    return F.when(line.rlike(_ITEM_LINE), line.try_cast("bigint"))


def parse_edge(line: Column) -> Column:
    """Parse the first two comma-separated fields into a ``(src, dst)`` struct, ignoring the rest.

    For a malformed line, either the struct or one of its fields is null.
    """
    src = F.substring_index(line, ",", 1)
    dst = F.substring_index(F.substring_index(line, ",", 2), ",", -1)
    edge = F.struct(
        src.try_cast("bigint").alias("src"), dst.try_cast("bigint").alias("dst")
    )
    return F.when(line.rlike(_EDGE_LINE), edge)


def edge_error_reason(line: Column) -> Column:
    """Return the error reason for a line that ``parse_edge`` rejects."""
    return (
        F.when(line.isNull() | line.rlike(_BLANK_LINE), "blank")
        .when(~line.contains(","), "one_field")
        .when(~line.rlike(_TWO_INTEGERS), "not_integer")
        .otherwise("overflow")
    )


def value_or_raise(
    value: Column, is_valid: Column, reason: str | Column, line: Column
) -> Column:
    """Return ``value`` if it is valid, otherwise fail the job with an error quoting the line."""
    message = F.concat(
        F.lit(reason), F.lit(": '"), F.coalesce(line, F.lit("")), F.lit("'")
    )
    return F.when(is_valid, value).otherwise(F.raise_error(message))


def with_optimizer_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator so the optimizer cannot inline it into downstream filters."""
    return F.explode(F.array(value))

"""Number rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def java_text(value: Column) -> Column:
    """Render a double as Java does: ``36.0``, ``0.001``, ``1.0E7``, ``1.0E-4``.

    The shortest decimal that reads back to the same double, at least one digit after the point, and
    exponent form outside [0.001, 10^7). Spark's cast uses the JVM's own rendering, which before Java 19
    has too many digits for some values, such as 2.0E23. Only texts that long are tried again
    with 15 and 16 digits.
    """
    number = value.cast("double")
    text = number.cast("string")
    shorter = [F.when(tried.cast("double") == number, _plain(number, tried))
               for tried in (F.format_string("%.14e", number), F.format_string("%.15e", number))]
    return F.when(F.length(text) > 17, F.coalesce(*shorter, text)).otherwise(text)


def _plain(number: Column, scientific: Column) -> Column:
    """A number like ``2.00000000000000e+23`` without needless zeros, in the form that suits its size."""
    trim = lambda text: F.regexp_replace(text, r"(\.\d+?)0+$", "$1")
    exponent = F.regexp_extract(scientific, r"e([+-]\d+)$", 1).cast("int").cast("string")
    small = F.abs(number).between(0.001, 9999999.999999999)
    return F.when(small, trim(scientific.try_cast("decimal(38,24)").cast("string"))).otherwise(
        F.concat(trim(F.substring_index(scientific, "e", 1)), F.lit("E"), exponent))


def integer_text(value: Column) -> Column:
    """A whole number as plain decimal digits."""
    return value.cast("bigint").cast("string")


def is_usable(value: Column) -> Column:
    """True for a reading value that is neither null nor NaN."""
    return value.isNotNull() & ~F.isnan(value)

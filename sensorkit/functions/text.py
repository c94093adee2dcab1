"""String expressions with the semantics of the device and text-file tooling the jobs replace."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_dropping_trailing(text: Column, separator: str) -> Column:
    """Split at every occurrence of ``separator`` and drop trailing empty pieces.

    This is ``java.lang.String.split`` with a literal separator: an empty input gives one
    empty piece, an input made only of separators gives none, and empty pieces before a
    non-empty one stay. Line terminators are ordinary characters.
    """
    sep = re.escape(separator)
    stripped = F.regexp_replace(text, f"(?:{sep})+\\z", "")
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, sep, -1))
    )


def code_points(text: Column) -> Column:
    """Number of Unicode code points, spaces and control characters included."""
    return F.length(text)


def starts_with(text: Column, prefix: str) -> Column:
    """Exact, case-sensitive prefix test; ``_`` and ``%`` are ordinary characters."""
    return text.startswith(F.lit(prefix))


def trim_white(text: Column) -> Column:
    """Remove leading and trailing ASCII white space (space, tab, line breaks, form feed)."""
    return F.regexp_replace(text, r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$", "")

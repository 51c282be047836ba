"""Parsing of text fields written by older exporters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed whole number, optionally followed by a zero fraction
# ("143", "143.0"); anything else (empty, "NaN", "1.5", words) is not a count.
_WHOLE_NUMBER = r"\A([+-]?[0-9]+)(\.0)?\z"


def whole_number_text(text: Column) -> Column:
    """Parse a whole number written as text; null when the text is not one.

    ``'143'`` and ``'143.0'`` give 143.  Null, empty text, ``'NaN'``, true
    fractions and any other text give null, as do numbers beyond the long
    range.  Runs as built-in expressions, so it stays in generated code.
    """
    digits = F.regexp_extract(text, _WHOLE_NUMBER, 1)
    return F.when(digits != "", digits.try_cast("long"))

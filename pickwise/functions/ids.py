"""Parsing of model ids stored as decimal text.

Lookup cells keep model ids as text.  A value is an id only when it is an
optional sign followed by ASCII digits and fits a 32-bit signed integer, so
``+7`` and ``007`` both mean 7 while `` 7``, ``7.0``, ``N/A``, an empty
string or ``2147483648`` are not ids.  Spark's own cast trims white space and
accepts decimals, hence the pattern check in front of it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \A and \z anchor the whole string; Java's "$" would also match before a
# trailing newline.
MODEL_ID_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_model_id(value: Column | str) -> Column:
    """True when the text is a signed decimal integer in 32-bit range."""
    return parse_model_id(value).isNotNull()


def parse_model_id(value: Column | str) -> Column:
    """The id as ``bigint``, or null when the text is not a valid id."""
    v = _col(value)
    return F.when(v.rlike(MODEL_ID_PATTERN), v.try_cast("int")).cast("bigint")

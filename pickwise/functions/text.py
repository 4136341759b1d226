"""Text expressions for list lines and packed result strings.

List files are exact text: only a single space separates tokens, so a comma
or a tab does not end an item key, and case, accents and inner spaces are
kept as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_token(line: Column | str) -> Column:
    """Text before the first space: the whole line if it has none, and the
    empty string when the line starts with a space or is blank."""
    return F.substring_index(_col(line), " ", 1)


def space_tokens(line: Column | str) -> Column:
    """Split on single spaces, dropping trailing empty tokens.

    ``'a  b'`` gives ``['a', '', 'b']``, ``' a'`` gives ``['', 'a']``,
    ``'a  '`` gives ``['a']``, ``''`` gives ``['']`` and a line made only of
    spaces gives no tokens at all.
    """
    c = _col(line)
    stripped = F.rtrim(c, F.lit(" "))
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " "))
    )


def java_double_text(score: Column | str) -> Column:
    """A double as Java prints it: ``0.5``, ``1.0E-4``, ``1.2E7``.

    Spark's cast of a double to a string follows the same shortest
    round-trip format, so packed strings stay byte-compatible with readers
    of the keyed result table.
    """
    return _col(score).cast("string")

"""Fixed-point text and rounding that match decimal formatting of doubles.

Values are rounded from their exact binary value to the nearest decimal with
the requested places, ties to even.  Spark's ``round`` and ``bround`` round a
decimal approximation instead and disagree on values such as 2.675, so these
helpers use ``format_number`` with an explicit pattern, which formats the
exact value and never inserts digit grouping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _pattern(places: int, optional: int = 0) -> str:
    if places == 0 and optional == 0:
        return "0"
    return "0." + "0" * places + "#" * optional


def fixed_text(col: Column, places: int) -> Column:
    """Text with exactly ``places`` decimals, e.g. ``fixed_text(x, 2)``: ``2.67``."""
    return F.call_function("format_number", col, F.lit(_pattern(places)))


def half_even(col: Column, places: int) -> Column:
    """The double nearest the decimal that ``fixed_text`` writes; null stays null.

    Away from ties, whole steps of the last place give that double without the
    text: they are exact, and their division rounds to the nearest double.
    """
    steps = col * F.lit(10.0 ** places)
    plain = (F.abs(steps) < F.lit(1e9)) & (F.abs(F.abs(steps - F.floor(steps)) - F.lit(0.5)) > F.lit(1e-6))
    return F.when(plain, F.rint(steps) / F.lit(10.0 ** places)).otherwise(fixed_text(col, places).try_cast("double"))


def shortest_text(col: Column, places: int) -> Column:
    """Shortest decimal text of a value already rounded to ``places``.

    At least one fraction digit is kept (``56.5``, ``0.0``, ``-8.26``), which
    is how a rounded double prints in plain decimal notation.
    """
    return F.call_function("format_number", col, F.lit(_pattern(1, max(places - 1, 0))))

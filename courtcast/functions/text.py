"""String helpers for matching names and formatting numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_team_name(name: Column) -> Column:
    """Lowercase a team name and remove ASCII spaces and periods, for matching across sources."""
    return F.translate(F.lower(name), " .", "")


def format_fixed_point(value: Column, decimals: int, signed: bool = False) -> Column:
    """Format ``value`` like Python's ``.2f``, or ``+.2f`` if ``signed``. Null becomes ``nan``.

    ``format_number`` applies half-even rounding to the exact binary value, whereas
    ``format_string`` would format 0.125 as 0.13.
    """
    sign = F.when(value < 0, "-").otherwise("+" if signed else "")
    digits = F.translate(F.format_number(F.abs(value), decimals), ",", "")
    return F.concat(sign, F.coalesce(digits, F.lit("nan")))

"""Short labels for charts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_word(name: Column | str) -> Column:
    """Return the last whitespace-separated word of a name; null if the name is null or blank."""
    return F.nullif(F.regexp_extract(name, r"(?U)(\S+)\s*\z", 1), F.lit(""))


def format_matchup(left: Column | str, right: Column | str) -> Column:
    """Format a ``'left vs right'`` label; null if either side is null."""
    return F.concat(left, F.lit(" vs "), right)

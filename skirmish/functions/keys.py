"""Id keys as the game builds them from display names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the game drops when it turns a display name into an id.
KEY_DROPPED_CHARS = " -.'%*:"


def to_key(col: Column | str) -> Column:
    """Lowercase, drop ``space - . ' % * :``, drop non-ASCII characters, then trim.

    Non-ASCII characters are removed, not folded: ``é`` written as one code
    point disappears, while ``e`` plus a combining accent keeps its ``e``.
    """
    c = F.col(col) if isinstance(col, str) else col
    c = F.lower(c)
    c = F.regexp_replace(c, "[ \\-.'%*:]", "")
    c = F.regexp_replace(c, "[^\\x00-\\x7F]", "")
    return F.regexp_replace(c, "^\\s+|\\s+$", "")


def hidden_power_key(key: Column, gen: Column | None = None) -> Column:
    """Give ``hiddenpower`` keys their power suffix: 60, or 70 in generations 3 to 5."""
    suffix = F.lit("60") if gen is None else F.when(gen.isin(3, 4, 5), F.lit("70")).otherwise(F.lit("60"))
    return F.when(key.startswith("hiddenpower"), F.concat(key, suffix)).otherwise(key)

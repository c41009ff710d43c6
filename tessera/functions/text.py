"""Word splitting, single-precision ratios and fixed-point log terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of characters other than these five separators:
# space, tab, line feed, carriage return and form feed. Vertical tab and
# no-break space belong to words.
WORD_SEPARATORS = " \t\n\r\f"
WORD_PATTERN = "[^ \\t\\n\\r\\f]+"

# Scale of the fixed-point log10 terms summed into a sentence's log score.
LOG_SCALE = 1e9


def words(text: Column) -> Column:
    """array<string> of the words of ``text`` in order (empty for blank text)."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def float32_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded as 32-bit floats, widened to double.

    Each count is rounded to the nearest float, divided with float rounding,
    and the float result widened exactly. The ``* 1.0d`` keeps Catalyst from
    folding the long-to-float casts into a single long-to-double cast.
    """
    num = (numerator * F.lit(1.0)).cast("float")
    den = (denominator * F.lit(1.0)).cast("float")
    return (num / den).cast("float").cast("double")


def log_term(prob: Column) -> Column:
    """``floor(log10(prob) * 1e9 + 0.5)`` as a 64-bit integer."""
    return F.floor(F.log10(prob) * F.lit(LOG_SCALE) + F.lit(0.5)).cast("long")

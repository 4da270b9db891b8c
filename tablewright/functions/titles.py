"""Title ids: ``tt`` followed by the title number zero-padded to at least seven digits.

Numbers longer than seven digits are kept whole (a plain ``lpad`` would cut them), and
a null number gives a null id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TITLE_PREFIX = "tt"
TITLE_DIGITS = 7


def title_id(number: Column, prefix: str = TITLE_PREFIX, width: int = TITLE_DIGITS) -> Column:
    digits = number.cast("string")
    return F.concat(F.lit(prefix), F.lpad(digits, F.greatest(F.lit(width), F.length(digits)), F.lit("0")))


def title_number(tid: Column, prefix: str = TITLE_PREFIX) -> Column:
    """The number of a title id, or null when the id does not have the expected form."""
    return F.when(tid.rlike(f"^{prefix}[0-9]+$"), F.substring(tid, len(prefix) + 1, 64).try_cast("long"))

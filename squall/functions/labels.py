"""Label clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_blanks(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (not only spaces)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def title_case(col: Column) -> Column:
    """Trim, then upper-case the first letter of every run of letters.

    Each maximal run of Unicode letters becomes ``Xxxx``; any other character
    is kept, so ``storm surge/tide`` gives ``Storm Surge/Tide`` and
    ``lake-effect snow`` gives ``Lake-Effect Snow`` (``initcap`` alone only
    splits on spaces). Null stays null and empty text stays empty.
    """
    runs = F.regexp_extract_all(strip_blanks(col), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
    return F.array_join(cased, "")

"""Damage text to dollars."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from squall.functions.labels import strip_blanks

# Multipliers of the archive's damage suffixes: thousands, millions, billions.
SUFFIX_MULTIPLIERS = {"K": 1e3, "M": 1e6, "B": 1e9}

_SUFFIXED = r"^([0-9.]+)\s*([KMB]?)$"
_PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([E][+-]?[0-9]+)?$"


def parse_damage(col: Column) -> Column:
    """Dollar amount of damage text such as ``25.00K``, ``1.5M`` or ``2.500E+04``.

    Digits and dots with an optional K/M/B suffix scale by 1e3/1e6/1e9 (a
    number part with two or more dots is junk); otherwise a plain decimal
    number with optional sign and exponent is taken as is. Null, empty and any
    other text give 0. Suffix case never matters.
    """
    return damage_of(damage_text(col))


def damage_text(col: Column) -> Column:
    """Damage text without blanks around it, in upper case."""
    return F.upper(strip_blanks(col))


def damage_of(text: Column) -> Column:
    """``parse_damage`` of a column that holds ``damage_text``, which is then worked out once for each row."""
    number = F.regexp_extract(text, _SUFFIXED, 1)
    suffix = F.regexp_extract(text, _SUFFIXED, 2)
    multiplier = (F.when(suffix == "K", F.lit(SUFFIX_MULTIPLIERS["K"]))
                  .when(suffix == "M", F.lit(SUFFIX_MULTIPLIERS["M"]))
                  .when(suffix == "B", F.lit(SUFFIX_MULTIPLIERS["B"]))
                  .otherwise(F.lit(1.0)))
    n_dots = F.length(number) - F.length(F.regexp_replace(number, r"\.", ""))
    suffixed_value = F.when(n_dots >= 2, F.lit(0.0)).otherwise(
        F.coalesce(number.try_cast("double"), F.lit(0.0)) * multiplier)
    plain_value = F.coalesce(text.try_cast("double"), F.lit(0.0))
    return (F.when(text.isNull() | (text == ""), F.lit(0.0))
            .when(text.rlike(_SUFFIXED), suffixed_value)
            .when(text.rlike(_PLAIN_NUMBER), plain_value)
            .otherwise(F.lit(0.0)))


def unreadable_damage(col: Column) -> Column:
    """Whether text holds something that ``parse_damage`` can't read and takes as 0. Null and blank text hold nothing."""
    text = F.upper(strip_blanks(F.coalesce(col, F.lit(""))))
    number = F.regexp_extract(text, _SUFFIXED, 1).try_cast("double")  # null also with two or more dots
    return (text != "") & ~F.when(text.rlike(_SUFFIXED), number.isNotNull()).otherwise(text.rlike(_PLAIN_NUMBER))


def log_damage(total: Column) -> Column:
    """log10 of positive damage, else 0."""
    return F.when(total > 0, F.log10(total)).otherwise(F.lit(0.0))

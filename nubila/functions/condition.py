"""The regression model's three-level weather-condition code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Condition texts of code 0 (clear) and code 1 (cloudy); every other text,
# null included, is code 2.  Matching is exact: case and spaces matter.
CLEAR_CONDITIONS = ("SERENO", "SERENO O NUBI NON SIGNIFICATIVE")
CLOUDY_CONDITIONS = ("POCO NUVOLOSO", "NUVOLOSO")


def condition_code(condition: Column) -> Column:
    """0 for clear, 1 for cloudy, 2 for anything else (rain, unknown, null)."""
    return (
        F.when(condition.isin(*CLEAR_CONDITIONS), F.lit(0))
        .when(condition.isin(*CLOUDY_CONDITIONS), F.lit(1))
        .otherwise(F.lit(2))
    )


# Every kind of rain has this word in its condition text.
RAIN = "PIOGGIA"


def is_rain(condition: Column) -> Column:
    """Whether the condition names any kind of rain; false for a missing one."""
    return F.coalesce(condition.contains(RAIN), F.lit(False))

"""Customer attributes: typed age, age band and offer eligibility."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age band thresholds: below YOUNG_BELOW is 'S', above SENIOR_ABOVE is 'R', otherwise 'A'.
YOUNG_BELOW = 23
SENIOR_ABOVE = 59

# Exact values a customer needs for an offer.
ACTIVE_STATUS = "ACTIVE"
REGULAR_NEWS = "Regularly"


def age_value(age_text: Column) -> Column:
    """Age text trimmed and read as a number; null for null, empty or unreadable text."""
    return F.trim(age_text).try_cast("double")


def age_band(age: Column) -> Column:
    """'S' below 23, 'R' above 59, 'A' otherwise (null ages included)."""
    return F.when(age < YOUNG_BELOW, "S").when(age > SENIOR_ABOVE, "R").otherwise("A")


def offer_eligible(status: Column, news_frequency: Column) -> Column:
    """Active club member who gets news regularly, compared exactly; false on nulls."""
    return F.coalesce((status == ACTIVE_STATUS) & (news_frequency == REGULAR_NEWS), F.lit(False))

"""Value cleansing as Spark column expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# A plain signed decimal number such as 250, -40, 87.13 or .5.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# The same, with an exponent where there is one.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Characters dropped from money text before it is read: letters, parentheses, white space of any kind.
MONEY_NOISE = r"(?U)[\p{L}()\s]"

# Record types, compared stripped and lower-cased, that mark a religious institution.
CHURCH_LABELS = ("church", "temple", "religious institution")

# Activity labels with a meaning of their own (compared exactly).
OPENED = "Opened"
UNSUBSCRIBED = "Unsubscribed"
OTHERS = "Others"
# Genders compared in the engagement cohort (exact text).
COHORT_GENDERS = ("Male", "Female")

# Probability text that marks a closed gift, besides any number equal to 100.
CLOSED_PROBABILITY = "100%"


def parse_amount(col: Column) -> Column:
    """Money text to decimal(18,2).

    Plain numbers pass through. Other text loses letters, parentheses and
    white space, and its comma becomes the decimal point, so the export form
    ``Currency(11, 12)`` reads 11.12 and ``(50)`` reads 50. Anything that is
    still not a plain number (``$5``, ``1,234.56``) is null.
    """
    cleaned = F.translate(F.regexp_replace(col.cast("string"), MONEY_NOISE, ""), ",", ".")
    return F.when(cleaned.rlike(PLAIN_NUMBER), cleaned.try_cast(MONEY))


def strip_text(col: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces and tabs included."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def is_church(record_type: Column) -> Column:
    """True when the whole stripped, lower-cased record type is a religious label; null is false."""
    return F.coalesce(F.lower(strip_text(record_type)).isin(*CHURCH_LABELS), F.lit(False))


def decimal_number(text: Column) -> Column:
    """Text as a double if it is a decimal number, else null. A cast alone would also read ``100d`` or ``0x7E0p0``."""
    return F.when(F.trim(text).rlike(DECIMAL_NUMBER), F.trim(text).try_cast("double"))


def whole_year(text: Column) -> Column:
    """Year text read as a number and truncated toward zero; null unless that is a whole number of 32 bits."""
    return decimal_number(text).try_cast("int")


def is_closed(probability: Column) -> Column:
    """A gift is closed when its probability is the text '100%' or a number equal to 100."""
    return F.coalesce((probability == CLOSED_PROBABILITY) | (decimal_number(probability) == 100), F.lit(False))


def activity_category(activity: Column) -> Column:
    """'Unsubscribed' for that exact activity, 'Others' for everything else, null included."""
    return F.when(activity == UNSUBSCRIBED, F.lit(UNSUBSCRIBED)).otherwise(F.lit(OTHERS))


def day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of a timestamp's calendar date, independent of time zone."""
    return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date"))

"""Parse cell text into typed values.

Every parser returns null for null, blank or malformed text, and never raises. Callers decide
whether to keep the null, fill it with zero or report it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The roster marker for a first-year player, and the years of experience it maps to.
ROOKIE_MARK = "R"
ROOKIE_EXPERIENCE = 0.5

_INTEGER = r"\A[0-9]{1,18}\z"
_DECIMAL = r"\A(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"
_HEIGHT = r"\A[0-9]{1,2}-[0-9]{1,2}\z"
_YEAR_FIRST = r"\A[0-9]{4}"


def parse_integer(text: Column) -> Column:
    """Parse up to 18 digits as a long."""
    return F.when(text.rlike(_INTEGER), text).cast("long")


def is_decimal(text: Column) -> Column:
    """Check whether the text is an unsigned decimal, such as ``7``, ``25.5`` or ``.456``."""
    return text.rlike(_DECIMAL)


def parse_decimal(text: Column) -> Column:
    """Parse text that satisfies ``is_decimal`` as a double."""
    return F.when(is_decimal(text), text).cast("double")


def parse_money(text: Column) -> Column:
    """Parse a dollar amount such as ``$1,234,567`` as a long."""
    return parse_integer(F.translate(text, "$,", ""))


def parse_height(text: Column) -> Column:
    """Parse feet and inches into the dotted format of the stored tables: ``6-7`` becomes 6.7.

    This format cannot tell ``6-1`` from ``6-10``. Use ``parse_height_inches`` to compare players.
    """
    return F.when(text.rlike(_HEIGHT), F.translate(text, "-", ".")).cast("double")


def parse_height_inches(text: Column) -> Column:
    """Parse feet and inches into total inches: ``6-7`` becomes 79."""
    height = F.when(text.rlike(_HEIGHT), text)
    feet, inches = (
        F.substring_index(height, "-", side).cast("int") for side in (1, -1)
    )
    return feet * 12 + inches


def parse_birth_year(text: Column) -> Column:
    """Parse the leading year of a sortable date such as ``20000314``."""
    return F.when(text.rlike(_YEAR_FIRST), F.substring(text, 1, 4)).cast("long")


def parse_experience(text: Column) -> Column:
    """Parse years in the league, counting a rookie as half a year."""
    return F.when(text == ROOKIE_MARK, ROOKIE_EXPERIENCE).otherwise(parse_decimal(text))


def age_in_season(birth_year: Column, season: Column | int) -> Column:
    """Compute the age reached in the season's year, ignoring month and day."""
    return F.lit(season) - birth_year


def is_malformed(text: Column, parsed: Column) -> Column:
    """Check whether a cell has non-empty text that failed to parse."""
    return text.isNotNull() & (text != "") & parsed.isNull()

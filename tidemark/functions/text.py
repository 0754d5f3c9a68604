"""String expressions for asset names, aliases and feed stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Corporate suffix words removed from organisation names (whole words, any letter case).
SUFFIX_WORDS = ("Inc", "Incorporated", "Corp", "Corporation", "Ltd", "LLC", "Motors")

# One pass over the original text: whole suffix words (Unicode word boundaries) or a full stop.
_SUFFIX_OR_STOP = r"(?iU)\b(?:" + "|".join(SUFFIX_WORDS) + r")\b|\."
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def clean_org_name(c: Column) -> Column:
    """Remove full stops and corporate suffix words, then trim white space of any kind.

    'Acme, Inc.' gives 'Acme,'; 'shop.com LLC' gives 'shopcom'; 'Inc.' gives ''. Commas,
    ampersands and inner double spaces stay.
    """
    return F.regexp_replace(F.regexp_replace(c, _SUFFIX_OR_STOP, ""), _EDGE_SPACE, "")


def token_sort_key(c: Column) -> Column:
    """Lower-case, split on runs of white space, drop empty pieces, sort by code point, rejoin.

    'S&P 500' gives '500 s&p'. Punctuation stays inside words.
    """
    words = F.filter(F.split(F.lower(c), r"(?U)\s+"), lambda w: w != F.lit(""))
    return F.array_join(F.array_sort(words), " ")


# Day, English month abbreviation and four-digit year of an RFC 822 stamp, with or without
# the leading weekday: 'Mon, 30 Jun 2025 23:30:00 -0500' -> 30, Jun, 2025.
_RFC822_DAY = r"^\s*(?:[A-Za-z]{3},\s*)?([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})(?:\s|$)"


def rfc822_date(c: Column) -> Column:
    """Calendar date of an RFC 822 stamp, taken as written in the stamp's own offset.

    The date is read from the text, never through a timestamp, so the day does not shift to
    another zone. Null for null stamps and for stamps without such a date (ISO 8601 stamps).
    """
    day = F.regexp_extract(c, _RFC822_DAY, 1)
    mon = F.regexp_extract(c, _RFC822_DAY, 2)
    year = F.regexp_extract(c, _RFC822_DAY, 3)
    text = F.concat_ws(" ", day, F.initcap(mon), year)
    return F.when(c.rlike(_RFC822_DAY), F.try_to_date(text, "d MMM yyyy"))

"""Text rules for the billing feed: day parsing and label normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A billing day is written yyyy-M-d: four-digit year, one- or two-digit
# month and day. Other spellings (slashes, day first, padding) are rejected.
BILLING_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# The Unicode White_Space characters: tab, line feed, vertical tab, form
# feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator, narrow
# no-break space, medium mathematical space and ideographic space.
UNICODE_WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def parse_billing_date(c) -> Column:
    """The billing day as a DATE, or NULL when it is not a real calendar day
    written as yyyy-M-d."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x.rlike(BILLING_DATE_PATTERN), x.try_cast("date"))


def normalise_text(c) -> Column:
    """Strip leading and trailing Unicode white space and lower-case.

    Most labels begin and end with a visible ASCII character and need no trim,
    which compares characters one by one with the whole set.
    """
    x = F.col(c) if isinstance(c, str) else c
    bare = F.ascii(x).between(33, 126) & F.ascii(F.substring(x, -1, 1)).between(33, 126)
    return F.lower(F.when(bare, x).otherwise(F.trim(x, F.lit(UNICODE_WHITE_SPACE))))

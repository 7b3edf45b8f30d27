"""Text cleaning helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters carrying Unicode's White_Space property: tab, line feed,
# vertical tab, form feed, carriage return, space, next line, no-break space,
# ogham space mark, the eleven spaces U+2000-U+200A, line separator,
# paragraph separator, narrow no-break space, medium mathematical space and
# ideographic space.
UNICODE_WHITE_SPACE = (
    "\t\n\u000b\u000c\r\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_white_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner text stays.
    A value of only white space becomes '' and NULL stays NULL."""
    return F.btrim(col, F.lit(UNICODE_WHITE_SPACE))


def trim_spaces(col: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other white
    space stay (the staging layer's trim)."""
    return F.btrim(col, F.lit(" "))

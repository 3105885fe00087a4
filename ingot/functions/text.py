"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from both ends of a value: ASCII blanks and controls (space, tab,
# line feed, vertical tab, form feed, carriage return), the no-break space, the
# U+2000 to U+200B spaces, the ideographic space and the byte-order mark.
EDGE_SPACE = (" \t\n\u000b\f\r\u00a0" + "".join(chr(c) for c in range(0x2000, 0x200C))
              + "\u3000\ufeff")


def trimmed(c: Column | str) -> Column:
    """Strip all surrounding white space; a blank result becomes null.

    ``btrim`` with an explicit character set is a plain scan from both ends, with
    no regular expression, and ``nullif`` evaluates it once.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.nullif(F.btrim(col, F.lit(EDGE_SPACE)), F.lit(""))


def first_word(c: Column) -> Column:
    """The text before the first inner space, so 'XAU COMDTY' becomes 'XAU'."""
    return F.split(c, r"[\s\u00a0]+", 2).getItem(0)

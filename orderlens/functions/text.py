"""String normalisation for labels and column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's trim only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def clean_text(text: Column | str, lower: bool = False) -> Column:
    """Trim leading and trailing Unicode whitespace, and optionally lowercase the result."""
    stripped = F.btrim(text, F.lit(WHITE_SPACE))
    return F.lower(stripped) if lower else stripped


def slug(text: Column | str) -> Column:
    """Replace slashes and spaces with underscores."""
    return F.translate(text, "/ ", "__")


def normalize_name(name: Column) -> Column:
    """Convert a header to snake case: ' Order ID ' becomes 'order_id'."""
    underscored = F.translate(clean_text(name), " -", "__")
    return F.lower(F.replace(underscored, F.lit("__"), F.lit("_")))


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats any dots or backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"

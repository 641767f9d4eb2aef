"""Text helpers that go beyond Spark's ASCII-only defaults."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, get, lit, make_valid_utf8, regexp_extract_all

# The characters with the Unicode property White_Space.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def lenient_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(payload.cast("string"))


def regexp_extract_or_null(text: Column, pattern: str) -> Column:
    """Return the first capture group, or null if nothing matches (``regexp_extract`` returns an empty string)."""
    return get(regexp_extract_all(text, lit(pattern), 1), 0)

"""Extract domains from visited URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    lit,
    regexp_replace,
    replace,
    transform,
    url_decode,
)

from clickloom.functions.text import regexp_extract_or_null, trim_whitespace

# Fast path for URLs with a lowercase scheme and a plain hostname, whose domain normalization cannot change.
_SIMPLE_URL_PATTERN = r"\Ahttps?://(?:www\.)?+([\w.-]++)(?![^/?#])"
_HTTP_URL_PATTERN = r"\A(?i:https?):(?://(?:www\.)?+([^/?#]*+))?"

_REPEATED_SCHEME_PATTERN = r"(?:https*+://)++"
_CONTROL_CHARS_PATTERN = r"\A[\x00-\x20]++|[\t\r\n]"
_UNESCAPED_PERCENT_PATTERN = r"%(?!\p{XDigit}{2})"
_ENCODED_SURROGATE_PATTERN = r"(?i)%ED(?=%[AB]\p{XDigit})"


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` once as UTF-8, preserving ``+`` and unescaped ``%``. Invalid bytes become U+FFFD."""
    escaped = replace(
        regexp_replace(text, _UNESCAPED_PERCENT_PATTERN, "%25"), lit("+"), lit("%2B")
    )
    # Java would emit a single U+FFFD for a three-byte surrogate, whereas Unicode calls for one per byte.
    return url_decode(regexp_replace(escaped, _ENCODED_SURROGATE_PATTERN, "%FF"))


def url_domain(url: Column) -> Column:
    """Extract the host of an HTTP(S) URL, stripping one leading ``www.``. Return null for other schemes.

    Logged URLs are often malformed, so repeated schemes, surrounding whitespace, percent-encoding and control
    characters are normalized first. Case, port and user info are preserved, and a URL without a host yields an
    empty string. Simple URLs need only one regex match and skip normalization.
    """
    single_scheme = regexp_replace(url, _REPEATED_SCHEME_PATTERN, "http://")
    normalized = regexp_replace(
        percent_decode(trim_whitespace(single_scheme)), _CONTROL_CHARS_PATTERN, ""
    )
    return coalesce(
        regexp_extract_or_null(url, _SIMPLE_URL_PATTERN),
        regexp_extract_or_null(normalized, _HTTP_URL_PATTERN),
    )


def extract_visit_domains(visits: Column) -> Column:
    """Return the domain of each visit in order, with null for visits that have no domain."""
    return transform(visits.getField("url"), lambda url: url_domain(url))


def extract_non_null_domains(visits: Column) -> Column:
    """Return the non-null visit domains, including duplicates, or an empty array if ``visits`` is null."""
    return coalesce(
        array_compact(extract_visit_domains(visits)), array().cast("array<string>")
    )

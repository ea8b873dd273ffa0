"""Extract text and metadata from a page's HTML and URL. The regexes run in linear time, even on malformed HTML."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    trim,
    when,
)

# Unclosed comments, scripts and styles extend to the end of the page.
_NON_VISIBLE_HTML_PATTERN = r"(?is)(?:<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*+>|\z)|<[a-z/!?][^<>]*+>|&#?\w{1,32};|\s)++"
_LANGUAGE_CODE_PATTERN = r"\s*+=\s*+[\"']?\s*+([a-z]{2,3})(?![a-z])"
_LANGUAGE_DECLARATION_PATTERNS = (
    rf"(?i)<html\b[^<>]*?[\s:]lang{_LANGUAGE_CODE_PATTERN}",
    rf"(?i)<meta\b(?=[^<>]*?(?:content-language|og:locale[\"'\s]))[^<>]*?\scontent{_LANGUAGE_CODE_PATTERN}",
)
_HOST_PATTERN = r"^\s*+(?:[a-z][a-z0-9+.-]*+:)?//(?:[^/?#@]*+@)?([^/?#:\s]*[^/?#:\s.])"

# Second-level domains that act as public suffixes under country-code TLDs, as in example.co.uk.
_SECOND_LEVEL_DOMAINS = "ac|co|com|edu|gov|net|org"


def visible_text(html: Column) -> Column:
    """Extract text by collapsing each run of tags, comments, scripts, styles, entities and whitespace to one space."""
    return trim(regexp_replace(html, _NON_VISIBLE_HTML_PATTERN, " "))


def declared_language(html: Column) -> Column:
    """Return the lowercase primary language code from `<html>`, falling back to `<meta>`, or null if undeclared."""
    return lower(
        coalesce(
            *(
                nullif(regexp_extract(html, pattern, 1), lit(""))
                for pattern in _LANGUAGE_DECLARATION_PATTERNS
            )
        )
    )


def extract_host(url: Column) -> Column:
    """Return the lowercase hostname, or null if the URL has none."""
    return nullif(regexp_extract(lower(url), _HOST_PATTERN, 1), lit(""))


def extract_registered_domain(host: Column) -> Column:
    """Return the host's registered domain: the last two labels, or three for suffixes such as co.uk."""
    has_two_label_suffix = host.rlike(rf"\.(?:{_SECOND_LEVEL_DOMAINS})\.[a-z]{{2}}$")
    return when(has_two_label_suffix, substring_index(host, ".", -3)).otherwise(
        substring_index(host, ".", -2)
    )


def extract_tld(host: Column) -> Column:
    return substring_index(host, ".", -1)

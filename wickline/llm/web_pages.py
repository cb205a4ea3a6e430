"""Extract language signals from a web page's HTML and URL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Country-code TLDs, grouped by the majority language of their pages.
_TLDS_BY_LANGUAGE = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc",
    "it": "it sm",
    "ja": "jp",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "zh": "cn tw",
}
COUNTRY_LANGUAGES = {
    tld: language
    for language, tlds in _TLDS_BY_LANGUAGE.items()
    for tld in tlds.split()
}

_NON_PROSE_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<[^<>]*+>|&#?\w{1,10};"
_HTML_LANGUAGE_PATTERN = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
)
_META_LANGUAGE_PATTERN = r"""(?i)<meta\b[^<>]*?content-language["']?\s+content\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"


def extract_tld(host: Column | str) -> Column:
    """Return the top-level domain of a hostname, or an empty string for a single-label host."""
    return F.regexp_extract(host, r"\.([^.]+)$", 1)


def extract_registered_domain(host: Column | str) -> Column:
    """Return the registered domain of a hostname: its last two labels, or three for suffixes such as ``co.uk``."""
    return F.regexp_extract(
        host,
        r"(?:^|\.)([^.]+(?:\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|\.[^.]+)?)$",
        1,
    )


def extract_page_texts(pages: DataFrame) -> DataFrame:
    """Extract ``doc_id``, ``host``, the ``declared`` language and ``text`` from ``page_id``, ``url`` and ``html``.

    Strips scripts, styles, navigation and footers. Returns one row per input row, including duplicates, and drops
    other columns. ``declared`` is null if no language is declared. Null HTML gives null text, and a null URL a null host.
    """
    declared_langs = (
        F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
        for pattern in (_HTML_LANGUAGE_PATTERN, _META_LANGUAGE_PATTERN)
    )
    return pages.select(
        F.col("page_id").alias("doc_id"),
        F.rtrim(F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit(".")).alias(
            "host"
        ),
        F.lower(F.coalesce(*declared_langs)).alias("declared"),
        F.regexp_replace("html", _NON_PROSE_PATTERN, " ").alias("text"),
    )

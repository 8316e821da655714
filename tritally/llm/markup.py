"""Column expressions that extract text and metadata from HTML and URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches HTML comments and elements that contain code or site boilerplate.
NON_CONTENT_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|aside|footer)\b.*?(?:</\1\s*>|\z)"
)
TAG_OR_ENTITY_PATTERN = r"<[^<>]*>|&#?\w{1,8};"

HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]+)"""
META_LANG_PATTERN = (
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([\w-]+)"""
)

HOST = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:\s]*?)\.?(?:[/?#:\s]|$)"
# Matches a name followed by a TLD or a common country-code second-level domain such as co.uk.
DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]+(?:\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|\.[^.]+))$"
)


def extract_visible_text(html: Column) -> Column:
    """Return the page text with tags, entities and non-content elements removed."""
    return F.regexp_replace(
        F.regexp_replace(html, NON_CONTENT_PATTERN, " "), TAG_OR_ENTITY_PATTERN, " "
    )


def extract_language_tag(html: Column) -> Column:
    """Return the language tag from ``<html>``, falling back to ``<meta>``, or null if absent."""
    tags = (
        F.regexp_extract(html, pattern, 1)
        for pattern in (HTML_LANG_PATTERN, META_LANG_PATTERN)
    )
    return F.coalesce(*(F.nullif(tag, F.lit("")) for tag in tags))


def extract_primary_language(tag: Column) -> Column:
    """Return the lowercase primary subtag (``de`` for ``DE-at``), or null for a blank tag."""
    return F.nullif(F.regexp_extract(F.lower(tag), r"^\s*([^\s_-]*)", 1), F.lit(""))


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL or bare hostname, or an empty string for null."""
    return F.coalesce(F.regexp_extract(F.lower(url), HOST, 1), F.lit(""))


def extract_domain(host: Column) -> Column:
    """Return the registered domain, e.g. ``example.co.uk`` for ``news.example.co.uk``.

    A host without a dot is returned unchanged.
    """
    return F.coalesce(
        F.nullif(F.regexp_extract(host, DOMAIN_PATTERN, 1), F.lit("")), host
    )


def extract_tld(host: Column) -> Column:
    """Return the TLD (``uk`` for ``news.example.co.uk``), or an empty string if there is no dot."""
    return F.regexp_extract(host, r"\.([a-z][a-z0-9-]*)$", 1)

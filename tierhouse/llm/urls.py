"""Spark column expressions for URL parsing that tolerate malformed input."""

from __future__ import annotations

from collections.abc import Collection
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common multi-label public suffixes. Pass a complete list where accuracy matters.
MULTI_LABEL_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "com.tw",
    "edu.au",
    "github.io",
    "gov.au",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
    "wordpress.com",
)
# Placeholder suffix that groups all IP addresses.
IP_ADDRESS_SUFFIX = "(address)"
MAX_KEY_CHARACTERS = 2_048

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_IP_ADDRESS_PATTERN = r"\A(\d+\.\d+\.\d+\.\d+|\[.*\])\z"


def extract_host(url: Column) -> Column:
    """Extract the text from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A to Z.

    Returns an empty string if the URL is null or lacks ``://``.
    """
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, without query or fragment. Empty if the URL is null or lacks ``://``."""
    return _extract_url_part(url, 2)


def host_name(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def extract_public_suffix(
    hostname: Column, multi_label_suffixes: Collection[str] = MULTI_LABEL_SUFFIXES
) -> Column:
    """Return the longest match in ``multi_label_suffixes``, falling back to the last label."""
    label_counts = sorted(
        {suffix.count(".") + 1 for suffix in multi_label_suffixes}, reverse=True
    )
    candidates = (
        F.substring_index(hostname, ".", -n_labels) for n_labels in label_counts
    )
    matches = (
        F.when(candidate.isin(*multi_label_suffixes), candidate)
        for candidate in candidates
    )
    ip_suffix = F.when(hostname.rlike(_IP_ADDRESS_PATTERN), IP_ADDRESS_SUFFIX)
    return F.coalesce(ip_suffix, *matches, F.substring_index(hostname, ".", -1))


def extract_registered_domain(hostname: Column, suffix: Column) -> Column:
    """Return the public suffix plus one label (eTLD+1). IP addresses are returned unchanged."""
    n_labels = F.size(F.split(suffix, r"\.")) + 1
    domain = F.call_function("substring_index", hostname, F.lit("."), -n_labels)
    return F.when(suffix == IP_ADDRESS_SUFFIX, hostname).otherwise(domain)


def reverse_host(hostname: Column) -> Column:
    """Convert ``www.example.com`` to ``com,example,www`` so that a domain's hosts sort together."""
    return F.array_join(F.reverse(F.split(hostname, r"\.")), ",")


def to_surt_key(url: Column) -> Column:
    """Build a SURT key, e.g. ``com,example,www)/a?b`` for ``https://www.example.com:443/a?b#c``.

    URLs that differ only in scheme, user info, port, fragment or host case share a key, as do null
    and all strings without ``://``. Raw and percent-encoded control characters count as spaces.
    Keys over ``MAX_KEY_CHARACTERS`` are truncated to that length, then the full key's SHA-256 is
    appended.
    """
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    key = F.concat(
        reverse_host(host_name(extract_host(url))),
        F.lit(")"),
        path,
        _extract_url_part(url, 3),
    )
    sanitized = F.regexp_replace(key, r"[\x00-\x20]|%[01]\p{XDigit}", "%20")
    truncated = F.concat(
        F.substring(sanitized, 1, MAX_KEY_CHARACTERS), F.sha2(sanitized, 256)
    )
    return F.when(F.length(sanitized) > MAX_KEY_CHARACTERS, truncated).otherwise(
        sanitized
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)

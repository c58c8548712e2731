"""Rules for extracting the domain or host from a URL."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The strict rule: an http(s) URL, plain or percent-encoded, whose host has two or more labels.
# The quantifiers are possessive so that a host with thousands of labels cannot overflow the stack.
DOMAIN_LABEL = "[%a-zA-Zа-яА-Я0-9-]++"
STRICT_DOMAIN = (
    rf"^https?(?::|%3A)//(?:www\.)?({DOMAIN_LABEL}(?:\.{DOMAIN_LABEL})++)\.?(?:/|\z)"
)

# The heuristic rule: the first pattern skips the scheme, the second skips a "www." prefix.
AFTER_SCHEME = "(?![htps])[a-z.-]+"
AFTER_WWW = "[a-z](?![w.])[a-z.-]+"

# The host in standard URL syntax: scheme, optional user info, a name or IPv6 literal, and a port.
STANDARD_HOST = (
    r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?"
    r"([A-Za-z0-9.-]+|\[[0-9A-Fa-f:.]+\])(?::[0-9]*)?(?:[/?#]|\z)"
)


def strict_domain(url: Column) -> Column:
    """Extract the host minus ``www.`` and trailing dot, keeping case and escapes; null if invalid."""
    return _extract_first_group(F.replace(url, F.lit("%2F"), F.lit("/")), STRICT_DOMAIN)


def heuristic_domain(url: Column) -> Column:
    """Extract a domain with the lossy legacy rule, for features that must match earlier results.

    Strips any leading h, t, p and s from the host and stops at a digit. No URL is rejected: if
    nothing matches, the domain is the empty string.
    """
    host = F.regexp_extract(F.coalesce(url, F.lit("")), AFTER_SCHEME, 0)
    return F.regexp_extract(host, AFTER_WWW, 0)


DOMAIN_RULES = {"strict": strict_domain, "heuristic": heuristic_domain}


def get_domain_rule(name: str) -> Callable[[Column], Column]:
    """Look up a domain extraction rule by name."""
    if name not in DOMAIN_RULES:
        raise ValueError(
            f"unknown domain rule {name!r}; choose from {sorted(DOMAIN_RULES)}"
        )
    return DOMAIN_RULES[name]


def standard_host(url: Column) -> Column:
    """Extract the host from a URL of any scheme, without user info or port; null if absent."""
    return _extract_first_group(url, STANDARD_HOST)


def percent_decode(domain: Column) -> Column:
    """Percent-decode the domain once as UTF-8; return it unchanged if any escape is incomplete."""
    return F.when(domain.rlike("%(?![0-9A-Fa-f]{2})"), domain).otherwise(
        F.try_url_decode(domain)
    )


def _extract_first_group(text: Column, pattern: str) -> Column:
    return F.get(F.regexp_extract_all(text, F.lit(pattern)), 0)

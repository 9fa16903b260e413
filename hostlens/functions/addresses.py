"""Extract IPv4 and IPv6 addresses from text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    transform,
    when,
)

_IPV6_GROUP_COUNT = 8
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_HEX_GROUP = "[0-9A-Fa-f]{1,4}+"
_OPTIONAL_HEX_GROUPS = f"(?:{_HEX_GROUP}(?::{_HEX_GROUP}){{0,6}})?"
_MAX_SEVEN_GROUPS_LOOKAHEAD = "(?!(?::*+[0-9A-Fa-f]++){8})"
_WORD_START = "(?<![A-Za-z0-9.:])"
_WORD_END = r"\.*+(?![A-Za-z0-9:])"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}(?=:|{_WORD_END})"
_IPV6 = f"(?:{_HEX_GROUP}(?::{_HEX_GROUP}){{7}}|{_MAX_SEVEN_GROUPS_LOOKAHEAD}{_OPTIONAL_HEX_GROUPS}::{_OPTIONAL_HEX_GROUPS})(?={_WORD_END})"


def extract_ip_addresses(text: Column) -> Column:
    """Return the distinct IP addresses that appear as whole words, with IPv6 normalized per RFC 5952.

    A word is a run of ASCII letters, digits, dots and colons, excluding trailing dots. An IPv4
    address may be followed by a colon and a port, and must not have leading zeros.
    """
    matches = regexp_extract_all(text, lit(f"{_WORD_START}(?:{_IPV4}|{_IPV6})"), 0)
    expanded = transform(
        matches,
        lambda address: when(address.contains(":"), _expand_ipv6(address)).otherwise(
            address
        ),
    )
    normalized = transform(
        expanded,
        lambda address: when(address.contains(":"), _compress_ipv6(address)).otherwise(
            address
        ),
    )
    return array_distinct(normalized)


def _expand_ipv6(address: Column) -> Column:
    """Expand an address to eight lowercase groups without leading zeros, with a colon on both sides of each."""
    zeros = repeat(
        lit("0:"), _IPV6_GROUP_COUNT - regexp_count(address, lit(_HEX_GROUP))
    )
    groups = btrim(
        replace(lower(address), lit("::"), concat(lit(":"), zeros)), lit(":")
    )
    return regexp_replace(concat(lit(":"), groups, lit(":")), ":0+(?=[0-9a-f])", ":")


def _compress_ipv6(expanded: Column) -> Column:
    """Replace the longest run of two or more zero groups with ``::``, choosing the first on a tie."""
    zero_runs = [":" + "0:" * length for length in range(_IPV6_GROUP_COUNT, 1, -1)]
    candidates = [
        when(expanded.contains(run), regexp_replace(expanded, f"^(.*?){run}", "$1::"))
        for run in zero_runs
    ]
    return regexp_replace(coalesce(*candidates, expanded), "^:(?!:)|(?<!:):$", "")

"""Scalar column expressions: flags, list tokens, file kinds, orderings, hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pkgvault.schemas import ARCHES, CHANNELS

#: A change-list token: a maximal run of characters other than space, tab,
#: carriage return and line feed.
TOKEN_PATTERN = r"[^ \t\r\n]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(c) -> Column:
    """A raw text flag is on only for the exact text ``true``; null is off."""
    return _col(c).eqNullSafe(F.lit("true"))


def list_tokens(body) -> Column:
    """The array of tokens of a list body, in order (empty for a blank body)."""
    return F.regexp_extract_all(_col(body), F.lit(TOKEN_PATTERN), 0)


def is_hex_sha1(c) -> Column:
    """Exactly 40 lower-case hex digits."""
    return _col(c).rlike("^[0-9a-f]{40}$")


def is_package_file(c) -> Column:
    """A package file name ends with the literal, case-sensitive ``.rpm``."""
    return _col(c).endswith(".rpm")


def arch_rank(c) -> Column:
    """Position of an architecture in publishing order (unknown last)."""
    expr = F.lit(len(ARCHES))
    for i, arch in reversed(list(enumerate(ARCHES))):
        expr = F.when(_col(c) == arch, F.lit(i)).otherwise(expr)
    return expr


def channel_rank(c) -> Column:
    """Position of a channel: release, updates, testing (unknown last)."""
    expr = F.lit(len(CHANNELS))
    for i, channel in reversed(list(enumerate(CHANNELS))):
        expr = F.when(_col(c) == channel, F.lit(i)).otherwise(expr)
    return expr


def index_term(fullname, sha1) -> Column:
    """Order-independent checksum term of one index row.

    The first 15 hex digits of the SHA-1 of ``fullname:sha1`` read as a
    base-16 number; it fits a signed 64-bit value, and XOR over all rows of a
    partition gives a checksum that does not depend on row order.
    """
    digest = F.sha1(F.concat(_col(fullname), F.lit(":"), _col(sha1)))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

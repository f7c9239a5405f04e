"""Column expressions shared by the operators. All are built-in Spark
expressions, so they run inside whole-stage code generation."""

from pkgvault.functions.exprs import (
    arch_rank,
    channel_rank,
    flag,
    index_term,
    is_hex_sha1,
    is_package_file,
    list_tokens,
)
from pkgvault.functions.versions import package_key, version_key

__all__ = [
    "arch_rank",
    "channel_rank",
    "flag",
    "index_term",
    "is_hex_sha1",
    "is_package_file",
    "list_tokens",
    "package_key",
    "version_key",
]

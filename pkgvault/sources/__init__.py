"""Readers and parsers of raw inputs, and the catalog's file sink."""

from pkgvault.sources.change_lists import (
    added_tokens,
    distinct_lists,
    read_list_files,
    removed_tokens,
    scan_change_lists,
)
from pkgvault.sources.files import read_catalog, scan_artifacts, write_catalog
from pkgvault.sources.manifests import parse_source_manifests
from pkgvault.sources.rpm_headers import extract_headers
from pkgvault.sources.tables import Tables, read_table

__all__ = [
    "Tables",
    "added_tokens",
    "distinct_lists",
    "extract_headers",
    "parse_source_manifests",
    "read_catalog",
    "read_list_files",
    "read_table",
    "removed_tokens",
    "scan_artifacts",
    "scan_change_lists",
    "write_catalog",
]

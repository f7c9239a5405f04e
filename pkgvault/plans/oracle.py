"""Reference SQL (DuckDB dialect, tables registered as views under their own
names) that states what some queries return. Each statement lives in
``pkgvault/operators/sql/<query>.sql`` or ``pkgvault/streaming/sql/<query>.sql``,
beside the code it checks."""

from __future__ import annotations

import os

PACKAGE_DIR = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
SQL_DIRS = [os.path.join(PACKAGE_DIR, "operators", "sql"),
            os.path.join(PACKAGE_DIR, "streaming", "sql")]


def load_reference_sql() -> dict[str, str]:
    """Query name -> reference SQL for every statement shipped with the library."""
    out = {}
    for folder in SQL_DIRS:
        for name in sorted(os.listdir(folder)):
            if name.endswith(".sql"):
                with open(os.path.join(folder, name), encoding="utf-8") as fh:
                    out[name[:-4]] = fh.read()
    return out


ORACLE_SQL: dict[str, str] = load_reference_sql()

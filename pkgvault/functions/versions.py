"""Ordering of package versions as a sort key that Spark can compare.

A version text is a sequence of tokens: runs of digits, runs of letters and
single ``~``; everything else only separates. ``~`` sorts below the end of the
text, the end below letters (bytewise), letters below digits (by value, of any
length). Each token becomes a struct of its class, its number of significant
digits and its text, and the array of structs compares as the version does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VERSION_TOKENS = r"[0-9]+|[A-Za-z]+|~"
#: Token classes in ascending order.
TILDE, END, LETTERS, NUMBER = range(4)


def _token(kind: int, digits: Column, text: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), digits.alias("digits"), text.alias("text"))


def version_key(text) -> Column:
    """Sort key of a version text: greater keys are newer. Null counts as ``0``."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("0"))

    def key(token: Column) -> Column:
        value = F.ltrim(token, F.lit("0"))
        return (F.when(token == "~", _token(TILDE, F.lit(0), F.lit("")))
                .when(token.rlike("^[0-9]"), _token(NUMBER, F.length(value), value))
                .otherwise(_token(LETTERS, F.lit(0), token)))

    tokens = F.transform(F.regexp_extract_all(text, F.lit(VERSION_TOKENS), 0), key)
    return F.concat(tokens, F.array(_token(END, F.lit(0), F.lit(""))))


def package_key(epoch="epoch", version="version", release="release") -> Column:
    """Sort key of a package: epoch, then version, then release."""
    return F.struct(version_key(epoch).alias("epoch"), version_key(version).alias("version"),
                    version_key(release).alias("release"))

"""URL filter: host and path rules first, a weighted vocabulary for the rest.

The longest rule that fits a URL decides. Where none fits, an Aho-Corasick
automaton finds all vocabulary terms of the URL in one pass. A term counts if
no letter touches it, so ``casino`` is found in ``my-casino.example`` but not in
``casinova.example``. One strict term rejects a URL; soft terms, which also
occur in harmless addresses, reject it only if several different ones meet whose
weights add up.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pkgvault.session import ship_package

STRICT_TERMS = ("porn", "porno", "xxx", "hentai", "escorts", "camgirls", "onlinecasino", "viagra",
                "cialis", "warez", "keygen", "sexcam", "adult-x", "jackpotcity")
#: Weights of terms that harmless addresses have too, by how rarely they do.
SOFT_TERMS = {
    **dict.fromkeys(("sexy", "nude", "naked", "casino", "poker", "betting", "jackpot", "payday", "torrent", "crack",
                     "erotik", "nackt", "wetten", "desnuda", "apuestas", "tragaperras", "nue", "paris-sportifs"), 1.5),
    **dict.fromkeys(("sex", "adult", "bets", "slots", "pills", "pharmacy", "loan", "dating", "kredit", "apotheke",
                     "prestamo", "farmacia", "rencontre", "pharmacie"), 1.0),
    **dict.fromkeys(("cheap", "hot", "free", "bonus", "win", "gratis", "billig", "barato", "gratuit"), 0.5),
}
#: Weight from which different soft terms reject a URL together. No single one reaches it.
SOFT_LIMIT = 2.0


class UrlRule(NamedTuple):
    """``verdict`` for a host with its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z in lower case; empty if there is no ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


@lru_cache(maxsize=4)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]):
    import ahocorasick

    found = ahocorasick.Automaton()
    for kind, terms in ((0, soft), (1, strict)):
        for term in terms:
            found.add_word(term.lower(), (kind, term.lower()))
    if len(found):
        found.make_automaton()
    return found


def read_terms(spark: SparkSession, path: str) -> tuple[list[str], dict[str, float]]:
    """Strict and soft terms from text files with a term and its weight in each line,
    separated by a tab. A term without a weight is strict. Blank lines are skipped."""
    parts = [r.value.split("\t") for r in spark.read.text(path).where("trim(value) <> ''").collect()]
    return [p[0].strip() for p in parts if len(p) == 1], {p[0].strip(): float(p[1]) for p in parts if len(p) > 1}


def term_hits(url: str, strict: tuple[str, ...], soft: tuple[str, ...]) -> tuple[set[str], set[str]]:
    """The different strict and soft terms in ``url``."""
    automaton = _automaton(strict, soft)
    if not len(automaton):
        return set(), set()
    text = url.lower()
    hits: tuple[set[str], set[str]] = (set(), set())
    for end, (kind, term) in automaton.iter(text):
        start = end + 1 - len(term)
        if not text[start - 1:start].isalpha() and not text[end + 1:end + 2].isalpha():
            hits[kind].add(term)
    return hits[1], hits[0]


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = (), *,
               strict_terms: Sequence[str] = STRICT_TERMS, soft_terms: Mapping[str, float] = SOFT_TERMS,
               soft_limit: float = SOFT_LIMIT) -> DataFrame:
    """``pages`` with a struct column ``judged``: ``host``, ``path``, ``rule``
    (host and path of the deciding rule, or null), ``verdict`` (``allow`` or
    ``block``), ``strict_hits``, ``soft_hits`` and ``soft_weight`` of the terms found.

    A URL that no rule decides is blocked for one strict term, or for two or more soft
    ones (``soft_terms`` gives their weights) that weigh ``soft_limit`` together.

    A null URL or one without ``://`` has an empty host and path, so only the
    vocabulary judges it; null has no terms and is allowed. Of equally long
    rules the first given decides. Repeated rows get equal results; other
    columns stay as they are, but for an earlier ``judged``.
    """
    ship_package(pages.sparkSession)
    strict, soft = tuple(strict_terms), tuple(soft_terms)
    weights = {term.lower(): weight for term, weight in soft_terms.items()}

    def counts(url: str) -> tuple[int, int, float]:
        hard, mild = term_hits(url, strict, soft)
        return len(hard), len(mild), sum(sorted(weights[t] for t in mild))

    @F.pandas_udf("strict_hits int, soft_hits int, soft_weight double")
    def hits(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for urls in batches:
            yield pd.DataFrame([counts(u or "") for u in urls], columns=["strict_hits", "soft_hits", "soft_weight"])

    host, path = F.col("part.host"), F.col("part.path")
    none = F.lit(None).cast("string")
    rule, ruled = none, none
    for r in sorted(reversed(rules), key=lambda r: len(r.host + r.path)):  # the longest ends up first
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        rule = F.when(fits, r.host + r.path).otherwise(rule)
        ruled = F.when(fits, r.verdict).otherwise(ruled)
    counted = F.col("terms")
    method = F.when((counted["strict_hits"] > 0) | 
                    ((counted["soft_hits"] > 1) & (counted["soft_weight"] >= soft_limit)), "block").otherwise("allow")
    return (pages.drop("judged").select(F.struct("*").alias("row"))
            .select("row", F.struct(url_host(F.col("row.url")).alias("host"),
                                    url_path(F.col("row.url")).alias("path")).alias("part"),
                    hits.asNondeterministic()("row.url").alias("terms"))
            .select("row.*", F.struct(
                host.alias("host"), path.alias("path"), rule.alias("rule"),
                F.coalesce(ruled, method).alias("verdict"),
                counted["strict_hits"].alias("strict_hits"),
                counted["soft_hits"].alias("soft_hits"), counted["soft_weight"].alias("soft_weight")).alias("judged")))

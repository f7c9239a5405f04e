"""What may leave testing, and what newer versions make superfluous.

Both operators read index rows (packages with their header fields) and return
one row per package; the entry points turn the rows into change lists.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgvault.functions import package_key
from pkgvault.schemas import CATALOG_COLUMNS, PARTITION_KEY
from pkgvault.session import cut_lineage

#: Packages that are released together: one repository and architecture.
RELEASE_GROUP = ["tree", "repo", "arch"]
PACKAGE = [*RELEASE_GROUP, "is_debug", "fullname"]
CAPABILITY = [*RELEASE_GROUP, "cap"]


def promotable_packages(index_rows: DataFrame) -> DataFrame:
    """Every ``testing`` package with ``promotable`` and ``blocked_by``.

    The promotable packages of a repository and architecture are the largest set
    whose every requirement is met by a package in ``release`` or ``updates`` or
    by a member of the set, so packages that need each other can move together.
    ``blocked_by`` lists the requirements that keep a package back, in order.
    Requirements are exact names; nulls among them are ignored.

    The set is found by taking packages away. A package with a requirement that
    nothing provides goes first; that may take the last provider from others, which
    go in the next round. A round looks only at the names that the packages of the
    last one provided. The rounds number the longest chain of such losses.
    """
    testing = index_rows.where("channel = 'testing'")
    published = (index_rows.where("channel in ('release', 'updates')")
                 .select(*RELEASE_GROUP, F.explode("provides").alias("cap")).distinct())
    foreign = F.array_compact(F.array_except("requires", F.coalesce("provides", F.array())))
    # What a package needs from others that are not published yet
    needs = cut_lineage(testing.select(*PACKAGE, F.explode(foreign).alias("cap"))
                        .join(published, CAPABILITY, "left_anti"))
    gives = cut_lineage(testing.select(*PACKAGE, F.explode(F.array_distinct("provides")).alias("cap"))
                        .join(needs.select(*CAPABILITY).distinct(), CAPABILITY, "left_semi"))

    # Providers left per name. Each round adds rows for the names it touched, and the
    # least number of a name is the current one.
    left = [cut_lineage(gives.groupBy(*CAPABILITY).agg(F.count("*").alias("n")))]
    spent = [cut_lineage(needs.select(*CAPABILITY).distinct().join(left[0], CAPABILITY, "left_anti"))]
    blocked = [cut_lineage(needs.join(spent[0], CAPABILITY, "left_semi").select(*PACKAGE).distinct())]
    while not blocked[-1].isEmpty():
        lost = (gives.join(blocked[-1], PACKAGE, "left_semi")
                .groupBy(*CAPABILITY).agg(F.count("*").alias("lost")))
        now = (_all(left).join(lost, CAPABILITY).groupBy(*CAPABILITY)
               .agg((F.min("n") - F.max("lost")).alias("n")))
        left.append(cut_lineage(now))
        spent.append(left[-1].where("n = 0").select(*CAPABILITY))
        blocked.append(cut_lineage(
            needs.join(spent[-1], CAPABILITY, "left_semi").select(*PACKAGE).distinct()
            .join(_all(blocked), PACKAGE, "left_anti")))

    reasons = (needs.join(_all(spent), CAPABILITY, "left_semi")
               .groupBy(*PACKAGE).agg(F.sort_array(F.collect_set("cap")).alias("blocked_by")))
    return testing.select(*CATALOG_COLUMNS).join(reasons, PACKAGE, "left").select(
        *CATALOG_COLUMNS, F.col("blocked_by").isNull().alias("promotable"),
        F.coalesce("blocked_by", F.array().cast("array<string>")).alias("blocked_by"))


def _all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def superseded_packages(index_rows: DataFrame) -> DataFrame:
    """Every package file that a newer one of its name and partition supersedes.

    Versions compare as :func:`pkgvault.functions.package_key` says. ``superseded_by``
    is the newest file, the first in order of name if several are equally new;
    equally new files all stay. The newest file of a name comes from aggregates,
    so versions are never compared pair by pair.
    """
    name = [*PARTITION_KEY, "name"]
    rows = index_rows.select(*CATALOG_COLUMNS, "name", package_key().alias("age"))
    newest = (rows.groupBy(*name, "age").agg(F.min("fullname").alias("fullname"))
              .groupBy(*name).agg(F.max(F.struct("age", "fullname")).alias("newest")))
    return (rows.join(newest, name).where("age < newest.age")
            .select(*CATALOG_COLUMNS, F.col("newest.fullname").alias("superseded_by")))

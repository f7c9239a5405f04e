"""Projects across their builds: what the latest builds bring to the repositories, what
must be rebuilt because something beneath it is newer, and what may have broken a build.

A build's project is the name of its source package. ``packages`` are delivered packages
with header fields (:func:`pkgvault.operators.builds.delivered_packages`), ``builds`` rows
of :func:`pkgvault.operators.builds.build_outcomes`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pkgvault.functions import normalize_repo_url
from pkgvault.operators.audits import utc_day
from pkgvault.operators.builds import RPM_FAILED, SRC_STAGE, SRPM_FAILED, SUCCESS, TEST_FAILED
from pkgvault.operators.deps import find_cycles, journal_capabilities, longest_chains
from pkgvault.schemas import GROUP_KEY, PARTITION_KEY
from pkgvault.session import cut_lineage

#: Where a draft's packages go, and what lists are written for.
TARGET = ["tree", "repo", "arch"]


def latest_builds(builds: DataFrame, packages: DataFrame) -> DataFrame:
    """The latest build of each project, platform and architecture, by start, then id:
    ``platform``, ``arch``, ``project``, ``build_id`` and ``started_at``."""
    projects = packages.where(F.col("stage") == SRC_STAGE).groupBy("build_id").agg(F.min("name").alias("project"))
    return (builds.join(projects, "build_id").groupBy("platform", "arch", "project")
            .agg(F.max(F.struct("started_at", "build_id")).alias("last"))
            .select("platform", "arch", "project", "last.build_id", "last.started_at"))


def draft_updates(builds: DataFrame, packages: DataFrame, index_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Changes that bring the packages of every project's latest successful build into the
    testing channel of each repository that carries the project's source package.

    One ``add`` row per package that the repository lacks, and one ``remove`` row per
    testing package of the same name that it supersedes: ``tree``, ``repo``, ``arch``,
    ``op``, ``name``, ``fullname``, ``sha1`` and ``build_id``. If several builds bring a
    package of one name, the latest one's counts, then the last file name.
    """
    latest = latest_builds(builds.where(F.col("outcome") == SUCCESS), packages)
    carriers = index_rows.where("arch = 'SRPMS'").select(
        F.col("tree").alias("platform"), "repo", F.col("name").alias("project")).distinct()
    arch = F.when(F.col("stage") == SRC_STAGE, "SRPMS").otherwise(F.col("arch"))
    brought = cut_lineage(
        packages.select("build_id", "stage", "name", "sha1", F.col("file_name").alias("fullname"))
        .join(latest, "build_id").join(carriers, ["platform", "project"])
        .groupBy(F.col("platform").alias("tree"), "repo", arch.alias("arch"), "name")
        .agg(F.max(F.struct("started_at", "build_id", "fullname", "sha1")).alias("p"))
        .select(*TARGET, "name", "p.fullname", "p.sha1", "p.build_id"))
    added = brought.join(catalog.select(*TARGET, "fullname", "sha1").distinct(), [*TARGET, "fullname", "sha1"], "left_anti")
    old = index_rows.where("channel = 'testing' and not is_debug").select(*TARGET, "name", "fullname", "sha1")
    removed = old.join(brought.select(*TARGET, "name", F.col("fullname").alias("newer"), "build_id"),
                       [*TARGET, "name"]).where("fullname <> newer")
    columns = [*TARGET, "op", "name", "fullname", "sha1", "build_id"]
    return (added.withColumn("op", F.lit("add")).select(*columns)
            .unionByName(removed.withColumn("op", F.lit("remove")).select(*columns)))


def rebuild_waves(builds: DataFrame, packages: DataFrame) -> DataFrame:
    """The latest build of every project with the ``wave`` in which to repeat it, 0 if it
    needn't be.

    A project needs another if its source package requires a name that the other's binary
    packages provide. It is stale if what it needs was built later or is stale itself.
    Projects that need each other are rebuilt together, and each wave after all that it
    needs, so that nothing is stale afterwards.
    """
    latest = cut_lineage(latest_builds(builds.where("exit_code in (0, 5)"), packages))
    # The graph operators work inside groups: here a platform and architecture.
    nodes = latest.select(F.col("platform").alias("tree"), F.lit("").alias("repo"), "arch", F.lit("").alias("channel"),
                          "project", "build_id", "started_at")
    owned = packages.join(nodes, "build_id")
    source = F.col("stage") == SRC_STAGE
    needs = owned.where(source).select(*GROUP_KEY, F.col("project").alias("src"), F.explode("requires").alias("cap"))
    gives = owned.where(~source).select(*GROUP_KEY, F.col("project").alias("dst"), F.explode("provides").alias("cap"))
    edges = cut_lineage(needs.distinct().join(gives.distinct(), [*GROUP_KEY, "cap"]).where("src <> dst")
                        .select(*GROUP_KEY, "src", "dst").distinct())
    cycles = find_cycles(edges).select(*GROUP_KEY, F.col("fullname").alias("project"), "cycle_id")
    member = cut_lineage(nodes.join(cycles, [*GROUP_KEY, "project"], "left").select(
        *GROUP_KEY, "project", "started_at", F.coalesce("cycle_id", "project").alias("group")))
    ends = [member.select(*GROUP_KEY, F.col("project").alias(end), F.col("started_at").alias(f"{end}_at"),
                          F.col("group").alias(group)) for end, group in (("src", "c"), ("dst", "d"))]
    between = cut_lineage(edges.join(ends[0], [*GROUP_KEY, "src"]).join(ends[1], [*GROUP_KEY, "dst"]).where("c <> d")
                          .groupBy(*GROUP_KEY, "c", "d").agg(F.max(F.col("dst_at") > F.col("src_at")).alias("newer")))
    waves = longest_chains(between.select(*GROUP_KEY, "c", "d"), between.where("newer").select(*GROUP_KEY, "c").distinct())
    return (member.join(waves.withColumnRenamed("c", "group"), [*GROUP_KEY, "group"], "left")
            .join(nodes.select(*GROUP_KEY, "project", "build_id"), [*GROUP_KEY, "project"])
            .select(F.col("tree").alias("platform"), "arch", "project", "build_id",
                    F.coalesce("level", F.lit(0)).cast("int").alias("wave")))


def last_good_builds(builds: DataFrame) -> DataFrame:
    """Each failed build with ``good``, the latest earlier successful build of its platform,
    architecture and address; those without one are left out.

    Builds are ordered within days and days within projects, so that a project with very
    many builds need not fit in one task.
    """
    project, when = ["platform", "arch", "url"], ["started_at", "build_id"]
    rows = builds.select(*project, *when, "commit_hash", "outcome", utc_day("started_at").alias("day")).withColumn(
        "success", F.when(F.col("outcome") == SUCCESS, F.struct(*when, "commit_hash")))
    before = lambda *order: F.max("success").over(
        Window.partitionBy(*project, *order[:-1]).orderBy(order[-1]).rowsBetween(Window.unboundedPreceding, -1))
    days = rows.groupBy(*project, "day").agg(F.max("success").alias("success")).select(
        *project, "day", before("day").alias("earlier"))
    return (rows.withColumn("at", F.struct(*when)).withColumn("today", before("day", "at"))
            .where(F.col("outcome").isin(SRPM_FAILED, RPM_FAILED, TEST_FAILED)).join(days, [*project, "day"])
            .select("build_id", "started_at", "commit_hash", F.coalesce("today", "earlier").alias("good"))
            .where("good is not null"))


def build_break_suspects(builds: DataFrame, packages: DataFrame, matched_media: DataFrame, journal: DataFrame,
                         store: DataFrame) -> DataFrame:
    """Publishes that changed what a failed build draws on since the project last built.

    Per failed build and publish: ``good_build_id``, whether both builds have the
    ``same_commit``, the number of changed files in the build's partitions between the two
    builds, and how many of them provide a name that the build's source package requires.
    """
    failed = last_good_builds(builds.withColumn("url", normalize_repo_url("git_url")))
    requires = (packages.where(F.col("stage") == SRC_STAGE).groupBy("build_id")
                .agg(F.flatten(F.collect_list("requires")).alias("requires")))
    drawn = (failed.join(requires, "build_id", "left")
             .join(matched_media.select("build_id", *PARTITION_KEY).distinct(), "build_id"))
    changes = journal_capabilities(journal, store).select(*PARTITION_KEY, "publish_id", "logged_at", "provides")
    needed = F.coalesce(F.arrays_overlap("provides", "requires"), F.lit(False))
    return (drawn.join(changes, PARTITION_KEY)
            .where((F.col("logged_at") > F.col("good.started_at")) & (F.col("logged_at") <= F.col("started_at")))
            .groupBy("build_id", "publish_id", F.col("good.build_id").alias("good_build_id"),
                     F.col("commit_hash").eqNullSafe(F.col("good.commit_hash")).alias("same_commit"))
            .agg(F.count("*").alias("n_changes"), F.count_if(needed).alias("n_required")))

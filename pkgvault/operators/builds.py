"""Build records: spec checks, outcomes, delivered packages, manifests, logs,
source overlays and URL redaction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pkgvault.functions import has_credentials, redact_credentials
from pkgvault.sources.rpm_headers import extract_headers

SRC_STAGE, BIN_STAGE = "src-rpm", "rpm"
#: Text written for a missing epoch, as the package tools print it.
NO_VALUE = "(none)"
#: Outcomes in the order they are tested, with their exit codes.
NO_SPEC, MANY_SPECS = "no_spec", "many_specs"
SRPM_FAILED, RPM_FAILED, TEST_FAILED, SUCCESS = ("srpm_failed", "rpm_failed",
                                                 "test_failed", "success")


def fingerprint(df: DataFrame, content: str = "content") -> DataFrame:
    """Add ``sha1`` (lower-case hex SHA-1 of the bytes) and ``size_bytes``."""
    return (df.withColumn("sha1", F.sha1(F.col(content)))
            .withColumn("size_bytes", F.length(F.col(content)).cast("long")))


def spec_files(project_files: DataFrame) -> DataFrame:
    """Top-level, non-hidden ``*.spec`` paths per build (distinct)."""
    path = F.col("path")
    return (project_files
            .where(path.endswith(".spec") & ~path.contains("/") & ~path.startswith("."))
            .select("build_id", "path").distinct())


def check_single_spec(builds: DataFrame, project_files: DataFrame) -> DataFrame:
    """Per build: number of spec files, the first one, and ``none`` / ``ok`` /
    ``many``. Builds without project files are kept."""
    specs = (spec_files(project_files).groupBy("build_id")
             .agg(F.count(F.lit(1)).alias("n_specs"), F.min("path").alias("spec")))
    checked = (builds.select("build_id").join(specs, "build_id", "left")
               .fillna(0, ["n_specs"]))
    verdict = (F.when(F.col("n_specs") == 0, F.lit("none"))
               .when(F.col("n_specs") == 1, F.lit("ok"))
               .otherwise(F.lit("many")))
    return checked.select("build_id", "n_specs", "spec", verdict.alias("verdict"))


def _not_zero(c: str):
    return F.col(c).isNull() | (F.col(c) != 0)


def build_outcomes(builds: DataFrame, spec_check: DataFrame) -> DataFrame:
    """Outcome, exit code and manifest flag of each build; first match wins.

    No spec or several specs, a failed (or never run) source stage or binary
    stage exit 1; a failed install test exits 5; otherwise 0. Exits 0 and 5
    deliver a manifest.
    """
    joined = builds.join(spec_check.select("build_id", "n_specs"), "build_id", "left")
    n = F.coalesce(F.col("n_specs"), F.lit(0))
    outcome = (F.when(n == 0, F.lit(NO_SPEC))
               .when(n > 1, F.lit(MANY_SPECS))
               .when(_not_zero("srpm_code"), F.lit(SRPM_FAILED))
               .when(_not_zero("rpm_code"), F.lit(RPM_FAILED))
               .when(_not_zero("test_code"), F.lit(TEST_FAILED))
               .otherwise(F.lit(SUCCESS)))
    exit_code = (F.when(F.col("outcome") == SUCCESS, F.lit(0))
                 .when(F.col("outcome") == TEST_FAILED, F.lit(5))
                 .otherwise(F.lit(1)))
    return (joined.withColumn("n_specs", n).withColumn("outcome", outcome)
            .withColumn("exit_code", exit_code)
            .withColumn("has_manifest", F.col("exit_code").isin(0, 5)))


def _is_output() -> Column:
    name = F.col("file_name")
    return (((F.col("stage") == SRC_STAGE) & name.endswith(".src.rpm"))
            | ((F.col("stage") == BIN_STAGE) & name.endswith(".rpm")
               & ~name.endswith(".src.rpm")))


def select_outputs(headers: DataFrame) -> DataFrame:
    """Packages a build delivers, from :func:`extract_headers` rows.

    The source package from the source stage and every other package from
    the binary stage (so the binary stage's copy of the source package is
    dropped); files whose header does not parse are dropped.
    """
    return headers.where(_is_output() & F.col("name").isNotNull())


def delivered_packages(artifacts: DataFrame) -> DataFrame:
    """Delivered packages with content hash and header fields, content dropped.

    Other files are left out before any content is parsed.
    """
    return select_outputs(extract_headers(artifacts.where(_is_output())))


def export_manifests(outputs: DataFrame) -> DataFrame:
    """One JSON array per build: binary packages in bytewise file-name order,
    then the source package; six string fields per package, a missing epoch
    written as ``(none)``."""
    item = F.struct(
        F.col("stage").eqNullSafe(SRC_STAGE).alias("is_src"),
        F.col("file_name").alias("fullname"),
        "sha1", "name",
        F.coalesce(F.col("epoch"), F.lit(NO_VALUE)).alias("epoch"),
        "version", "release")
    per_build = outputs.groupBy("build_id").agg(F.sort_array(F.collect_list(item)).alias("items"))
    fields = F.transform("items", lambda x: F.struct(
        x["fullname"].alias("fullname"), x["sha1"].alias("sha1"), x["name"].alias("name"),
        x["epoch"].alias("epoch"), x["version"].alias("version"),
        x["release"].alias("release")))
    return per_build.select("build_id", F.to_json(fields).alias("json"))


def collect_logs(artifacts: DataFrame) -> DataFrame:
    """Log files of both stages under names that cannot collide:
    ``src-rpm-<name>`` and ``rpm-<name>``; with their size and content."""
    logs = artifacts.where(F.col("file_name").endswith(".log"))
    return logs.select(
        "build_id",
        F.concat(F.col("stage"), F.lit("-"), F.col("file_name")).alias("log_name"),
        F.length("content").cast("long").alias("n_bytes"),
        "content")


def redact_urls(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Replace credentials in ``column`` with ``[FILTERED]`` (into ``out``),
    and flag rows whose text changed in ``has_credentials``."""
    out = out or column
    redacted = redact_credentials(column)
    return (df.withColumn("has_credentials",
                          F.coalesce(redacted != F.col(column), F.lit(False)))
            .withColumn(out, redacted))


def installed_inventory(installed: DataFrame) -> DataFrame:
    """Label each installed package as ``name-version-release.arch.``
    followed by its disttag and distepoch, ``(none)`` for missing fields."""
    def field(c):
        return F.coalesce(F.col(c), F.lit(NO_VALUE))
    label = F.concat(field("name"), F.lit("-"), field("version"), F.lit("-"),
                     field("release"), F.lit("."), field("arch"), F.lit("."),
                     field("disttag"), field("distepoch"))
    return installed.select("build_id", label.alias("label"))


def resolve_sources(project_files: DataFrame, source_refs: DataFrame,
                    store: DataFrame) -> DataFrame:
    """Project files overlaid with the sources their manifest references.

    A source replaces a checked-in file of the same path; ``resolved`` tells
    whether the store holds the source's hash.
    """
    sources = source_refs.where(F.col("path").isNotNull()).select("build_id", "path", "sha1")
    project = (project_files.select("build_id", "path", "sha1")
               .join(sources.select("build_id", "path"), ["build_id", "path"], "left_anti")
               .select("build_id", "path", "sha1", F.lit("project").alias("origin"),
                       F.lit(True).alias("resolved")))
    known = store.select("sha1").withColumn("known", F.lit(True))
    manifest = (sources.join(known, "sha1", "left")
                .select("build_id", "path", "sha1", F.lit("manifest").alias("origin"),
                        F.coalesce("known", F.lit(False)).alias("resolved")))
    return project.unionByName(manifest)


def credential_urls(builds: DataFrame, media: DataFrame) -> DataFrame:
    """Every URL of build sources (``git``) and build media (``media``)."""
    git = builds.select(F.lit("git").alias("source"), "build_id",
                        F.col("git_url").alias("url"))
    med = media.select(F.lit("media").alias("source"), "build_id", "url")
    return git.unionByName(med).where(has_credentials("url"))

"""Why builds fail and when they began to: shared causes and shifts in failure rates."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgvault.operators.audits import utc_day
from pkgvault.operators.builds import BIN_STAGE, RPM_FAILED, SRC_STAGE, SRPM_FAILED, SUCCESS
from pkgvault.session import cut_lineage, ship_package

#: What stands in a line's pattern for a word that may differ between builds.
ANY = "*"
NOT_A_LETTER = r"\P{L}"
#: Least gain in log-likelihood (times two) that makes a shift.
MIN_GAIN = 20.0


def log_patterns(artifacts: DataFrame, package_names: DataFrame) -> DataFrame:
    """Lines of build logs as patterns: ``build_id``, ``stage``, ``file_name``, ``pos``
    and ``pattern``, the line's words with a star for each that holds anything but
    letters or is one of ``package_names`` (``name``). Closing ``:``, ``,`` and ``.`` are
    not looked at. Lines without words are left out.

    Stars for numbers and paths come first, in the scan. That leaves few different lines,
    and only these are split again to look their words up among the names.
    """
    bare = lambda word: F.rtrim(word, F.lit(":,."))
    words = F.transform(F.regexp_extract_all("line", F.lit(r"\S+"), 0),
                        lambda w: F.when(bare(w).rlike(NOT_A_LETTER), F.lit(ANY)).otherwise(w))
    lines = cut_lineage(
        artifacts.where(F.col("file_name").endswith(".log"))
        .select("build_id", "stage", "file_name", F.posexplode(F.split(F.col("content").cast("string"), "\n"))
                .alias("pos", "line"))
        .select("build_id", "stage", "file_name", "pos", F.array_join(words, " ").alias("line")).where("line <> ''"))
    names = package_names.where(~F.col("name").rlike(NOT_A_LETTER)).select(F.col("name").alias("bare")).distinct()
    named = (lines.select("line").distinct()
             .select("line", F.posexplode(F.split("line", " ")).alias("at", "word")).withColumn("bare", bare(F.col("word")))
             .join(names, "bare", "left_semi").groupBy("line").agg(F.collect_set("at").alias("named")))
    masked = F.transform(F.split("line", " "),
                         lambda w, i: F.when(F.array_contains("named", i), F.lit(ANY)).otherwise(w))
    return lines.join(named, "line", "left").select(
        "build_id", "stage", "file_name", "pos",
        F.when(F.col("named").isNull(), F.col("line")).otherwise(F.array_join(masked, " ")).alias("pattern"))


def failure_signatures(outcomes: DataFrame, artifacts: DataFrame, package_names: DataFrame) -> DataFrame:
    """The cause of every build that failed in the source or binary stage, and how many
    builds share it: ``build_id``, ``stage``, ``cause`` and ``n_builds``.

    The cause is the pattern (:func:`log_patterns`) in the failed stage's logs that the
    fewest successful builds have in theirs. Ties go to patterns that other failed builds
    have too, then to the first line by file name and position. Without any line it is ''.
    """
    stage = F.when(F.col("outcome") == SRPM_FAILED, SRC_STAGE).when(F.col("outcome") == RPM_FAILED, BIN_STAGE)
    builds = outcomes.select("build_id", stage.alias("failed_stage"), (F.col("outcome") == SUCCESS).alias("good"))
    failed = builds.where("failed_stage is not null").select("build_id", F.col("failed_stage").alias("stage"))
    seen = cut_lineage(
        log_patterns(artifacts, package_names).join(builds, "build_id").where("good or stage = failed_stage")
        .groupBy("build_id", "good", "pattern").agg(F.min(F.struct("file_name", "pos")).alias("first")))
    spread = seen.groupBy("pattern").agg(F.count_if("good").alias("n_good"), F.count_if(~F.col("good")).alias("n_failed"))
    rank = F.struct("n_good", (F.col("n_failed") < 2).alias("alone"), "first")
    causes = (seen.where("not good").join(spread, "pattern")
              .groupBy("build_id").agg(F.min_by("pattern", rank).alias("cause")))
    named = failed.join(causes, "build_id", "left").select("build_id", "stage", F.coalesce("cause", F.lit("")).alias("cause"))
    sizes = named.groupBy("stage", "cause").agg(F.count("*").alias("n_builds"))
    return named.join(sizes, ["stage", "cause"]).select("build_id", "stage", "cause", "n_builds")


def stretches(n: np.ndarray, failed: np.ndarray, min_gain: float) -> list[tuple[int, int]]:
    """Cut days with ``n`` builds, ``failed`` of them failed, where the rate shifts;
    first and last position of each stretch."""
    def term(part: np.ndarray, side: np.ndarray, result: float) -> np.ndarray:
        return part * np.log(np.maximum(part, 1) * total / np.maximum(side * result, 1))

    done, parts = [], [(0, len(n))]
    while parts:
        start, end = parts.pop()
        total, bad = n[start:end].sum(), failed[start:end].sum()
        before, bad_before = n[start:end - 1].cumsum(), failed[start:end - 1].cumsum()
        after, bad_after = total - before, bad - bad_before
        gain = 2 * (term(bad_before, before, bad) + term(bad_after, after, bad)
                    + term(before - bad_before, before, total - bad) + term(after - bad_after, after, total - bad))
        if len(gain) and gain.max() >= min_gain:
            cut = start + 1 + int(np.flatnonzero(gain >= gain.max() - 1e-9)[0])
            parts += [(start, cut), (cut, end)]
        else:
            done.append((start, end - 1))
    return sorted(done)


def build_failure_shifts(outcomes: DataFrame, min_gain: float = MIN_GAIN) -> DataFrame:
    """Stretches of days in which a platform's builds failed at a steady rate.

    Days with builds are cut in two where a likelihood-ratio test tells the failure rates
    before and after apart most clearly, as long as its value reaches ``min_gain``, and
    the parts again. Spark counts the builds of each day first, so that a platform is a
    row per day, however many builds it has.
    """
    ship_package(outcomes.sparkSession)
    days = outcomes.groupBy("platform", utc_day("started_at").alias("day")).agg(
        F.count("*").alias("n"), F.count_if(F.col("exit_code") != 0).alias("failed"))

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        n, failed = days["n"].to_numpy(float), days["failed"].to_numpy(float)
        day, rows = days["day"].tolist(), []
        for a, b in stretches(n, failed, min_gain):
            builds, bad = int(n[a:b + 1].sum()), int(failed[a:b + 1].sum())
            rows.append((days["platform"].iloc[0], day[a], day[b], builds, bad, bad / builds))
        return pd.DataFrame(rows, columns=["platform", "first_day", "last_day", "n_builds", "n_failed", "failure_rate"])

    return days.groupBy("platform").applyInPandas(
        cut, "platform string, first_day date, last_day date, n_builds long, n_failed long, failure_rate double")

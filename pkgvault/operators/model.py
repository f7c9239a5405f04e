"""Predicting binary-stage failures of builds.

A logistic regression (Spark ML) over the build's platform and
architecture, the size and shape of its project, and the failure history of
its project. History comes only from training builds of earlier days, so no
score uses anything that was unknown when the build started.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pkgvault.functions import redact_credentials
from pkgvault.operators.builds import spec_files

#: Share of builds (by start time) used for training.
TRAIN_SHARE = 0.8
#: Pseudo-count pulling a project's failure rate to the global rate.
PRIOR_WEIGHT = 5.0


def build_features(builds: DataFrame, project_files: DataFrame) -> DataFrame:
    """Builds whose binary stage ran, with the label and raw features."""
    files = (project_files.groupBy("build_id")
             .agg(F.count(F.lit(1)).alias("n_files"),
                  F.sum("size_bytes").alias("project_bytes"),
                  F.max(F.col("path") == ".sources.yml").alias("has_manifest_file")))
    specs = spec_files(project_files).groupBy("build_id").agg(F.count(F.lit(1)).alias("n_specs"))
    project = F.regexp_replace(redact_credentials("git_url"), r"/$", "")
    return (builds.where(F.col("rpm_code").isNotNull())
            .join(files, "build_id", "left").join(specs, "build_id", "left")
            .select("build_id", "platform", "arch", "started_at",
                    project.alias("project"),
                    (F.col("rpm_code") != 0).cast("double").alias("label"),
                    F.log1p(F.coalesce("n_files", F.lit(0))).alias("log_files"),
                    F.log1p(F.coalesce("project_bytes", F.lit(0))).alias("log_bytes"),
                    F.coalesce("n_specs", F.lit(0)).cast("double").alias("n_specs"),
                    F.coalesce("has_manifest_file", F.lit(False)).cast("double")
                    .alias("has_sources")))


def build_failure_model(builds: DataFrame, project_files: DataFrame) -> DataFrame:
    """Per build whose binary stage ran: ``split`` (train/test), the actual
    ``failed`` flag, the predicted probability ``p_fail`` and ``predicted``."""
    data = build_features(builds, project_files).withColumn(
        "t", F.unix_micros("started_at"))
    cut = data.select(F.percentile_approx("t", TRAIN_SHARE, 10_000)).scalar()
    data = data.withColumn("split", F.when(F.col("t") <= cut, F.lit("train"))
                           .otherwise(F.lit("test")))
    train = data.where(F.col("split") == "train")
    global_rate = train.select(F.avg("label")).scalar()
    # One row per project and day, so a busy project's window stays small.
    earlier = (Window.partitionBy("project").orderBy("day")
               .rowsBetween(Window.unboundedPreceding, -1))
    known = F.col("split") == "train"
    data = data.withColumn("day", F.to_date("started_at"))
    history = (data.groupBy("project", "day")
               .agg(F.count_if(known).alias("n"), F.sum(F.when(known, F.col("label"))).alias("fail"))
               .select("project", "day", F.sum("n").over(earlier).alias("h_n"),
                       F.sum("fail").over(earlier).alias("h_fail")))
    h_n, h_fail = F.coalesce("h_n", F.lit(0)), F.coalesce("h_fail", F.lit(0.0))
    rate = (h_fail + F.lit(PRIOR_WEIGHT) * global_rate) / (h_n + F.lit(PRIOR_WEIGHT))
    data = (data.join(history, ["project", "day"], "left")
            .withColumn("project_rate", rate)
            .withColumn("log_history", F.log1p(h_n.cast("double"))))

    stages = [StringIndexer(inputCols=["platform", "arch"],
                            outputCols=["platform_i", "arch_i"], handleInvalid="keep"),
              OneHotEncoder(inputCols=["platform_i", "arch_i"],
                            outputCols=["platform_v", "arch_v"], handleInvalid="keep"),
              VectorAssembler(inputCols=["platform_v", "arch_v", "project_rate",
                                         "log_history", "log_files", "log_bytes",
                                         "n_specs", "has_sources"],
                              outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="label",
                                 regParam=0.01, maxIter=50)]
    model = Pipeline(stages=stages).fit(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    return scored.select("build_id", "split", (F.col("label") > 0).alias("failed"),
                         vector_to_array("probability")[1].alias("p_fail"),
                         (F.col("prediction") > 0).alias("predicted"))

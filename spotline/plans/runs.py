"""Load-history reports over the scheduler's attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

def _success():
    return F.col("state") == "success"


def effective_runs(load_runs: DataFrame) -> DataFrame:
    """Per delivery file: attempts, final state, the latest successful run, and whether it was retried."""
    last = F.max_by("state", F.struct("started_at", "attempt_id"))
    best = F.max_by(F.when(_success(), F.struct("run_id", "started_at")),
                    F.when(_success(), F.struct("started_at", "attempt_id")))
    out = (load_runs.groupBy("file_name")
           .agg(F.count(F.lit(1)).alias("attempts"), last.alias("final_state"), best.alias("_ok"),
                F.max(F.col("try_number") > 1).alias("retried")))
    return out.select("file_name", F.col("attempts").cast("bigint"), "final_state",
                      F.col("_ok.run_id").alias("success_run_id"), F.col("_ok.started_at").alias("success_at"),
                      F.coalesce(F.col("retried"), F.lit(False)).alias("retried"))


def failed_loads(spot: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Staged files that no attempt loaded successfully (files with no attempt included)."""
    files = spot.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
    per = (load_runs.groupBy("file_name")
           .agg(F.count(F.lit(1)).alias("attempts"), F.max(_success()).alias("_ok")))
    j = files.join(per, "file_name", "left")
    return (j.where(~F.coalesce(F.col("_ok"), F.lit(False)))
            .select("file_name", F.col("rows").cast("bigint"),
                    F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts")))


def reloaded_files(load_runs: DataFrame, spot: DataFrame) -> DataFrame:
    """Files loaded successfully two or more times, and the surplus rows an append-only load keeps."""
    ok = (load_runs.where(_success()).groupBy("file_name")
          .agg(F.count(F.lit(1)).alias("success_attempts"), F.count_distinct("run_id").alias("runs"),
               F.min("started_at").alias("first_success"), F.max("started_at").alias("last_success"))
          .where(F.col("success_attempts") >= 2))
    staged = spot.groupBy("file_name").agg(F.count(F.lit(1)).alias("staged_rows"))
    j = ok.join(staged, "file_name", "left")
    staged_rows = F.coalesce(F.col("staged_rows"), F.lit(0)).cast("bigint")
    return j.select("file_name", F.col("success_attempts").cast("bigint"), F.col("runs").cast("bigint"),
                    "first_success", "last_success", staged_rows.alias("staged_rows"),
                    (staged_rows * (F.col("success_attempts") - 1)).cast("bigint").alias("extra_rows"))

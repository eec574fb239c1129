"""Allow and block rules for URLs, applied by a sort-merge range join.

A host is keyed by its labels from last to first (``www.example.com`` gives
``com.example.www.``), so a rule's host and all its subdomains are one interval
of keys, and two intervals nest or are disjoint.  URLs and rules are sorted by
key; a single sweep keeps the stack of rules whose interval is open.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

SAMPLE_PER_RANGE = 40
#: Bounds what the driver samples and every task knows; larger ranges are sorted on disk.
MOST_RANGES = 10_000


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.substring(url, F.instr(url, "://") + 3, F.length(url))
    rest = F.when(F.instr(url, "://") > 0, rest).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), path


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to each row of ``pages``.

    ``rules`` has the columns rule (host and path, like ``example.com/en/``) and
    verdict.  A rule fits its host and all subdomains if the URL's path starts
    with the rule's.  The longest rule wins; of equally long ones the one with
    the longer host, then the smaller rule, then the smaller verdict.  Rows
    without a fitting rule get a null rule and the verdict ``otherwise``.
    Null rules are ignored; existing columns of the four names are replaced.

    The keys are cut into ranges of about equal size at quantiles of a bounded
    sample.  A busy host is cut too, by a hash of the row.  A rule goes to each
    range that its interval meets.
    """
    spark = pages.sparkSession
    host, path = url_parts(F.col(url_col))
    new = ["host", "path", "rule", "verdict"]
    keep = [f.name for f in pages.schema if f.name not in new]
    urls = pages.select(F.struct(*keep).alias("row"), host.alias("host"), path.alias("path"),
                        F.xxhash64(*keep).alias("h")).withColumn("key", host_key(F.col("host")))
    ranges = min(MOST_RANGES, max(int(spark.conf.get("spark.sql.shuffle.partitions")), urls.rdd.getNumPartitions()))
    sample = (urls.select("key", "h").orderBy(F.xxhash64("h"), "key", "h").limit(SAMPLE_PER_RANGE * ranges).toArrow())
    drawn = sorted(zip(sample.column("key").to_pylist(), sample.column("h").to_pylist()))
    cuts = [drawn[len(drawn) * k // ranges] for k in range(1, ranges)] if drawn else []

    def url_range(batches):
        for batch in batches:
            at = [bisect_right(cuts, kh) for kh in zip(batch.column("key").to_pylist(), batch.column("h").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at, pa.int32())], [*batch.schema.names, "range"])

    def rule_ranges(batches):
        for batch in batches:
            at = [list(range(bisect_left(cuts, (k,)), bisect_left(cuts, (k[:-1] + "/",)) + 1))
                  for k in batch.column("key").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at, pa.list_(pa.int32()))],
                                             [*batch.schema.names, "ranges"])

    row_type = urls.schema["row"].dataType.simpleString()
    dealt = urls.mapInArrow(url_range, f"row {row_type}, host string, path string, h bigint, key string, range int")
    slash = F.instr("rule", "/")
    rule_host = F.when(slash > 0, F.substring("rule", F.lit(1), slash - 1)).otherwise(F.col("rule"))
    rule_path = F.when(slash > 0, F.substring("rule", slash, F.length("rule"))).otherwise("")
    spread = (rules.where("rule is not null").select("rule", "verdict", rule_host.alias("host"), rule_path.alias("path"))
              .withColumn("key", host_key(F.col("host")))
              .mapInArrow(rule_ranges, "rule string, verdict string, host string, path string, key string, ranges array<int>")
              .withColumn("range", F.explode("ranges")).drop("ranges"))
    both = dealt.drop("h").unionByName(spread, allowMissingColumns=True)

    def sweep(batches):
        stack, at = [], None  # of (key, its rules as (path, rank, rule, verdict))
        for batch in batches:
            found, rows = [], []
            for i, (r, key, path, rule, verdict) in enumerate(zip(*(batch.column(c).to_pylist() for c in (
                    "range", "key", "path", "rule", "verdict")))):
                if r != at:
                    stack, at = [], r
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if rule is not None:
                    if not stack or stack[-1][0] != key:
                        stack.append((key, []))
                    stack[-1][1].append((path, (-len(rule), -len(key), rule, verdict or ""), rule, verdict))
                else:
                    fits = [x for _, own in stack for x in own if path.startswith(x[0])]
                    rows.append(i)
                    found.append(min(fits, key=lambda x: x[1])[2:] if fits else (None, otherwise))
            taken = batch.take(pa.array(rows, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [taken.column("row"), taken.column("host"), taken.column("path"),
                 pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.string())],
                ["row", *new])

    return (both.repartitionById(len(cuts) + 1, F.col("range"))
            .sortWithinPartitions("range", "key", F.col("rule").isNull())
            .select("range", "key", "row", "host", "path", "rule", "verdict")
            .mapInArrow(sweep, f"row {row_type}, host string, path string, rule string, verdict string")
            .select("row.*", *new))

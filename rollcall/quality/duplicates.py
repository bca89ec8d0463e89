"""Remove exact duplicates and resent reports, which would inflate the connection counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.session import materialize, task_count
from rollcall.sources.table import Table

DISTINCT_REPORTS_SCHEMA = f"{schemas.REPORTS_SCHEMA}, n_rows BIGINT, n_ids BIGINT"

_CONTENT_COLUMNS = ("rt", "gid", "mv", "entries")
_REPORTS_PER_TASK = 200_000

# The Bloom filter has at most 2^20 64-bit words. The low bits of a hash select the word, and
# the next four 6-bit groups select the bits to set in it.
_WORD = "moment & 1048575"
_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright(moment, {n}) & 63))" for n in (20, 26, 32, 38)
)


def distinct_reports_table(spark: SparkSession, path: str) -> Table:
    """Return the table of deduplicated reports, which loads can read in place of the raw feed."""
    return Table(spark, path, DISTINCT_REPORTS_SCHEMA)


def distinct_reports(reports: DataFrame, max_ids: int = 100_000) -> DataFrame:
    """Deduplicate reports by content, with the lowest ID, earliest arrival, and row and ID counts.

    Duplicates share the same ``moment``, a hash of time, group and server version. A pre-scan of
    those columns finds repeated hashes so that unique reports can skip the shuffle. Duplicate
    candidates are shuffled once and compared in full. Only hashes with more than ``max_ids`` rows
    need a second shuffle, which counts distinct IDs without collecting them, so a heavily resent
    report does not cause skew. Inputs of at most ``max_ids`` rows are too small to benefit from
    the pre-scan and are shuffled in full.
    """
    id_count = F.size(F.collect_set("report_id")).cast("long")
    n_reports = reports.count()
    if n_reports <= max_ids:
        return _collapse(reports, id_count)

    reports = reports.withColumn("moment", F.xxhash64("rt", "gid", "mv"))
    duplicate_hashes = materialize(
        reports.groupBy("moment").count().filter("count > 1"), "repeated-moments"
    )
    unique_reports, candidates = _split_duplicate_candidates(reports, duplicate_hashes)
    deduped_reports = unique_reports.selectExpr(
        *_CONTENT_COLUMNS,
        "report_id",
        "landed_at",
        "1L AS n_rows",
        "nvl2(report_id, 1L, 0L) AS n_ids",
    )
    hot_keys = duplicate_hashes.filter(F.col("count") > max_ids).select("moment")
    if not hot_keys.isEmpty():
        hot_keys = materialize(hot_keys, "crowded-moments")
        candidates, skewed_reports = (
            candidates.join(hot_keys, "moment", how) for how in ("anti", "semi")
        )
        deduped_reports = deduped_reports.union(
            _collapse(skewed_reports, F.count_distinct("report_id"))
        )
    # Repartition first: collecting IDs before the shuffle would sort and spill each task's input.
    n_partitions = task_count(reports.sparkSession, n_reports, _REPORTS_PER_TASK)
    deduped_candidates = _collapse(
        candidates.repartition(n_partitions, "moment"), id_count, "moment"
    )
    return deduped_reports.union(deduped_candidates.drop("moment"))


def _split_duplicate_candidates(
    reports: DataFrame, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split reports into those that definitely match none of ``hashes`` and those that may match.

    Joining to the hashes directly would shuffle every report once they are too large to broadcast.
    The Bloom filter has a bounded size, and saturation only adds false-positive candidates.
    """
    bloom_filter = hashes.groupBy(F.expr(f"{_WORD} AS word")).agg(
        F.expr(f"bit_or({_BITS}) AS bits")
    )
    bloom_filter = F.broadcast(materialize(bloom_filter, "moment-filter"))
    might_contain = F.expr(f"word = ({_WORD}) AND (bits | {_BITS}) = bits")
    reports = reports.select("moment", *_CONTENT_COLUMNS, "report_id", "landed_at")
    return reports.join(bloom_filter, might_contain, "anti"), reports.join(
        bloom_filter, might_contain, "semi"
    )


def _collapse(reports: DataFrame, n_ids: Column, *keys: str) -> DataFrame:
    return reports.groupBy(*keys, *_CONTENT_COLUMNS).agg(
        F.min("report_id").alias("report_id"),
        F.min("landed_at").alias("landed_at"),
        F.count("*").alias("n_rows"),
        n_ids.alias("n_ids"),
    )

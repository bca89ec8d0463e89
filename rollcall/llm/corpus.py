"""Corpus input tables and the settings used by the built-in jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.decontamination import Winnowing
from rollcall.llm.mixing import SourceMix
from rollcall.llm.simhash import SimHash

QUALITY_THRESHOLD = 0.7
NEAR_DUPLICATES = SimHash(shingle_words=4, max_distance=4)
BENCHMARK_WINDOWS = Winnowing(window_words=10)
MIX = SourceMix(share=1.0, max_epochs=3)
SHARDS = 40


@dataclass(frozen=True)
class Corpus:
    """A folder that stores each table as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table: ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings``."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def training_labels(self) -> DataFrame:
        """Return the quality classifier's training labels, excluding the holdout set."""
        return self.table("labels").filter(~is_quality_holdout())


def is_quality_holdout() -> Column:
    """Return whether a document is in the 25% held out from quality classifier training."""
    return _in_fold(2, of=4)


def is_language_model_holdout() -> Column:
    """Return whether a document is in the 20% held out from language model training."""
    return _in_fold(1, of=5)


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


def assign_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to the sources in code point order, with nulls last."""
    # The unpartitioned window only processes one row per source.
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    return docs.select("source").distinct().withColumn("weight", (rank - 1) % 3 + 1)

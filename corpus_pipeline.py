"""Build a sharded training dataset from raw documents.

The pipeline filters out low-quality documents, removes near duplicates, and drops documents that
overlap the benchmark. The remaining documents are resampled to the target source weights and
sharded. Each stage is materialized to shared storage before the next reads it, so executor loss
never causes an earlier stage to be recomputed.

Every stage processes the full text, treats null text as empty, accepts null and duplicate ids, and
returns empty output for empty input. Extra columns are preserved unless the last stage adds a
column with the same name.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollcall.llm.corpus import (
    BENCHMARK_WINDOWS,
    MIX,
    NEAR_DUPLICATES,
    QUALITY_THRESHOLD,
    SHARDS,
    Corpus,
    assign_cyclic_weights,
)
from rollcall.llm.quality import fit_quality_model
from rollcall.llm.sharding import ShardTree
from rollcall.session import build_session, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter ``docs`` with a quality classifier trained on its labelled rows.

    Null text is scored as empty text, and duplicate rows are all kept or all dropped.
    """
    model = fit_quality_model(docs, Corpus(spark, sf_dir).training_labels())
    return model.accepted(docs, QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate cluster. Texts with no words form one cluster."""
    return NEAR_DUPLICATES.deduplicate(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a text window with the benchmark. Texts with no words are kept."""
    return BENCHMARK_WINDOWS.decontaminate(
        docs, Corpus(spark, sf_dir).table("benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target weight, using a row up to three times."""
    return MIX.apply(docs, assign_cyclic_weights(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign rows to shards by id, including null ids, with a distinct slot for each duplicate."""
    return ShardTree.even(SHARDS).lay_out(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Extra columns are preserved, and empty input produces empty output.
    """
    docs = Corpus(spark, sf_dir).table("documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the pipeline and write Parquet output partitioned by shard and sorted by slot."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, help="new Parquet folder")
    args = parser.parse_args(argv)
    sorted_docs = run(spark or build_session(), args.data).orderBy("shard", "slot")
    sorted_docs.write.partitionBy("shard").parquet(args.output)


if __name__ == "__main__":
    main()

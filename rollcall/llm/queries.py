"""Queries that run each corpus operator on a full dataset table and return row-level results."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.context_mixing import ContextMixer
from rollcall.llm.corpus import (
    BENCHMARK_WINDOWS,
    MIX,
    NEAR_DUPLICATES,
    QUALITY_THRESHOLD,
    SHARDS,
    Corpus,
    assign_cyclic_weights,
    is_language_model_holdout,
    is_quality_holdout,
)
from rollcall.llm.frames import ROW_KEY, null_safe_join, text_bytes
from rollcall.llm.quality import fit_quality_model
from rollcall.llm.sharding import ShardTree
from rollcall.llm.token_ids import Encoding
from rollcall.llm.token_store import TokenStore
from rollcall.llm.top_k import ThresholdSearch, quantize
from rollcall.llm.unigram import UnigramModel
from rollcall.llm.url_filter import (
    ALLOW,
    BLOCK,
    RuleMiner,
    classify_urls,
    match_listed_rules,
    extract_url_part,
)
from rollcall.llm.warc import WebArchive
from rollcall.session import work_folder

RECORD_OVERHEAD_BYTES = 16
LISTED_URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate component."""
    components = NEAR_DUPLICATES.components(Corpus(spark, sf_dir).table("documents"))
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return components.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 75% of the labels."""
    corpus = Corpus(spark, sf_dir)
    docs = corpus.table("documents").select("doc_id", "text")
    scored = fit_quality_model(docs, corpus.training_labels()).score(docs)
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_quality_holdout().alias("held_out"), "score", predicted
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read them back through the URL index and return each record's metadata."""
    pages = Corpus(spark, sf_dir).table("pages")
    archive = WebArchive(spark, work_folder(spark, "web-archive"))
    archive.write(pages, captured_at=datetime.now(UTC), min_revisit_bytes=100)
    return archive.fetch(pages).select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's overlapping words and matched benchmark items, using 10-word windows."""
    corpus = Corpus(spark, sf_dir)
    return BENCHMARK_WINDOWS.overlaps(
        corpus.table("documents"), corpus.table("benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def shard_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its assignment if one more shard were added."""
    docs = Corpus(spark, sf_dir).table("documents")
    records = docs.select(
        "doc_id",
        (F.octet_length(text_bytes()).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    resharded = (
        ShardTree.even(SHARDS + 1)
        .place(records)
        .withColumnRenamed("shard", "grown_shard")
    )
    layout = ShardTree.even(SHARDS).lay_out(resharded)
    return layout.select(
        *records.columns, "shard", "slot", "grown_shard", "region", "rack"
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th embedding by quantized inner product."""
    vectors = quantize(Corpus(spark, sf_dir).table("embeddings"), scale=256)
    return ThresholdSearch(k=5).search(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page using the listed rules, falling back to mined rules.

    Rules are mined from URLs that match a listed rule or whose path ends in a labelled document's
    id. The latter count as blocked if the document is toxic or low quality.
    """
    corpus = Corpus(spark, sf_dir)
    pages = corpus.table("pages").select("page_id", "url")
    rules = F.array(*(F.struct(*map(F.lit, rule)) for rule in LISTED_URL_RULES))
    listed_rules = spark.tvf.inline(rules).toDF("host", "path", "verdict")
    doc_id = F.regexp_extract(extract_url_part("path"), r"/(\d+)\D*$", 1).try_cast(
        "long"
    )
    labels = corpus.table("labels").selectExpr(
        "doc_id", "quality = 0 OR toxic = 1 AS blocked"
    )
    label_matches = pages.withColumn("doc_id", doc_id).join(labels, "doc_id")
    rule_matches = match_listed_rules(pages, listed_rules).withColumn(
        "blocked", F.col("verdict") == BLOCK
    )
    examples = label_matches.select("url", "blocked").union(
        rule_matches.select("url", "blocked")
    )
    mined_rules = RuleMiner().mine(
        examples.groupBy("url").agg(F.some("blocked").alias("blocked"))
    )
    classified = classify_urls(pages, listed_rules, mined_rules)
    return classified.select("page_id", "host", "path", "rule", "verdict", "mined_rule")


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token ids, read them back and return offsets, lengths and checksums."""
    encoding = Encoding.load("word_bpe_49k.json", end_id=1, by_word=True)
    store = TokenStore(spark, work_folder(spark, "tokens"))
    store.write(Corpus(spark, sf_dir).table("documents"), encoding)
    return store.read().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count sampled from each document with source weights 1, 2, 3, 1, ..."""
    docs = Corpus(spark, sf_dir).table("documents")
    return MIX.plan(docs, assign_cyclic_weights(docs)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under context mixing and a unigram baseline."""
    docs = Corpus(spark, sf_dir).table("documents")
    train_docs = docs.filter(~is_language_model_holdout())
    unigram_model = UnigramModel.fit(train_docs)
    mixer_scores = ContextMixer.fit(train_docs).score(docs)
    return null_safe_join(
        mixer_scores, unigram_model.score(docs), ROW_KEY, "inner"
    ).select(
        "doc_id",
        is_language_model_holdout().alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(unigram_model.tokens).cast("long").alias("train_tokens"),
        F.col("log10_probability").alias("base_score"),
        (-F.col("bits") * F.log10(F.lit(2))).alias("score"),
        "bits_per_byte",
    )

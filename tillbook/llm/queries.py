"""Queries that apply each corpus operator to a full table in ``data_dir`` with production settings."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_union,
    col,
    crc32,
    log1p,
    lower,
    lpad,
    sort_array,
)

from tillbook.llm import (
    boilerplate,
    mixing,
    packing,
    pii,
    quality,
    simhash,
    tokens,
    url_filter,
    warc_packages,
)
from tillbook.llm.columns import word_count
from tillbook.llm.license_rules import BASE_RULES, RULES
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.neighbours import nearest_neighbours
from tillbook.llm.text_statistics import with_text_statistics
from tillbook.llm.url_filter import ALLOW, BLOCK, UrlRule
from tillbook.session import materialize, new_scratch_path

SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_COPIES = 2
MIN_QUALITY = 0.5
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
QUERY_EVERY, NEIGHBOURS = 20, 20

# Pages have no timestamp, so their records use the delivery date. No job reads the system clock.
CRAWL_TIME = datetime(2026, 7, 8)

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
SUSPECT_HOST_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "warez",
    "xxx",
)

# The secret for generating surrogates is read from this Spark config. The default is public and for trial runs only.
SURROGATE_KEY_SETTING = "spark.tillbook.surrogate.secret"
TRIAL_SURROGATE_KEY = "trial"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint, with the smallest id and the size of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and confidence score. Also report the match count and positions for the
    three most common phrases, whose labels are retained even when a better detection overlaps them.
    """
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    base_rule_ids = [RULES.index(rule) for rule in BASE_RULES]
    base_labels = array_distinct("base.label")
    return scanned.withColumn(
        "base", F.filter("detections", lambda match: match["rule"].isin(base_rule_ids))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        array_join(sort_array(base_labels), ",").alias("base_labels"),
        array_join(sort_array(array_union(base_labels, "labels")), ",").alias("labels"),
        "score",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to the shared directory as ZIP-packaged WARC files, then read back each record's metadata."""
    pages = read_table(spark, data_dir, "pages")
    packages = warc_packages.write_packages(
        pages, new_scratch_path(spark, "archives"), CRAWL_TIME
    )
    records = warc_packages.read_records(warc_packages.read_index(packages))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "error",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict with the matching rule or, if none, its host's trust/distrust scores."""
    pages = read_table(spark, data_dir, "pages")
    verdicts = url_filter.filter_urls(
        pages, URL_RULES, url_filter.find_hosts_by_keywords(pages, SUSPECT_HOST_WORDS)
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every 20th embedding, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs`` as in ``packed_pieces``. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokens.tokenize_into_pieces(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    num_sampled = (col("size") * col("copies")).alias("taken")
    return mix_documents(sizes, "size").select(
        "doc_id", "size", "source_size", "target", num_sampled, "source", "copies"
    )


def mix_documents(docs: DataFrame, size_column: str) -> DataFrame:
    """Apply ``mix_sources`` with the production weights. Within a source, the odds of an extra copy grow with the
    logarithm of a document's size, so fragments are upsampled less often than full articles.
    """
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    size = col(size_column)
    return mixing.mix_sources(
        docs, weights, size, MIX_BUDGET, MAX_COPIES, preference=log1p(size)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score (0 to 1), predicted label, and whether its true label was held out."""
    docs = read_table(spark, data_dir, "documents")
    scores = docs.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        learned_quality(docs, data_dir).alias("score"),
    )
    return scores.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def learned_quality(docs: DataFrame, data_dir: str) -> Column:
    """Fit a quality model on ``docs``, excluding held-out labels, and return a column that scores ``text``."""
    labels = read_table(docs.sparkSession, data_dir, "labels").filter(~_is_held_out())
    return quality.quality_score("text", quality.fit_line_model(docs, labels))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, plus the replacement count and positions."""
    docs = pii.replace_personal_data(
        read_table(spark, data_dir, "documents"), get_surrogate_key(spark)
    )
    return docs.select(
        "doc_id",
        "text",
        F.size("surrogates").cast("long").alias("n_replaced"),
        "surrogates",
    )


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's secret key for generating PII surrogates."""
    return spark.conf.get(SURROGATE_KEY_SETTING, TRIAL_SURROGATE_KEY).encode()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filters: minimum length, maximum
    repetition, and enough remaining content after per-source boilerplate removal."""
    docs_with_stats = with_text_statistics(read_table(spark, data_dir, "documents"))
    num_words = col("n_words")
    base_failed = (num_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * num_words
    )
    return boilerplate.remove_boilerplate(docs_with_stats).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & ~col("depleted")).alias("kept"),
        *("removed_lines", "removed_words"),
    )

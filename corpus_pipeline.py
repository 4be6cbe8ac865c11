"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the full output
of the previous stage. All stages except the last preserve the input columns, including any extra ones. Null ids and
sources are passed through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from tillbook.llm import mixing, pii, queries, simhash
from tillbook.llm.columns import word_count
from tillbook.session import new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the line quality classifier, including those with null text or no words."""
    return docs.filter(queries.learned_quality(docs, sf_dir) >= queries.MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows and identical or near-identical texts, keeping the lowest-id row of each group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values, keeping every row and updating ``n_chars`` where the text changes."""
    masked_df = pii.replace_personal_data(
        _select_with_row_struct(docs, "doc_id", "text"),
        queries.get_surrogate_key(spark),
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return masked_df.select(
        when(size("surrogates") > 0, row).otherwise(col("row")).alias("row")
    ).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count. Upsampled copies keep their id."""
    sized_df = _select_with_row_struct(
        docs, "doc_id", "source", word_count("text").alias("size")
    )
    return mixing.explode_copies(queries.mix_documents(sized_df, "size")).select(
        "row.*"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and assign each piece a position in a training sequence."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", replace_personal_data),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output in the shared scratch directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def _select_with_row_struct(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` plus a ``row`` struct of the full input row, so operator outputs cannot overwrite it."""
    return docs.select(*columns, struct("*").alias("row"))

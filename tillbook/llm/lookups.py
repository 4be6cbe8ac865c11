"""Join per-key lookup tables to a DataFrame, salting hot keys to handle skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillbook.llm.columns import unique_column_names
from tillbook.session import materialize


def salted_lookup_join(
    df: DataFrame, key: Column, lookup_df: DataFrame, salt_by: Column
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which has one row per ``key``. Added columns are null for unmatched keys.

    The lookup table is materialized first, so Spark broadcasts it if its measured size allows and no text is
    shuffled. Otherwise the join may be skewed; the ``key_rows`` column of ``lookup_df`` gives each key's row count in
    ``df``. A key with more than a quarter of an average shuffle partition's rows is salted by a hash of ``salt_by``
    into buckets of that size. There are fewer than four such hot keys per shuffle partition, which bounds the size
    of the hot key list that is broadcast.
    """
    lookup_df = materialize(lookup_df)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_size = (lookup_df.agg(F.sum("key_rows")).first()[0] or 0) // (
        4 * num_partitions
    ) + 1
    num_buckets = greatest(ceil(col("key_rows") / bucket_size), lit(1))
    join_key, buckets, salt, values = unique_column_names(
        df, "key", "parts", "salt", "found"
    )

    hot_keys = lookup_df.filter(num_buckets > 1).select(
        col("key").alias(join_key), num_buckets.alias(buckets)
    )
    with_buckets = df.withColumn(join_key, key).join(
        broadcast(hot_keys), join_key, "left"
    )
    # Hash the input partition id too, so that even exact duplicate rows are spread across buckets.
    salt_hash = xxhash64(salt_by, spark_partition_id())
    salted = with_buckets.withColumn(salt, pmod(salt_hash, coalesce(buckets, lit(1))))

    value_cols = [name for name in lookup_df.columns if name not in ("key", "key_rows")]
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    replicated_lookup = lookup_df.select("key", all_salts, struct(*value_cols)).toDF(
        join_key, salt, values
    )
    joined = salted.join(replicated_lookup, [join_key, salt], "left")
    return joined.withColumns({name: col(values)[name] for name in value_cols}).drop(
        join_key, buckets, salt, values
    )

"""Entity resolution for customer accounts that may belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    lower,
    trim,
    when,
)

from tillbook.functions.text import empty_as_null, is_valid_email
from tillbook.operators.graphs import connected_components
from tillbook.session import materialize


def link_customer_accounts(customers: DataFrame) -> DataFrame:
    """Return ``customer_id, group_id, group_size`` for every account. ``group_id`` is the group's smallest customer ID.

    Accounts match on a valid email, or on name and registration date, ignoring case and surrounding spaces. Matches
    are transitive. Each account is linked only to the smallest ID with the same match key, so a placeholder address
    shared by a million accounts produces a million edges instead of half a trillion.
    """
    email, name = (lower(trim(column)) for column in ("email", "customer_name"))
    email_key = when(is_valid_email(email), concat(lit("email "), email))
    name_key = concat(
        col("registration_date").cast("string"), lit(" "), empty_as_null(name)
    )
    match_keys = materialize(
        customers.select(
            "customer_id", explode(array(email_key, name_key)).alias("clue")
        ).dropna()
    )
    key_stats = match_keys.groupBy("clue").agg(
        F.min("customer_id").alias("anchor"), count("*").alias("accounts")
    )
    edges = match_keys.join(
        materialize(key_stats.filter(col("accounts") > 1)), "clue"
    ).select("customer_id", "anchor")
    components = connected_components(edges).withColumnRenamed("node", "customer_id")
    return customers.join(components, "customer_id", "left").select(
        "customer_id",
        coalesce("group_id", "customer_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )

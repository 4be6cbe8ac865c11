"""Pseudonymise PII across a corpus with consistent surrogates, keeping the text natural for training."""

from __future__ import annotations

from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    make_valid_utf8,
    min_by,
    size,
    struct,
    xxhash64,
)

from tillbook.llm.columns import empty_if_null, unique_column_names
from tillbook.llm.lookups import salted_lookup_join
from tillbook.llm.pii_detection import Entity, find_mentions
from tillbook.llm.surrogates import (
    ATTEMPTS_PER_SHAPE,
    generate_surrogate,
    match_mention_format,
)
from tillbook.session import materialize

_ENTITY_TYPE = pa.struct([(field, pa.string()) for field in Entity._fields])
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)
_REWRITE_RESULT_TYPE = pa.struct(
    [("text", pa.string()), ("spans", pa.list_(_SPAN_TYPE))]
)


def replace_personal_data(
    docs: DataFrame, key: bytes, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Pseudonymise each row's text and add ``surrogates``: the ``kind``, ``start`` and ``end`` of each replacement.

    Names, email and IP addresses, phone, card, account and social security numbers, and credentials are replaced.
    Each entity maps to one unique surrogate across all documents and spellings, and no surrogate equals a value
    detected in the corpus. Keep ``key`` secret: anyone who has it can verify a guessed original value. Detected values
    are also written to the checkpoint directory, which needs the same protection as the corpus.

    Text without PII, including null or empty text, is unchanged. Duplicate rows are rewritten identically. Most
    surrogates are derived from the key without a lookup; only those regenerated after a collision are joined to the
    documents that need them.
    """

    @arrow_udf("array<struct<kind string, value string, gender string>>")
    def extract_entities(texts: pa.Array) -> pa.Array:
        entity_sets = (
            {mention.entity for mention in find_mentions(text.as_py())}
            for text in texts
        )
        return pa.array(
            [[tuple(entity) for entity in entities] for entities in entity_sets],
            pa.list_(_ENTITY_TYPE),
        )

    @arrow_udf("text string, spans array<struct<kind string, start int, end int>>")
    def pseudonymise(texts: pa.Array, overrides: pa.Array) -> pa.Array:
        return pa.array(
            [
                _pseudonymise_text(text.as_py(), doc_overrides.as_py(), key)
                for text, doc_overrides in zip(texts, overrides)
            ],
            _REWRITE_RESULT_TYPE,
        )

    text = make_valid_utf8(empty_if_null(text_column))
    # Hash collisions are harmless: the colliding documents just receive overrides they do not use.
    doc_hash = xxhash64(text)
    detected = docs.select(
        doc_hash.alias("document"), extract_entities(text).alias("entities")
    )
    detected = materialize(detected).filter(size("entities") > 0)
    mentions = (
        detected.select("document", explode("entities").alias("entity"))
        .groupBy("document", "entity")
        .count()
    )
    doc_counts = materialize(
        mentions.groupBy("entity").agg(F.count("*").alias("key_rows"))
    )

    overrides = (
        assign_surrogates(doc_counts.select("entity"), key)
        .filter(col("attempt") > 0)
        .join(doc_counts, "entity")
    )
    overrides_by_entity = overrides.select(
        col("entity").alias("key"), "key_rows", "surrogate"
    )
    overrides_column, result_column = unique_column_names(docs, "exceptions", "result")
    overrides_by_doc = (
        salted_lookup_join(
            mentions, col("entity"), overrides_by_entity, col("document")
        )
        .dropna(subset="surrogate")
        .groupBy(col("document").alias("key"))
        .agg(
            F.max("count").alias("key_rows"),
            collect_list(struct("entity", "surrogate")).alias(overrides_column),
        )
    )
    rewritten = salted_lookup_join(
        docs, doc_hash, overrides_by_doc, col(id_column)
    ).withColumn(result_column, pseudonymise(text, overrides_column))
    columns = {
        text_column: coalesce(col(result_column)["text"], text_column),
        "surrogates": col(result_column)["spans"],
    }
    return rewritten.withColumns(columns).drop(overrides_column, result_column)


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Return ``entity, attempt, surrogate`` for materialized, distinct entities. Within each kind, surrogates are
    unique and never equal a real value.

    Each entity starts with its first candidate. A candidate is rejected if it is a real value or already assigned,
    and collisions go to the smallest (attempt, entity). The rest retry with longer and longer formats until assigned.
    """

    @arrow_udf("string")
    def generate_candidate(entity: pa.Array, attempt: pa.Array) -> pa.Array:
        pairs = zip(entity.to_pylist(), attempt.to_pylist())
        return pa.array(
            [
                generate_surrogate(key, Entity(**fields), number)
                for fields, number in pairs
            ],
            pa.string(),
        )

    reserved = entities.select("entity.kind", col("entity.value").alias("surrogate"))
    pending, assigned, attempts = entities, None, [0]
    for num_shapes in count(1):
        candidates = pending.withColumn("attempt", explode(lit(attempts)))
        candidates = candidates.select(
            "*",
            "entity.kind",
            generate_candidate("entity", "attempt").alias("surrogate"),
        )
        deduplicated = candidates.groupBy("kind", "surrogate").agg(
            F.min(struct("attempt", "entity")).alias("claim")
        )
        available = deduplicated.join(
            reserved, ["kind", "surrogate"], "left_anti"
        ).select("claim.*", "surrogate")
        earliest_attempt = F.min("attempt").alias("attempt"), min_by(
            "surrogate", "attempt"
        ).alias("surrogate")
        newly_assigned = materialize(available.groupBy("entity").agg(*earliest_attempt))
        assigned = (
            newly_assigned if assigned is None else assigned.union(newly_assigned)
        )
        pending = materialize(pending.join(newly_assigned, "entity", "left_anti"))
        if pending.isEmpty():
            return assigned
        reserved = reserved.union(newly_assigned.select("entity.kind", "surrogate"))
        attempts = list(range(attempts[-1] + 1, num_shapes * ATTEMPTS_PER_SHAPE))


def _pseudonymise_text(text: str, overrides: list[dict] | None, key: bytes) -> dict:
    """Return the rewritten ``text`` (null if unchanged) and the ``spans`` of its surrogates in code points."""
    surrogates = {Entity(**row["entity"]): row["surrogate"] for row in overrides or ()}
    segments, spans, cursor, shift = [], [], 0, 0
    for start, end, entity in find_mentions(text):
        if entity not in surrogates:
            surrogates[entity] = generate_surrogate(key, entity)
        replacement = match_mention_format(
            text[start:end], entity.kind, surrogates[entity]
        )
        segments += [text[cursor:start], replacement]
        spans.append((entity.kind, start + shift, start + shift + len(replacement)))
        cursor = end
        shift = shift + len(replacement) - (end - start)
    return {
        "text": "".join([*segments, text[cursor:]]) if spans else None,
        "spans": spans,
    }

"""Tokenize documents and split their token ids into pieces of bounded length."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from itertools import batched
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillbook.llm.columns import empty_if_null
from tillbook.llm.word_memory import WordCache, compute_word_keys

# Batch sizes: texts per encoder call, and uncached words per tokenizer call.
_STEP, _CALL_WORDS = 512, 256

_PUNCTUATION = b".,;:!?"
_VISIBLE, _LETTER, _MARK, _MAYBE_SPACE = range(4)
_BYTE_KINDS = np.full(256, _VISIBLE, np.uint8)
_BYTE_KINDS[list(ascii_letters.encode())] = _LETTER
_BYTE_KINDS[list(_PUNCTUATION)] = _MARK
# Leading bytes of all UTF-8 whitespace characters.
_BYTE_KINDS[[*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = _MAYBE_SPACE


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    eos_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return a row per piece: document id, ``piece`` (0-based), ``start``, ``length``, ``ids`` (little-endian uint32).

    Each text is tokenized in full without adding special tokens, then ``eos_id`` is appended. Null or empty text yields
    only ``eos_id``. Only documents longer than ``max_tokens`` are split, and only the first piece may be shorter than
    that. Duplicate rows and rows with null ids are processed like any other document. ``tokenizer_file`` is read once
    on the driver and broadcast; its size is proportional to the vocabulary.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoder_cls = (
        CachingWordEncoder if CachingWordEncoder.suits(tokenizer) else TextEncoder
    )
    broadcast_state = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer})

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = encoder_cls(
                broadcast_state.value["tokenizer"]
            )
        encoder = broadcast_state.value["encoder"]
        for batch in (
            input_batch.slice(i, _STEP)
            for input_batch in batches
            for i in range(0, len(input_batch), _STEP)
        ):
            ids, ends = encoder.encode(batch["text"])
            yield _build_pieces_batch(
                batch["id"],
                np.insert(ids, ends, eos_id),
                np.diff(ends, prepend=0) + 1,
                max_tokens,
            )

    texts = docs.select(
        col(id_column).alias("id"),
        make_valid_utf8(empty_if_null(text_column)).alias("text"),
    )
    schema = f"id {texts.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    return texts.mapInArrow(tokenize_partition, schema).withColumnRenamed(
        "id", id_column
    )


def _build_pieces_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_tokens)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_index = (
        np.arange(len(doc_index)) - (piece_counts.cumsum() - piece_counts)[doc_index]
    )
    stop = (
        doc_lengths[doc_index]
        - (piece_counts[doc_index] - 1 - piece_index) * max_tokens
    )
    start = np.maximum(stop - max_tokens, 0)
    offsets = pa.array(4 * np.append(0, (stop - start).cumsum()), pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(ids.astype("<u4", copy=False))]
    packed_ids = pa.Array.from_buffers(pa.binary(), len(doc_index), buffers)
    columns = [
        doc_ids.take(doc_index),
        pa.array(piece_index, pa.int32()),
        start,
        stop - start,
        packed_ids,
    ]
    return pa.record_batch(columns, ["id", "piece", "start", "length", "ids"])


class TextEncoder:
    """Tokenizes whole texts with any tokenizer."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text."""
        return _unpack_token_ids(
            pa.array(map(self._packed_ids, texts.to_pylist()), pa.large_binary())
        )

    def _packed_ids(self, text: str) -> bytes:
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return array("I", encoding.ids).tobytes()


class CachingWordEncoder:
    """Produces the same ids as ``TextEncoder`` several times faster by tokenizing only distinct, uncached words."""

    def __init__(self, tokenizer: Tokenizer, slot_bits: int = 20) -> None:
        vocabulary = tokenizer.get_vocab()
        self.tokenizer = tokenizer
        self.memory = WordCache(max(vocabulary.values()), slot_bits)
        # Byte-level tokens use one character per byte; only added tokens are stored as plain text.
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            self.token_bytes[token_id] = len(token.content.encode())

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        """Return whether the tokenizer is a lossless byte-level BPE that splits at every ``_word_starts`` boundary."""
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        return (
            config["normalizer"] is None
            and model["type"] == "BPE"
            and not (
                model["dropout"]
                or model["continuing_subword_prefix"]
                or model["end_of_word_suffix"]
            )
            and model["vocab"].keys() >= set(ByteLevel.alphabet())
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer["use_regex"]
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
            and not any(
                set(token["content"].encode()) & set(b" \n" + _PUNCTUATION)
                for token in added_tokens
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text."""
        data, text_offsets = _get_data_and_offsets(texts)
        word_offsets = _word_starts(data, text_offsets)
        dict_encoded = _binary_array(data, word_offsets).dictionary_encode()
        ids, ends = _unpack_token_ids(
            self._packed_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return ids, np.append(0, ends)[word_offsets.searchsorted(text_offsets[1:])]

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        keys = compute_word_keys(*_get_data_and_offsets(words))
        cached_ids, counts = self.memory.recall(keys)
        is_cache_miss = counts == 0
        new_ids, counts[is_cache_miss] = self._tokenize(words.filter(is_cache_miss))
        self.memory.remember(keys[is_cache_miss], new_ids, counts[is_cache_miss])
        ids = np.empty(counts.sum(), np.uint32)
        is_new = is_cache_miss.repeat(counts)
        ids[is_new], ids[~is_new] = new_ids, cached_ids
        return _binary_array(ids, 4 * np.append(0, counts.cumsum()))

    def _tokenize(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per word, derived from token byte lengths."""
        ids = array("I")
        for batch in batched(
            words.cast(pa.large_string()).to_numpy(zero_copy_only=False), _CALL_WORDS
        ):
            (encoding,) = self.tokenizer.encode_batch_fast(
                [list(batch)], is_pretokenized=True, add_special_tokens=False
            )
            ids.fromlist(encoding.ids)
        ids = np.frombuffer(ids, np.uint32)
        return ids, np.diff(
            self.token_bytes[ids]
            .cumsum()
            .searchsorted(_get_data_and_offsets(words)[1], "right")
        )


def _binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array whose values are the bytes between consecutive ``offsets``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _get_data_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the values' concatenated bytes, and their offsets from 0 to the total length."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _unpack_token_ids(packed_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = _get_data_and_offsets(packed_ids)
    return data.view(np.uint32), offsets[1:] // 4


def _word_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of guaranteed token boundaries in UTF-8 text, including ``text_offsets``.

    Boundaries occur before a space that precedes a visible character, between a letter and punctuation, and on both
    sides of a newline between punctuation and a visible character.
    """
    kinds = _BYTE_KINDS[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & (kinds[1:] != _MAYBE_SPACE)
    is_boundary[1:-1] |= (kinds[:-1] == _LETTER) & (kinds[1:] == _MARK)
    newlines = np.flatnonzero(data[1:-1] == ord("\n")) + 1
    newlines = newlines[
        (kinds[newlines - 1] == _MARK) & (kinds[newlines + 1] != _MAYBE_SPACE)
    ]
    is_boundary[newlines] = is_boundary[newlines + 1] = is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)

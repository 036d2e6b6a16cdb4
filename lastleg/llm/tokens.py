"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from lastleg.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    parent_indices,
    concat_ranges,
    iter_slice_bounds,
    iter_text_slices,
)
from lastleg.llm.tasks import add_library_to_worker_path, sanitize_text
from lastleg.llm.words import WordCache, split_words

TOKEN_ID_DTYPE = np.dtype("<u4")

_CHARACTERS_PER_CALL = 20_000
_SPACING_PROBE = " One  word,\tthen\n\nanother 1 2 's .\r\n"


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, eos_token_id: int, max_tokens: int
) -> DataFrame:
    """Return one row per piece with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32).

    ``eos_token_id`` is appended to each document, so null or empty text produces one token. Only documents longer than
    ``max_tokens`` are split, into full-length pieces and a remainder. Every row is treated as a document, even if its
    id is null or duplicated. Other columns are ignored. The tokenizer's JSON file is read on the driver and broadcast
    to the executors.
    """
    spark = documents.sparkSession
    add_library_to_worker_path(spark)
    broadcast_encoder = spark.sparkContext.broadcast(
        _CachedEncoder(Path(tokenizer_path).read_text("utf-8"))
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                ids, offsets = broadcast_encoder.value.encode(batch["text"][row_slice])
                token_counts = np.diff(offsets) + 1
                piece_counts = -(-token_counts // max_tokens)
                doc_indices = parent_indices(piece_counts)
                piece_indices = concat_ranges(0, piece_counts)
                lengths = np.minimum(
                    token_counts[doc_indices] - piece_indices * max_tokens, max_tokens
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": piece_indices * max_tokens,
                        "length": lengths,
                        "ids": to_binary_array(
                            np.insert(ids, offsets[1:], eos_token_id),
                            lengths_to_offsets(lengths),
                        ),
                    }
                )

    texts = documents.select(
        col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


class _CachedEncoder:
    """A tokenizer that is loaded once per worker. If it discards whitespace, encodings are cached per distinct word."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, with per-text offsets."""
        if not self._drops_white_space:
            encoded = [
                np.array(self._ids(text), TOKEN_ID_DTYPE) for text in texts.to_pylist()
            ]
            return np.concatenate(encoded), lengths_to_offsets(
                [len(ids) for ids in encoded]
            )
        words = split_words(texts)
        ids, word_offsets = from_binary_array(
            self._memo(words.distinct).take(words.codes), TOKEN_ID_DTYPE
        )
        return ids, word_offsets[words.bounds]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _drops_white_space(self) -> bool:
        return self._ids(_SPACING_PROBE) == [
            token for word in _SPACING_PROBE.split() for token in self._ids(word)
        ]

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_words)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[str]) -> list[bytes]:
        encoded = []
        for start, end in iter_slice_bounds(
            [len(word) for word in words], _CHARACTERS_PER_CALL
        ):
            encoding = self._tokenizer.encode(
                words[start:end], is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(end - start + 1))
            encoded.extend(
                to_binary_array(
                    np.array(encoding.ids, TOKEN_ID_DTYPE), offsets
                ).to_numpy(zero_copy_only=False)
            )
        return encoded

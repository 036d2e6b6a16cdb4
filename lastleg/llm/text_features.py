"""Sparse text features built by hashing terms and their stems."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from lastleg.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    parent_indices,
    concat_ranges,
    run_offsets,
    mix_hash64,
)
from lastleg.llm.ordinal import SparseRows
from lastleg.llm.words import split_terms, split_words

FEATURE_BITS = 24
# Term prefixes of these byte lengths are used as stems, which let the model generalise to unseen inflections.
STEM_BYTES = range(3, 13)

_TYPICAL_WORDS = 200
_ADDED_WORDS = 20


def extract_text_features(
    texts: pa.Array, selected_features: np.ndarray | None = None
) -> SparseRows:
    """Return one sparse row per text. Columns are feature ids, or indices into ``selected_features`` if given.

    Each value is the feature count divided by the square root of the text's relative length. This gives an isolated
    word little weight in a long text without diluting a toxic passage too much.
    """
    words = split_words(texts)
    terms = split_terms(words.distinct)
    term_features = _term_feature_ids(terms.distinct)
    if selected_features is not None:
        term_features = (
            pc.index_in(term_features.ravel(), pa.array(selected_features, pa.int32()))
            .fill_null(-1)
            .to_numpy()
            .reshape(term_features.shape)
        )

    features = term_features[term_features >= 0]
    offsets = lengths_to_offsets((term_features >= 0).sum(axis=1))
    for tokens in (terms, words):
        lengths = np.diff(offsets)[tokens.codes]
        nonempty_indices = np.flatnonzero(lengths)
        features = features[
            concat_ranges(
                offsets[tokens.codes[nonempty_indices]], lengths[nonempty_indices]
            )
        ]
        offsets = lengths_to_offsets(lengths)[tokens.bounds]

    flat_indices = np.sort(parent_indices(np.diff(offsets)) << FEATURE_BITS | features)
    entry_offsets = run_offsets(flat_indices)
    rows, columns = np.divmod(flat_indices[entry_offsets[:-1]], 1 << FEATURE_BITS)
    relative_lengths = (words.counts + _ADDED_WORDS) / _TYPICAL_WORDS
    return SparseRows(
        rows, columns, np.diff(entry_offsets) / np.sqrt(relative_lengths[rows])
    )


def _term_feature_ids(terms: pa.Array) -> np.ndarray:
    """Return one row per term with the feature ids of the term and its stems, or -1 for stems longer than the term."""
    terms = terms.cast(pa.large_binary())
    term_bytes, offsets = from_binary_array(terms, np.uint8)
    term_hashes = np.fromiter(
        map(xxh3_64_intdigest, terms.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(terms),
    )
    columns = [_hashes_to_feature_ids(term_hashes)]
    stem_hashes = np.zeros(len(terms), np.uint64)
    for length in range(1, STEM_BYTES.stop):
        stem_hashes = mix_hash64(
            stem_hashes + term_bytes.take(offsets[:-1] + length - 1, mode="clip")
        )
        if length in STEM_BYTES:
            columns.append(
                np.where(
                    np.diff(offsets) >= length, _hashes_to_feature_ids(stem_hashes), -1
                )
            )
    return np.column_stack(columns)


def _hashes_to_feature_ids(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - FEATURE_BITS)).astype(np.int32)

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lastleg.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    lower_bound,
    pack_pieces,
)
from lastleg.llm.queries import packed_pieces
from lastleg.llm.recipe import TRAINING_TOKENIZER_FILE
from lastleg.llm.tokens import (
    TOKEN_ID_DTYPE,
    tokenize_into_pieces,
    resolve_tokenizer_path,
)
from tests.llm.corpus import (
    to_multiset,
    edge_case_texts,
    random_text,
    read_rows,
    make_texts_df,
    with_conflicting_columns,
)


def optimal_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    candidates = [
        (*loads[:i], load + lengths[0], *loads[i + 1 :])
        for i, load in enumerate([*loads, 0])
    ]
    return min(
        optimal_bin_count(lengths[1:], capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


def reference_chunks(rows, tokenizer_file, chunk_size):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            TOKEN_ID_DTYPE,
        )
        for chunk_index, start in enumerate(range(0, len(ids), chunk_size)):
            yield doc_id, chunk_index, start, len(ids[start : start + chunk_size]), ids[
                start : start + chunk_size
            ].tobytes()


def validate_and_count_sequences(rows, capacity):
    """Return the sequence count after checking contiguity, capacity, and per-partition counts and lower bounds."""
    sequence_lengths = defaultdict(int)
    partitions = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id] <= capacity - row.length
        sequence_lengths[row.sequence_id] += row.length
        partitions[row.partition_id, row.partition_sequences, row.lower_bound].append(
            row
        )
    for (_, num_sequences, bound), partition_rows in partitions.items():
        assert num_sequences == len({row.sequence_id for row in partition_rows})
        assert (
            bound
            == lower_bound(np.array([row.length for row in partition_rows]), capacity)
            <= num_sequences
        )
    return len(sequence_lengths)


@settings(database=None, deadline=None, max_examples=300)
@given(st.integers(1, 30), st.data())
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(capacity, data):
    lengths = np.array(
        data.draw(st.lists(st.integers(1, capacity), min_size=1, max_size=7))
    )
    bins = best_fit_decreasing(lengths, capacity)
    optimum = optimal_bin_count(lengths.tolist(), capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    assert (
        lengths.sum() / capacity
        <= lower_bound(lengths, capacity)
        <= optimum
        <= bins.max() + 1
    )


def test_lower_bound_beats_total_length_bound_and_best_fit_picks_tightest_bin():
    assert lower_bound(np.array([34] * 30), 100) == 15
    assert lower_bound(np.array([60] * 10 + [41] * 10), 100) == 15
    assert best_fit_decreasing(np.array([12, 10, 9, 1]), 20).tolist() == [0, 1, 1, 1]


def test_exchange_rounds_reduce_sequence_count(spark):
    lengths = np.random.default_rng(0).integers(10, 70, 1500).tolist()
    pieces = spark.createDataFrame(
        list(enumerate(lengths)), "doc_id bigint, length bigint"
    )
    baseline, with_exchanges = (
        pack_pieces(pieces, 100, partition_pieces=60, exchanges=n).collect()
        for n in (0, 3)
    )
    assert to_multiset(row[:2] for row in with_exchanges) == to_multiset(
        enumerate(lengths)
    )
    assert validate_and_count_sequences(
        with_exchanges, 100
    ) < validate_and_count_sequences(baseline, 100)


def test_pieces_with_invalid_length_get_null_offsets(spark):
    pieces = with_conflicting_columns(
        spark.createDataFrame(
            [(n, "stale") for n in (5, 5, None, 0, 11)], "length int, offset string"
        )
    )
    rows = pack_pieces(pieces, 10).collect()
    assert to_multiset(
        (row.length, row.offset, row["a.b c"]) for row in rows
    ) == to_multiset(
        [
            (5, 0, "own"),
            (5, 5, "own"),
            (None, None, "own"),
            (0, None, "own"),
            (11, None, "own"),
        ]
    )


@pytest.mark.parametrize("name", [TRAINING_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    rows = [
        *edge_case_texts(),
        (1, "a " * 63),
        (2, "a " * 64),
        (3, "It's a<|endoftext|>b \u0301c\u2003d \u00a0 \x85"),
    ]
    pieces = tokenize_into_pieces(
        with_conflicting_columns(make_texts_df(spark, rows)),
        resolve_tokenizer_path(name),
        1,
        64,
    )
    assert to_multiset(pieces.collect()) == to_multiset(
        reference_chunks(rows, name, 64)
    )


def test_assembled_sequences_round_trip_to_pieces(spark):
    rows = [(i % 30, random_text(i % 30, i % 30)) for i in range(60)]
    packed = pack_pieces(
        tokenize_into_pieces(
            make_texts_df(spark, rows),
            resolve_tokenizer_path(TRAINING_TOKENIZER_FILE),
            1,
            48,
        ),
        48,
    )
    unpacked = [
        (doc_id, ids.tobytes())
        for row in assemble_sequences(packed).collect()
        for doc_id, ids in zip(
            row.doc_ids,
            np.split(
                np.frombuffer(row.ids, TOKEN_ID_DTYPE), np.cumsum(row.lengths)[:-1]
            ),
        )
    ]
    assert to_multiset(unpacked) == to_multiset(
        (piece[0], piece[-1])
        for piece in reference_chunks(rows, TRAINING_TOKENIZER_FILE, 48)
    )


def test_query_packs_all_pieces_near_optimally(spark, sample_dir):
    expected = list(
        reference_chunks(
            ((d["doc_id"], d["text"]) for d in read_rows(sample_dir, "documents")),
            TRAINING_TOKENIZER_FILE,
            4096,
        )
    )
    rows = packed_pieces(spark, sample_dir).collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    assert (
        validate_and_count_sequences(rows, 4096)
        <= sum(row.length for row in rows) / 4096 + 2
    )

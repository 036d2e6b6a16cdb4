import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lastleg.llm.arrays import to_binary_array, from_binary_array, iter_text_slices
from lastleg.llm.words import (
    MAX_TERM_LENGTH,
    WORD_PATTERN,
    WordCache,
    split_terms,
    split_words,
)


def decode_words(words):
    return [
        words.distinct.take(codes).to_pylist()
        for codes in np.split(words.codes, words.bounds[1:-1])
    ]


@settings(database=None, deadline=None)
@given(st.lists(st.none() | st.text("ab \t\n\v\f\r\x1c\x85\u00a0é"), min_size=2))
def test_split_words_matches_word_pattern(texts):
    assert decode_words(split_words(pa.array(texts, pa.string())[1:])) == [
        re.findall(WORD_PATTERN, t or "") for t in texts[1:]
    ]


def test_split_terms_normalizes_letter_runs_and_chunks_long_terms():
    words = pa.array(["L'E\u0301té2go!", "42", "語" * (MAX_TERM_LENGTH + 3)])
    assert decode_words(split_terms(words)) == [
        ["l", "été", "go"],
        [],
        ["語" * MAX_TERM_LENGTH, "語" * 3],
    ]


def test_sliced_binary_array_round_trips():
    values, offsets = from_binary_array(
        to_binary_array(np.arange(6, dtype=np.uint32), [0, 2, 2, 5, 6])[1:], np.uint32
    )
    assert (values.tolist(), offsets.tolist()) == ([2, 3, 4, 5], [0, 0, 3, 4])


def test_slices_cover_every_text_once():
    texts = pa.array(["a" * 50, None, "", "b" * 3, "c" * 9, "d"])
    batches = [
        texts[text_slice].to_pylist() for text_slice in iter_text_slices(texts, 10)
    ]
    assert len(batches) > 2 and sum(batches, []) == texts.to_pylist()


def test_full_cache_recomputes_uncached_words():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words) or [word.encode() for word in words],
        limit_bytes=1,
    )
    for _ in range(2):
        assert cache(pa.array(["a", "b"])).to_pylist() == [b"a", b"b"]
    assert cache_misses == ["a", "b", "b"]

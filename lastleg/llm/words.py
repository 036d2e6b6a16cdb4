"""Vectorized word tokenization. Words are dictionary-encoded so expensive work runs once per distinct word."""

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lastleg.llm.arrays import lengths_to_offsets, from_binary_array

# A word is a sequence of any characters except ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_TERM_LENGTH = 256


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of a batch of texts. Text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the words of each text. ``values`` holds one number per distinct word."""
        totals = np.zeros(len(self.bounds) - 1)
        non_empty = self.counts > 0
        totals[non_empty] = np.add.reduceat(
            values[self.codes], self.bounds[:-1][non_empty], dtype=float
        )
        return totals


def split_words(texts: pa.Array) -> EncodedWords:
    """Split each text into words matching :data:`WORD_PATTERN`. Null texts have no words."""
    return _dictionary_encode(pc.ascii_split_whitespace(texts.fill_null("")))


def split_terms(words: pa.Array) -> EncodedWords:
    """Split each word into terms: NFC-normalized, lowercase sequences of Unicode letters and marks.

    Scripts without spaces produce arbitrarily long words, so words are split every :data:`MAX_TERM_LENGTH` characters.
    """
    # NFC leaves code points below U+0300 unchanged, and all others have a UTF-8 lead byte of 0xCC or higher.
    if from_binary_array(words, np.uint8)[0].max(initial=0) >= 0xCC:
        words = pa.array(
            [
                unicodedata.normalize("NFC", word)
                for word in words.to_numpy(zero_copy_only=False)
            ]
        )
    lowercased = pc.utf8_lower(words)
    if (pc.max(pc.binary_length(lowercased)).as_py() or 0) > MAX_TERM_LENGTH:
        lowercased = pc.replace_substring_regex(
            lowercased, f"(.{{{MAX_TERM_LENGTH}}})", r"\1 "
        )
    return split_words(pc.replace_substring_regex(lowercased, r"[^\pL\pM]+", " "))


def _dictionary_encode(word_lists: pa.ListArray) -> EncodedWords:
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    non_empty = pc.binary_length(words).to_numpy() > 0
    if not non_empty.all():
        words = words.filter(non_empty)
        offsets = lengths_to_offsets(non_empty)[offsets]
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


class WordCache:
    """Caches the result of ``compute`` for each word, up to approximately ``limit_bytes``.

    Frequent words tend to appear early, so entries are never evicted. Once the cache is full, misses are recomputed.
    """

    _ENTRY_BYTES = 140

    def __init__(
        self,
        compute: Callable[[list[str]], Sequence[bytes]],
        limit_bytes: int = 96 * 1024 * 1024,
    ):
        self._compute = compute
        self._room = limit_bytes
        self._known: dict[str, bytes] = {}

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return one binary value for each of the distinct ``words``."""
        keys = words.to_numpy(zero_copy_only=False).tolist()
        values = list(map(self._known.get, keys))
        miss_indices = [index for index, value in enumerate(values) if value is None]
        if miss_indices:
            for index, value in zip(
                miss_indices,
                self._compute([keys[index] for index in miss_indices]),
                strict=True,
            ):
                values[index] = value
                if self._room > 0:
                    self._known[keys[index]] = value
                    self._room -= self._ENTRY_BYTES + len(keys[index]) + len(value)
        return pa.array(values, pa.binary())

"""Subword segmentation lattices over a fixed vocabulary, with forward-backward inference."""

from collections.abc import Iterable, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
from sentencepiece import SentencePieceProcessor

from lastleg.llm.arrays import run_offsets

_WORD_START = "\u2581"


class PieceVocabulary:
    """A vocabulary of subword pieces, where a leading space marks the start of a word.

    Pieces are matched as UTF-8 bytes. Single-byte pieces provide a fallback, so any word has at least one segmentation.
    """

    def __init__(self, pieces: Iterable[str]):
        subword_pieces = (
            piece.encode() for piece in pieces if piece and " " not in piece[1:]
        )
        self.pieces = list(
            dict.fromkeys([*(bytes([byte]) for byte in range(1, 256)), *subword_pieces])
        )
        self.lengths = np.array([len(piece) for piece in self.pieces])

    @classmethod
    def from_sentencepiece(cls, model_path: str) -> "PieceVocabulary":
        """Load the non-special pieces of a SentencePiece model, ignoring its scores and merges."""
        model = SentencePieceProcessor(model_file=model_path)
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        normal_ids = (
            i
            for i in range(len(model))
            if not any(is_special(i) for is_special in special_checks)
        )
        return cls(model.id_to_piece(i).replace(_WORD_START, " ") for i in normal_ids)

    def find_pieces(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and piece id of every match in a byte array, shortest pieces first."""
        children, node_piece_ids = self._trie
        text, matches = np.append(text, np.uint8(0)), []
        starts = np.arange(len(text) - 1)
        nodes = np.zeros(len(text) - 1, np.int64)
        while len(starts):
            nodes = children.take(nodes << 8 | text[len(matches) :].take(starts))
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0].astype(np.int64)
            piece_ids = node_piece_ids.take(nodes)
            matches.append((starts[piece_ids >= 0], piece_ids[piece_ids >= 0]))
        starts, piece_ids = map(np.concatenate, zip(*matches))
        return starts, piece_ids

    @cached_property
    def _trie(self) -> tuple[np.ndarray, np.ndarray]:
        """The trie's byte transition table (0 for no child) and the piece id ending at each node (-1 for none)."""
        prefixes = dict.fromkeys(
            piece[:length] for piece in self.pieces for length in range(len(piece) + 1)
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        children = np.zeros((len(nodes), 256), np.min_scalar_type(len(nodes)))
        node_piece_ids = np.full(len(nodes), -1)
        for prefix in filter(None, nodes):
            children[nodes[prefix[:-1]], prefix[-1]] = nodes[prefix]
        node_piece_ids[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )
        return children, node_piece_ids


class Lattice:
    """A segmentation lattice with a node for each byte position in each word and an arc for each matching piece."""

    def __init__(self, vocabulary: PieceVocabulary, words: Sequence[str]):
        text = np.frombuffer(" ".join(["", *words]).encode(), np.uint8)
        is_word_start = text == ord(" ")
        starts, self._pieces = vocabulary.find_pieces(text)
        self._words, self._lengths = (
            np.cumsum(is_word_start)[starts] - 1,
            vocabulary.lengths[self._pieces],
        )
        self._starts = starts + self._words
        self._ends = self._starts + self._lengths
        node_offsets = np.append(np.flatnonzero(is_word_start), len(text)) + np.arange(
            len(words) + 1
        )
        self._first_nodes = node_offsets[:-1]
        self._last_nodes = node_offsets[1:] - 1

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's marginal log likelihood under each model (column), using the forward algorithm."""
        return self._forward(log_probabilities)[self._last_nodes]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under a single model, weighting segmentations by their posterior."""
        model = log_probabilities[:, None]
        forward = self._forward(model)[:, 0]
        backward = self._sweep(self._ends, self._starts, self._last_nodes, model)[:, 0]
        arc_log_probs = (
            forward[self._starts]
            + log_probabilities[self._pieces]
            + backward[self._ends]
        )
        posteriors = np.exp(arc_log_probs - forward[self._last_nodes][self._words])
        return np.bincount(
            self._pieces, posteriors * word_counts[self._words], len(log_probabilities)
        )

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        return self._sweep(
            self._starts, self._ends, self._first_nodes, log_probabilities
        )

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        origins: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Log-sum-exp the path weights from each word's origin to its nodes, one byte at a time across all words."""
        distances = np.abs(targets - origins[self._words])
        order = np.argsort(
            distances.astype(np.min_scalar_type(distances.max())), kind="stable"
        )
        sources = sources[order]
        targets = targets[order]
        weights = weights.take(self._pieces[order], axis=0)
        log_sums = np.full(
            (self._last_nodes[-1] + 1, weights.shape[1]), -np.inf, weights.dtype
        )
        log_sums[origins] = 0
        # Arcs with the same length and end distance have distinct targets, so their updates can be vectorised.
        for start, end in pairwise(
            run_offsets((distances << 16 | self._lengths)[order]).tolist()
        ):
            incoming = log_sums.take(sources[start:end], axis=0) + weights[start:end]
            current = log_sums.take(targets[start:end], axis=0)
            log_sums[targets[start:end]] = np.maximum(incoming, current) + np.log(
                1 + np.exp(-np.abs(incoming - current))
            )
        return log_sums

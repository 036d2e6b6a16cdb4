"""Overlap bounds for prefix filtering. Sets are sorted arrays, and similarity thresholds are integer percentages."""

import numpy as np

_SUFFIX_FILTER_DEPTH = 2


def min_required_overlap(
    left_size: int, right_size: int, threshold_percent: int
) -> int:
    """Return the minimum intersection size for two sets to reach a Jaccard similarity of ``threshold_percent``."""
    return -(-threshold_percent * (left_size + right_size) // (100 + threshold_percent))


def suffix_length(size: int | np.ndarray, threshold_percent: int) -> int | np.ndarray:
    """Return the length of a set's suffix. It is too short to match on its own, so similar sets overlap in prefix."""
    return -(-threshold_percent * size // 100) - 1


def overlap_upper_bound(
    left: np.ndarray, right: np.ndarray, depth: int = _SUFFIX_FILTER_DEPTH
) -> int:
    """Bound the overlap with the suffix filter: split both sets at a pivot and sum the shorter length on each side."""
    if not depth or not len(left) or not len(right):
        return min(len(left), len(right))
    middle = len(left) // 2
    right_split = int(right.searchsorted(left[middle]))
    pivot_match = int(right_split < len(right) and right[right_split] == left[middle])
    bound_below_pivot = overlap_upper_bound(
        left[:middle], right[:right_split], depth - 1
    )
    return (
        bound_below_pivot
        + pivot_match
        + overlap_upper_bound(
            left[middle + 1 :], right[right_split + pivot_match :], depth - 1
        )
    )


def verified_overlap(
    left: np.ndarray,
    left_size: int,
    right: np.ndarray,
    right_size: int,
    threshold_percent: int,
) -> int:
    """Return the intersection size if the sets meet the similarity threshold, otherwise 0.

    The arrays hold the trailing elements of sets of the given sizes. The omitted leading elements are in no other set.
    """
    boundary = min(
        left[-suffix_length(left_size, threshold_percent) - 1],
        right[-suffix_length(right_size, threshold_percent) - 1],
    )
    left_split = left.searchsorted(boundary, "right")
    right_split = right.searchsorted(boundary, "right")
    min_overlap = min_required_overlap(left_size, right_size, threshold_percent)
    overlap = _intersection_size(left[:left_split], right[:right_split])
    if (
        overlap + overlap_upper_bound(left[left_split:], right[right_split:])
        < min_overlap
    ):
        return 0
    overlap += _intersection_size(left[left_split:], right[right_split:])
    return overlap if overlap >= min_overlap else 0


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return (
        int(np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left))
        if len(right)
        else 0
    )

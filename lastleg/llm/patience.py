"""Patience diff: align two sequences using the elements that occur exactly once in each as anchors."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence

Match = tuple[int, int]
PositionIndex = dict[Hashable, list[int]]


def find_common_blocks(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[tuple[int, int, int]]:
    """Return the matching blocks in order, as ``(left_start, right_start, length)`` tuples."""
    blocks: list[tuple[int, int, int]] = []
    for left_pos, right_pos in sorted(_matches(left, right)):
        left_start, right_start, length = blocks[-1] if blocks else (-1, -1, 0)
        if (left_start + length, right_start + length) == (left_pos, right_pos):
            blocks[-1] = (left_start, right_start, length + 1)
        else:
            blocks.append((left_pos, right_pos, 1))
    return blocks


def _matches(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Match a range's common prefix and suffix, then its anchors, and repeat for the ranges between the anchors."""
    matches: list[Match] = []
    pending_ranges = [(0, 0, len(left), len(right))]
    while pending_ranges:
        left_start, right_start, left_end, right_end = pending_ranges.pop()
        while (
            left_start < left_end
            and right_start < right_end
            and left[left_start] == right[right_start]
        ):
            matches.append((left_start, right_start))
            left_start = left_start + 1
            right_start = right_start + 1
        while (
            left_start < left_end
            and right_start < right_end
            and left[left_end - 1] == right[right_end - 1]
        ):
            left_end, right_end = left_end - 1, right_end - 1
            matches.append((left_end, right_end))
        if left_start == left_end or right_start == right_end:
            continue

        if anchors := _longest_increasing_subsequence(
            _candidate_matches(
                _index_positions(left, left_start, left_end),
                _index_positions(right, right_start, right_end),
            )
        ):
            matches += anchors
            gap_starts = [
                (left_start, right_start),
                *((left_pos + 1, right_pos + 1) for left_pos, right_pos in anchors),
            ]
            pending_ranges += [
                (*gap_start, *gap_end)
                for gap_start, gap_end in zip(
                    gap_starts, [*anchors, (left_end, right_end)]
                )
            ]
    return matches


def _index_positions(items: Sequence[Hashable], start: int, end: int) -> PositionIndex:
    positions = defaultdict(list)
    for pos in range(start, end):
        positions[items[pos]].append(pos)
    return positions


def _candidate_matches(
    left_index: PositionIndex, right_index: PositionIndex
) -> list[Match]:
    """Pair the elements that occur exactly once on each side. If there are none, pair repeated elements in order."""
    common = [
        (left_positions, right_index[item])
        for item, left_positions in left_index.items()
        if item in right_index
    ]
    unique = [
        (left_positions, right_positions)
        for left_positions, right_positions in common
        if len(left_positions) == len(right_positions) == 1
    ]
    return sorted(
        match
        for left_positions, right_positions in unique or common
        for match in zip(left_positions, right_positions)
    )


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Return the longest subsequence of ``matches`` with increasing right positions, using patience sorting."""
    tail_positions: list[int] = []
    tail_indices: list[int] = []
    predecessors = []
    for index, (_, right_pos) in enumerate(matches):
        pile = bisect_left(tail_positions, right_pos)
        predecessors.append(tail_indices[pile - 1] if pile else -1)
        tail_positions[pile : pile + 1], tail_indices[pile : pile + 1] = [right_pos], [
            index
        ]
    subsequence = []
    index = tail_indices[-1] if tail_indices else -1
    while index >= 0:
        subsequence.append(matches[index])
        index = predecessors[index]
    return subsequence[::-1]

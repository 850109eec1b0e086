"""Patience diff of two sequences of line hashes."""

from bisect import bisect_left
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Sequence

Match = tuple[int, int]


def align(left: Sequence[int], right: Sequence[int]) -> list[Match]:
    """Return the index pairs of matching lines, increasing on both sides.

    The common prefix and suffix of a segment are matched first. The longest order-preserving set
    of lines unique on both sides then anchors it, and the gaps between anchors are aligned in turn.
    """
    matches = []
    segments = [(0, len(left), 0, len(right))]
    while segments:
        i, i_end, j, j_end = segments.pop()
        while i < i_end and j < j_end and left[i] == right[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and left[i_end - 1] == right[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            matches.append((i_end, j_end))
        if i == i_end or j == j_end:
            continue
        candidates = _find_anchor_candidates(left[i:i_end], right[j:j_end])
        if anchors := [
            (i + a, j + b) for a, b in _longest_increasing_subsequence(candidates)
        ]:
            matches += anchors
            bounds = [(i - 1, j - 1), *anchors, (i_end, j_end)]
            segments += [
                (a + 1, c, b + 1, d) for (a, b), (c, d) in zip(bounds, bounds[1:])
            ]
    return sorted(matches)


def find_common_blocks(left: Sequence[int], right: Sequence[int]) -> Iterator[range]:
    """Yield maximal ranges of consecutive lines in `left` that also appear in `right`.

    Aligned lines are processed first. A line that the alignment skipped, because its block moved
    or is duplicated in `left`, is then matched with its first occurrence in `right`.
    """
    first_index = {line: j for j, line in reversed(list(enumerate(right)))}
    fallback_matches = (
        (i, first_index[line]) for i, line in enumerate(left) if line in first_index
    )
    covered = bytearray(len(left))
    for i, j in (*align(left, right), *fallback_matches):
        if covered[i]:
            continue
        start, end, offset = i, i + 1, j - i
        while (
            min(start, start + offset) > 0
            and left[start - 1] == right[start - 1 + offset]
        ):
            start -= 1
        while (
            end < min(len(left), len(right) - offset)
            and left[end] == right[end + offset]
        ):
            end += 1
        covered[start:end] = b"\1" * (end - start)
        yield range(start, end)


def _find_anchor_candidates(left: Sequence[int], right: Sequence[int]) -> list[Match]:
    """Match lines that are unique on both sides, falling back to pairing occurrences in order."""
    left_counts = Counter(left)
    right_counts = Counter(right)
    positions = defaultdict(deque)
    for j, line in enumerate(right):
        if line in left_counts:
            positions[line].append(j)
    pairs = [
        (i, positions[line].popleft())
        for i, line in enumerate(left)
        if positions.get(line)
    ]
    return [
        (i, j) for i, j in pairs if left_counts[left[i]] == right_counts[left[i]] == 1
    ] or pairs


def _longest_increasing_subsequence(pairs: list[Match]) -> list[Match]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, piles = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        piles[pile : pile + 1] = [(pair, piles[pile - 1] if pile else None)]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]

"""Collinear chaining of seed matches between two texts, and alignment of the resulting chains."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Generator, Iterator, Sequence
from itertools import accumulate, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np

# Edit penalty for choosing passage endpoints: a passage extends while half of its words match.
_END_EDIT_COST = 2
# Below this many extensions, the scalar loop is faster than the vectorized one.
_MIN_VECTORIZED_BATCH = 8
# Maximum extensions per batch, and maximum words per vectorized comparison.
_MOST_IN_STEP, _COMPARED_AT_ONCE = 4_096, 2**18


class Match(NamedTuple):
    """A run of seeds on one diagonal. ``reach`` is the word offset from the first to the last."""

    start: int
    source_start: int
    reach: int


class Alignment(NamedTuple):
    """A word range aligned to a source range with ``edits`` word-level edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class TextBounds(NamedTuple):
    """Per-match start offsets and text boundaries within a shared word array."""

    at: np.ndarray
    first: np.ndarray
    end: np.ndarray
    more_before: np.ndarray
    more_after: np.ndarray


class _Endpoint(NamedTuple):
    """A candidate extension endpoint, with the word and edit counts needed to reach it."""

    words: int
    source_words: int
    edits: int
    score: float


class _EndpointBatch(NamedTuple):
    """Endpoints for a batch of segments, stored as (words, source words, edits) rows.

    The backward endpoints of segment ``n`` start at ``offsets[2 * n]`` and its forward endpoints
    at ``offsets[2 * n + 1]``.
    """

    table: np.ndarray
    offsets: np.ndarray
    ran_out: np.ndarray

    def most_words(self, indices: np.ndarray) -> np.ndarray:
        return sum(
            self.table[self.offsets[2 * indices + direction] - 1, 0]
            for direction in (1, 2)
        )

    def listed(
        self, indices: np.ndarray, edit_cost: float
    ) -> Iterator[list[list[_Endpoint]]]:
        for start, split, end in self.offsets[
            2 * indices[:, None] + np.arange(3)
        ].tolist():
            rows = self.table[start:end].tolist()
            endpoints = [_Endpoint(*row, row[0] - edit_cost * row[2]) for row in rows]
            yield [endpoints[: split - start], endpoints[split - start :]]


class ContextExhaustedError(Exception):
    """Raised when an active extension reaches the edge of the supplied words but the text continues."""


# An in-progress alignment. It yields each segment to extend as (start, source start, end,
# source end, score) and receives that segment's backward and forward endpoints.
AlignmentCoroutine = Generator[
    tuple[int, int, int, int, float], list[list[_Endpoint]], object
]


class PrefixMaxTree:
    """A Fenwick tree for prefix-maximum queries over (score, match index) entries."""

    def __init__(self, size: int) -> None:
        self.nodes = [(-math.inf, -1)] * (size + 1)

    def offer(self, place: int, entry: tuple[float, int]) -> None:
        place += 1
        while place < len(self.nodes):
            self.nodes[place] = max(self.nodes[place], entry)
            place += place & -place

    def best_before(self, place: int) -> tuple[float, int]:
        best = self.nodes[0]
        while place:
            best = max(best, self.nodes[place])
            place &= place - 1
        return best


def chain_matches(
    matches: Sequence[Match], seed_words: int, gap_cost: float, max_gap: int
) -> Iterator[list[Match]]:
    """Partition matches, given in text order, into collinear chains, highest score first.

    A chain's score is its matched word count minus ``gap_cost`` per word skipped in either text.
    The gap penalty separates into one term per match, so the best predecessor is a prefix maximum
    over source positions. Chains are split at gaps longer than ``max_gap`` words.
    """
    if len(matches) == 1:
        yield list(matches)
        return
    source_ends = sorted({match.source_start + match.reach for match in matches})
    if all(match.source_start <= source_ends[0] for match in matches):
        # No match follows another in the source, so each forms its own chain.
        yield from (
            [match] for match in sorted(matches, key=attrgetter("reach"), reverse=True)
        )
        return
    tree = PrefixMaxTree(len(source_ends))
    scores = []
    predecessors = []
    for idx, (start, source_start, span) in enumerate(matches):
        best_score, predecessor = tree.best_before(
            bisect_left(source_ends, source_start)
        )
        gain = best_score - gap_cost * (start + source_start)
        scores.append(span + seed_words + max(gain, 0))
        predecessors.append(predecessor if gain > 0 else -1)
        adjusted_score = scores[-1] + gap_cost * (start + source_start + 2 * span)
        tree.offer(bisect_left(source_ends, source_start + span), (adjusted_score, idx))

    unused = set(range(len(matches)))
    for idx in sorted(unused, key=scores.__getitem__, reverse=True):
        chain = []
        while idx in unused and (not chain or _gap(matches[idx], chain[-1]) <= max_gap):
            unused.remove(idx)
            chain.append(matches[idx])
            idx = predecessors[idx]
        if chain:
            yield chain[::-1]


def align_chain(
    chain: Sequence[Match],
    words: list[int],
    source: list[int],
    seed_words: int,
    edit_cost: float,
    min_words: int,
    more_before: tuple[bool, bool],
    more_after: tuple[bool, bool],
) -> Iterator[Alignment]:
    """Yield the aligned passages of a single chain; see ``chain_passages``.

    ``more_before`` and ``more_after`` indicate whether each text continues beyond the supplied
    words. An extension that reaches such a boundary raises ``ContextExhaustedError``.
    """
    starts = (0, len(words))
    ends = (len(words), len(words) + len(source))
    bounds = np.column_stack([starts, starts, ends, more_before, more_after])[..., None]
    coroutine = chain_passages(chain, words, source, seed_words, edit_cost, min_words)
    (passages,) = run_alignments_batched(
        [coroutine],
        np.array(words + source),
        TextBounds(*bounds[0]),
        TextBounds(*bounds[1]),
        edit_cost,
        min_words,
    )
    if passages is None:
        raise ContextExhaustedError
    yield from passages


def chain_passages(
    chain: Sequence[Match],
    words: Sequence[int],
    source: Sequence[int],
    seed_words: int,
    edit_cost: float,
    min_words: int,
) -> AlignmentCoroutine:
    """Return passages of at least ``min_words`` words around a chain's maximal-scoring segments.

    Each word scores 1 and each edit costs ``edit_cost``. Segments are extended in both directions
    as far as a non-negative total score allows, so a passage has at most one edit per
    ``edit_cost`` words.
    """
    anchors, exact_match_ends = [], set()
    for start, source_start, span in chain:
        if words[start : start + span] == source[source_start : source_start + span]:
            anchors.append((start, source_start))
            exact_match_ends.add(len(anchors))
        else:
            anchors += [
                (start + offset, source_start + offset)
                for offset in range(0, span, seed_words)
            ]
        anchors.append((start + span, source_start + span))

    edits, scores, segments = [0], [0.0], []
    for last, ((i, j), (next_i, next_j)) in enumerate(pairwise(anchors), 1):
        distance = (
            0
            if last in exact_match_ends
            else edit_distance(words[i:next_i], source[j:next_j])
        )
        edits.append(edits[-1] + distance)
        scores.append(scores[-1] + next_i - i - edit_cost * distance)
        if scores[last] >= scores[first := last - 1]:
            while segments and (
                scores[segments[-1][0]] <= scores[first]
                and scores[segments[-1][1]] <= scores[last]
            ):
                first = segments.pop()[0]
            segments.append((first, last))

    passages, covered_end = [], 0
    for first, last in segments:
        (i, j), (end_i, end_j) = anchors[first], anchors[last]
        if end_i < covered_end:
            continue
        score = scores[last] - scores[first]
        left_ends, right_ends = yield i, j, end_i, end_j, score
        for left, right in _widest_endpoint_pairs(
            left_ends, right_ends, score, min_words - (end_i - i)
        ):
            total_edits = left.edits + edits[last] - edits[first] + right.edits
            source_range = j - left.source_words, end_j + right.source_words
            passages.append(
                Alignment(
                    i - left.words, end_i + right.words, *source_range, total_edits
                )
            )
            if right == right_ends[-1]:
                covered_end = end_i + right.words
    return passages


def run_alignments_batched(
    coroutines: Sequence[AlignmentCoroutine],
    words: np.ndarray,
    own: TextBounds,
    source: TextBounds,
    edit_cost: float,
    min_words: int,
) -> list:
    """Run alignment coroutines and return each result, or None where the context was exhausted.

    All texts are stored in ``words``, and each coroutine's positions are relative to the ``at``
    offsets of its bounds. Each round extends the next segment of every coroutine as one batch.
    """
    results = [None] * len(coroutines)
    responses = dict.fromkeys(range(len(coroutines)))
    mirrored_words = np.concatenate([words, words[::-1]])
    while True:
        requests = {}
        for idx, response in responses.items():
            try:
                requests[idx] = coroutines[idx].send(response)
            except StopIteration as stop:
                results[idx] = stop.value
        if not requests:
            return results
        indices = np.array(list(requests))
        i, j, end_i, end_j, scores = map(np.array, zip(*requests.values()))
        bounds = [
            TextBounds(*(field[indices] for field in side)) for side in (own, source)
        ]
        bounds = [
            side._replace(at=side.at + start) for side, start in zip(bounds, (i, j))
        ]
        endpoints = _extend_bidirectional(
            mirrored_words, bounds, (end_i - i, end_j - j), scores, edit_cost, min_words
        )
        active = np.flatnonzero(~endpoints.ran_out)
        responses = dict(
            zip(indices[active].tolist(), endpoints.listed(active, edit_cost))
        )


def align_matches(
    words: np.ndarray,
    own: TextBounds,
    source: TextBounds,
    spans: np.ndarray,
    edit_cost: float,
    min_words: int,
) -> tuple[list[tuple[int, Alignment]], np.ndarray]:
    """Batched ``align_chain`` for chains of one exact match, with all texts stored in ``words``.

    Returns (match index, passage) pairs and a mask of the matches that exhausted their context.
    """
    mirrored_words = np.concatenate([words, words[::-1]])
    endpoints = _extend_bidirectional(
        mirrored_words, (own, source), (spans, spans), spans, edit_cost, min_words
    )
    passages = []
    indices = np.flatnonzero(~endpoints.ran_out)
    indices = indices[spans[indices] + endpoints.most_words(indices) >= min_words]
    matches = np.column_stack(
        [indices, own.at[indices], source.at[indices], spans[indices]]
    )
    for (idx, i, j, length), (left_ends, right_ends) in zip(
        matches.tolist(), endpoints.listed(indices, edit_cost)
    ):
        for left, right in _widest_endpoint_pairs(
            left_ends, right_ends, length, min_words - length
        ):
            text_range = i - left.words, i + length + right.words
            source_range = j - left.source_words, j + length + right.source_words
            passages.append(
                (idx, Alignment(*text_range, *source_range, left.edits + right.edits))
            )
    return passages, endpoints.ran_out


def edit_distance(words: Sequence[int], source: Sequence[int]) -> int:
    """Compute Levenshtein distance with the bit-parallel algorithm of Myers (1999)."""
    start = 0
    end = len(words)
    source_end = len(source)
    while start < end and start < source_end and words[start] == source[start]:
        start += 1
    while (
        start < end and start < source_end and words[end - 1] == source[source_end - 1]
    ):
        end, source_end = end - 1, source_end - 1
    if start == end or start == source_end or end == source_end == start + 1:
        return max(end, source_end) - start
    words = words[start:end]
    source = source[start:source_end]
    match_masks: dict[int, int] = {}
    for pos, word in enumerate(words):
        match_masks[word] = match_masks.get(word, 0) | 1 << pos
    all_ones = (1 << len(words)) - 1
    v_plus, v_minus = all_ones, 0
    for word in source:
        match_mask = match_masks.get(word, 0)
        diag_zero = ((match_mask & v_plus) + v_plus ^ v_plus) | match_mask | v_minus
        h_plus = (v_minus | ~(diag_zero | v_plus)) << 1 | 1
        h_minus = (v_plus & diag_zero) << 1
        v_plus = (h_minus | ~(diag_zero | h_plus)) & all_ones
        v_minus = h_plus & diag_zero & all_ones
    return len(source) + v_plus.bit_count() - v_minus.bit_count()


def _gap(before: Match, after: Match) -> int:
    return (
        max(after.start - before.start, after.source_start - before.source_start)
        - before.reach
    )


def _widest_endpoint_pairs(
    left_ends: list[_Endpoint],
    right_ends: list[_Endpoint],
    score: float,
    min_words: int,
) -> set[tuple[_Endpoint, _Endpoint]]:
    """Return the endpoint pairs reaching furthest left and right with a non-negative total score."""
    suffix_min_costs = list(
        accumulate((-right.score for right in reversed(right_ends)), min)
    )[::-1]
    pairs = []
    for left in reversed(left_ends):
        cutoff = bisect_right(suffix_min_costs, score + left.score)
        if cutoff and left.words + right_ends[cutoff - 1].words >= min_words:
            pairs.append((left, right_ends[cutoff - 1]))
    return {pairs[0], max(pairs, key=lambda pair: pair[1].words)} if pairs else set()


def _extend(
    words: Sequence[int],
    i: int,
    room: int,
    more: bool,
    j: int,
    source_room: int,
    source_more: bool,
    credit: float,
    edit_cost: float,
    min_words: int,
    front: list[int],
    lowest: int,
    edits: int,
    best: int,
) -> list[tuple[int, int, int]]:
    """Extend an alignment from ``i`` and ``j`` and return its candidate endpoints, nearest first.

    For each edit count, every diagonal is followed as far as the words match (Ukkonen, 1985).
    A diagonal is pruned once it trails the best endpoint, or exceeds the initial score budget
    ``credit``, by more than the cost of all edits allowed in a passage of ``min_words`` words.

    The search resumes at edit count ``edits``. ``front`` holds the words consumed with one fewer
    edit on each diagonal above ``lowest``, with -2 marking pruned diagonals. A wavefront of
    ``[-1]`` starts a new extension.
    """
    boundary = room if more else -1
    source_boundary = source_room if source_more else -1
    endpoints = []
    while True:
        endpoint_threshold = best + _END_EDIT_COST * edits
        drop_threshold = endpoint_threshold - min_words / edit_cost * _END_EDIT_COST
        min_offset = math.ceil(
            max(0, drop_threshold, edit_cost * edits - credit - min_words)
        )
        lower = current = max_offset = -2
        for diagonal, upper in enumerate(front):
            offset = (current if current > upper else upper) + 1
            if offset < lower:
                offset = lower
            lower, current, front[diagonal] = current, upper, -2
            source_offset = offset + lowest + diagonal
            if offset < 0 or offset > room or source_offset > source_room:
                continue
            while (
                offset < room
                and source_offset < source_room
                and words[i + offset] == words[j + source_offset]
            ):
                offset += 1
                source_offset += 1
            if offset == boundary or source_offset == source_boundary:
                raise ContextExhaustedError
            if offset >= min_offset:
                if max_offset < 0:
                    first_active = diagonal
                if offset > max_offset:
                    max_offset = offset
                    source_offset_at_max = source_offset
                front[diagonal], last_active = offset, diagonal
        if max_offset < 0:
            return endpoints
        if max_offset >= endpoint_threshold:
            best = max_offset - _END_EDIT_COST * edits
            endpoints.append((max_offset, source_offset_at_max, edits))
        front = [*front[first_active : last_active + 1], -2, -2]
        lowest = lowest + first_active - 1
        edits = edits + 1


def _extend_bidirectional(
    mirrored_words: np.ndarray,
    bounds: Sequence[TextBounds],
    lengths: Sequence[np.ndarray],
    scores: np.ndarray,
    edit_cost: float,
    min_words: int,
) -> _EndpointBatch:
    """Extend segments in both directions.

    Backward extensions run forward over the reversed second half of ``mirrored_words``.
    """
    fields = []
    for side, length in zip(bounds, lengths):
        fields.append((len(mirrored_words) - side.at, side.at + length))
        fields.append((side.at - side.first, side.end - side.at - length))
        fields.append((side.more_before, side.more_after))
    extension_args = (
        np.array(fields, np.intp).transpose(0, 2, 1).reshape(len(fields), -1)
    )
    credit = scores.repeat(2)
    endpoints = []
    exhausted = np.zeros(2 * len(scores), bool)
    for start in range(0, len(credit), _MOST_IN_STEP):
        batch = slice(start, start + _MOST_IN_STEP)
        batch_endpoints, exhausted[batch] = _extend_batch(
            mirrored_words,
            extension_args[:, batch],
            credit[batch],
            edit_cost,
            min_words,
        )
        endpoints.append(batch_endpoints + (start, 0, 0, 0))
    endpoints = np.concatenate(endpoints)
    offsets = np.searchsorted(endpoints[:, 0], np.arange(len(credit) + 1))
    return _EndpointBatch(endpoints[:, 1:], offsets, exhausted[::2] | exhausted[1::2])


def _extend_batch(
    words: np.ndarray,
    extension_args: np.ndarray,
    credit: np.ndarray,
    edit_cost: float,
    min_words: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Vectorized ``_extend``. Each column of ``extension_args`` holds ``i`` through ``source_more``.

    Returns the ordered endpoints as (extension index, words, source words, edits) rows, and a mask
    of the extensions that exhausted their context.
    """
    active, endpoints = np.arange(len(credit)), [np.empty((0, 4), np.int64)]
    exhausted = np.zeros(len(active), bool)
    best_scores = np.zeros_like(active)
    # One wavefront row per diagonal, one column per active extension. Short texts fit in int16.
    dtype = np.int16 if extension_args[[1, 4]].max() < 2**13 else np.int32
    front = np.zeros((1, len(active)), dtype)
    min_diagonal = 0
    edits = 0
    prev_front = front - 1
    while len(active) >= _MIN_VECTORIZED_BATCH:
        i, room, more, j, source_room, source_more = extension_args.take(active, axis=1)
        shift = np.arange(min_diagonal, min_diagonal + len(front), dtype=dtype)[:, None]
        limit = np.minimum(room.astype(dtype), source_room.astype(dtype) - shift)
        pos = front.astype(np.intp)
        source_pos = (front + shift).astype(np.intp)
        pos += i
        source_pos += j
        cells = (
            (_words_equal(words, pos, source_pos) & (front >= 0) & (front < limit))
            .ravel()
            .nonzero()[0]
        )
        if len(cells):
            offsets = front.take(cells)
            remaining = limit.take(cells) - offsets
            front.put(
                cells,
                offsets
                + _match_run_lengths(
                    words, pos.take(cells), source_pos.take(cells), remaining
                ),
            )

        if len(cells := ((front == limit) & (front >= 0)).ravel().nonzero()[0]):
            (diagonals, cols), offsets = np.divmod(cells, len(active)), front.take(
                cells
            )
            needs_context = (offsets == room[cols]) & more[cols]
            needs_context |= (
                offsets + min_diagonal + diagonals == source_room[cols]
            ) & source_more[cols]
            exhausted[active[cols[needs_context > 0]]] = True
        endpoint_threshold = best_scores[active] + _END_EDIT_COST * edits
        min_offsets = np.maximum(
            0, endpoint_threshold - min_words / edit_cost * _END_EDIT_COST
        )
        min_offsets = np.maximum(
            min_offsets, edit_cost * edits - credit[active] - min_words
        )
        keep_mask = (
            front >= np.minimum(np.ceil(min_offsets), room + 1).astype(dtype)
        ) & (front <= limit)
        front = (front + 2) * keep_mask - 2

        max_offsets = front.max(axis=0).astype(np.intp)
        if len(cols := (max_offsets >= endpoint_threshold).nonzero()[0]):
            offsets = max_offsets[cols]
            diagonals = min_diagonal + front[:, cols].argmax(axis=0)
            endpoints.append(
                np.array(
                    [
                        active[cols],
                        offsets,
                        offsets + diagonals,
                        np.full_like(cols, edits),
                    ]
                ).T
            )
            best_scores[active[cols]] = offsets - _END_EDIT_COST * edits

        if not (is_active := (max_offsets >= 0) & ~exhausted[active]).all():
            active, front = active[is_active], front.compress(is_active, axis=1)
        if len(active):
            active_diagonals = np.flatnonzero(front.max(axis=1) >= 0)
            prev_front = front[active_diagonals[0] : active_diagonals[-1] + 1]
            front = _advance_wavefront(prev_front)
            min_diagonal = min_diagonal + int(active_diagonals[0]) - 1
            edits = edits + 1

    states = (
        state.tolist()
        for state in (
            active,
            extension_args.T[active],
            credit[active],
            best_scores[active],
        )
    )
    for col, (idx, args, scalar_credit, best_score) in enumerate(zip(*states)):
        scalar_front = prev_front[:, col].tolist() + [-2] * (
            len(front) - len(prev_front)
        )
        resume_state = scalar_front, min_diagonal, edits, best_score
        try:
            scalar_endpoints = _extend(
                memoryview(words),
                *args,
                scalar_credit,
                edit_cost,
                min_words,
                *resume_state,
            )
            endpoints += [[(idx, *endpoint)] for endpoint in scalar_endpoints]
        except ContextExhaustedError:
            exhausted[idx] = True
    endpoints = np.concatenate(endpoints)
    return endpoints[np.argsort(endpoints[:, 0], kind="stable")], exhausted


def _advance_wavefront(front: np.ndarray) -> np.ndarray:
    """Advance the wavefront by one deletion, substitution or insertion, adding two diagonals."""
    next_front = np.full((len(front) + 2, front.shape[1]), -2, front.dtype)
    incremented = front + 1
    next_front[:-2] = incremented
    np.maximum(next_front[1:-1], incremented, out=next_front[1:-1])
    np.maximum(next_front[2:], front, out=next_front[2:])
    return next_front


def _words_equal(
    words: np.ndarray, at: np.ndarray, source_at: np.ndarray
) -> np.ndarray:
    return words.take(at, mode="clip") == words.take(source_at, mode="clip")


def _match_run_lengths(
    words: np.ndarray, at: np.ndarray, source_at: np.ndarray, max_lengths: np.ndarray
) -> np.ndarray:
    """Count consecutive matching words from each pair of positions, up to ``max_lengths``.

    Assumes the words at the starting positions already match.
    """
    next_word_matches = _words_equal(words, at + 1, source_at + 1)
    lengths = next_word_matches + np.int32(1)
    active = next_word_matches.nonzero()[0]
    num_compared = 2
    while len(active):
        width = max(1, min(4 * num_compared, _COMPARED_AT_ONCE // len(active)))
        offsets = np.arange(num_compared, num_compared + width + 1)
        is_match = _words_equal(
            words, at[active, None] + offsets, source_at[active, None] + offsets
        )
        is_match[:, -1] = False
        lengths[active] = run_lengths = num_compared + is_match.argmin(axis=1)
        num_compared += width
        active = active[
            (run_lengths == num_compared) & (max_lengths[active] > num_compared)
        ]
    return np.minimum(lengths, max_lengths)

"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for one pair of texts."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby

_BASE = 1_000_003
_MODULUS = (1 << 61) - 1
_FIRST_SEARCH_LENGTH = 32

Tokens = Sequence[int | None]


def greedy_tiles(
    pattern: Tokens, text: Tokens, min_match: int
) -> list[tuple[int, int, int]]:
    """Return tiles ``(pattern_start, text_start, length)`` in the order they were marked.

    Repeatedly marks the longest common run of unmarked tokens in both sequences, until no run of
    at least ``min_match`` tokens remains. Ties go to the earliest start in the pattern, then in
    the text. ``None`` tokens are treated as already marked.
    """
    pattern, text, tiles = list(pattern), list(text), []
    search_length = max(min(_FIRST_SEARCH_LENGTH, len(pattern)), min_match)
    while True:
        queue = [
            (-length, p, t)
            for p, t, length in _maximal_matches(pattern, text, search_length)
        ]
        heapq.heapify(queue)
        while queue:
            neg_length, p, t = heapq.heappop(queue)
            for offset, length in list(
                _unmarked_runs(pattern, text, p, t, -neg_length)
            ):
                if length == -neg_length:
                    pattern[p : p + length] = text[t : t + length] = [None] * length
                    tiles.append((p, t, length))
                elif length >= search_length:
                    heapq.heappush(queue, (-length, p + offset, t + offset))
        if search_length == min_match:
            return tiles
        search_length = max(search_length // 2, min_match)


def _rolling_hashes(tokens: Tokens, window_size: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and Karp-Rabin hash of every window of unmarked tokens."""
    outgoing_weight = pow(_BASE, window_size, _MODULUS)
    window_hash = run_length = 0
    for i, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        outgoing_term = (
            tokens[i - window_size] * outgoing_weight if run_length > window_size else 0
        )
        window_hash = (window_hash * _BASE + token - outgoing_term) % _MODULUS
        if run_length >= window_size:
            yield i - window_size + 1, window_hash


def _maximal_matches(
    pattern: Tokens, text: Tokens, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield common unmarked runs of at least ``min_length`` tokens that cannot be extended."""

    def tokens_match(p: int, t: int) -> bool:
        in_bounds = 0 <= p < len(pattern) and 0 <= t < len(text)
        return in_bounds and pattern[p] is not None and pattern[p] == text[t]

    starts_by_hash = defaultdict(list)
    for p, window_hash in _rolling_hashes(pattern, min_length):
        starts_by_hash[window_hash].append(p)
    if not starts_by_hash:
        return
    for t, window_hash in _rolling_hashes(text, min_length):
        for p in starts_by_hash.get(window_hash, ()):
            if not tokens_match(p - 1, t - 1):
                length = 0
                while tokens_match(p + length, t + length):
                    length += 1
                if length >= min_length:
                    yield p, t, length


def _unmarked_runs(
    pattern: Tokens, text: Tokens, p: int, t: int, length: int
) -> Iterator[tuple[int, int]]:
    """Yield the offset and length of each run in a match that is not yet covered by a tile."""
    pairs = zip(pattern[p : p + length], text[t : t + length], strict=True)
    offset = 0
    for is_unmarked, run in groupby(None not in pair for pair in pairs):
        run_length = len(list(run))
        if is_unmarked:
            yield offset, run_length
        offset += run_length

"""Apply byte-pair encoding (BPE) merges to a single word."""

from __future__ import annotations

import heapq
import sys
from dataclasses import dataclass
from itertools import pairwise

from gustlake.llm.tokens.pieces import TokenizerDefinition

NO_MERGE = sys.maxsize
# Scanning is quadratic in word length, so the heap is faster above this threshold.
MAX_SCAN_WORD_LENGTH = 128


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules: ``ranks`` maps id pairs to ranks, and ``results`` maps ranks to merged ids.

    Within a word, the lowest-ranked pair is always merged first, with ties broken left to right.
    """

    ranks: dict[tuple[int, int], int]
    results: list[int]

    @classmethod
    def of(cls, model: TokenizerDefinition) -> MergeTable:
        vocab = model["vocab"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(pairs)
        }
        return cls(ranks, [vocab[left + right] for left, right in pairs])

    def apply(self, symbols: list[int]) -> list[int]:
        return (
            self.scan(symbols)
            if len(symbols) <= MAX_SCAN_WORD_LENGTH
            else self.heap(symbols)
        )

    def scan(self, symbols: list[int]) -> list[int]:
        """Apply merges by repeatedly scanning an array of adjacent-pair ranks for its minimum."""
        tokens, get_rank = list(symbols), self.ranks.get
        pair_ranks = [get_rank(pair, NO_MERGE) for pair in pairwise(tokens)]
        while (min_rank := min(pair_ranks, default=NO_MERGE)) != NO_MERGE:
            pos = pair_ranks.index(min_rank)
            tokens[pos] = self.results[min_rank]
            del tokens[pos + 1], pair_ranks[pos]
            if pos > 0:
                pair_ranks[pos - 1] = get_rank((tokens[pos - 1], tokens[pos]), NO_MERGE)
            if pos < len(pair_ranks):
                pair_ranks[pos] = get_rank((tokens[pos], tokens[pos + 1]), NO_MERGE)
        return tokens

    def heap(self, symbols: list[int]) -> list[int]:
        """Apply the same merges as :meth:`scan`, using a linked list and heap for long words."""
        tokens: list[int | None] = [None, *symbols, None]
        prev_pos = list(range(-1, len(tokens) - 1))
        next_pos = list(range(1, len(tokens) + 1))

        def get_pair_rank(pos: int) -> int:
            return self.ranks.get((tokens[pos], tokens[next_pos[pos]]), NO_MERGE)

        queue = sorted((get_pair_rank(pos), pos) for pos in range(1, len(symbols)))
        while queue and queue[0][0] != NO_MERGE:
            rank, pos = heapq.heappop(queue)
            if get_pair_rank(pos) == rank:
                right_pos = next_pos[pos]
                tokens[pos], tokens[right_pos] = self.results[rank], None
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                for changed_pos in (prev_pos[pos], pos):
                    heapq.heappush(queue, (get_pair_rank(changed_pos), changed_pos))
        return [token for token in tokens if token is not None]

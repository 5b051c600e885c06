"""Re-Pair (Larsson and Moffat, 2000): compress token ids by replacing frequent symbol pairs with new symbols."""

from dataclasses import dataclass

import numpy as np

from staycourse.llm.arrays import lengths_to_offsets, run_offsets, span_indices

FIRST_ROUND_RULES = 256
MAX_ROUNDS = 32
LOOKUP_BITS = 18


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Symbols below `n_terminals` are token ids. Symbol `n_terminals + i` represents
    the pair `rules[i]`, which expands to `rule_lengths[i]` token ids."""

    n_terminals: int
    rules: np.ndarray
    rule_lengths: np.ndarray

    def lengths(self, symbols: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [np.ones(self.n_terminals, np.int64), self.rule_lengths]
        ).take(symbols)

    def expand(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the expanded token ids and per-symbol offsets. Each distinct symbol is expanded only once."""
        present = np.zeros(self.n_terminals + len(self.rules), bool)
        present[symbols] = True
        pending = np.flatnonzero(present)
        offsets = lengths_to_offsets(self.lengths(pending))
        starts = np.zeros(len(present), np.int64)
        starts[pending] = positions = offsets[:-1]
        expanded = np.empty(offsets[-1], symbols.dtype)
        while len(pending):
            is_terminal = pending < self.n_terminals
            expanded[positions[is_terminal]] = pending[is_terminal]
            (left, right), positions = (
                self.rules[pending[~is_terminal] - self.n_terminals].T,
                positions[~is_terminal],
            )
            pending = np.concatenate([left, right])
            positions = np.concatenate([positions, positions + self.lengths(left)])
        lengths = self.lengths(symbols)
        return expanded.take(
            span_indices(starts.take(symbols), lengths)
        ), lengths_to_offsets(lengths)

    def expand_range(self, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Return token ids `start:stop` of the expansion, without expanding symbols outside that range."""
        offsets = lengths_to_offsets(self.lengths(symbols))
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        return self.expand(symbols[first:last])[0][
            start - offsets[first] : stop - offsets[first]
        ]


def compress(
    ids: np.ndarray,
    offsets: np.ndarray,
    n_terminals: int,
    max_rules: int,
    min_count: int,
) -> tuple[Grammar, np.ndarray, np.ndarray]:
    """Compress the token ids of non-empty documents and return the grammar, symbols and document offsets.

    Each round replaces a batch of the most frequent pairs, doubling the batch size every round. Stops
    when no pair occurs `min_count` times or `max_rules` is reached. Pairs never cross document boundaries.
    """
    symbol_dtype, pair_dtype = (
        (np.uint16, np.uint32)
        if n_terminals + max_rules < 2**16
        else (np.uint32, np.uint64)
    )
    bits = np.iinfo(symbol_dtype).bits
    sentinel = np.iinfo(pair_dtype).max
    symbols = ids.astype(symbol_dtype)
    grammar = Grammar(
        n_terminals, np.empty((0, 2), symbol_dtype), np.empty(0, np.uint32)
    )
    for round_no in range(MAX_ROUNDS):
        max_new_rules = min(
            FIRST_ROUND_RULES << round_no, max_rules - len(grammar.rules)
        )
        if not max_new_rules:
            break
        pairs = (symbols[:-1].astype(pair_dtype) << bits) | symbols[1:]
        pairs[offsets[1:-1] - 1] = sentinel
        top_pairs = _most_frequent_pairs(pairs, sentinel, max_new_rules, min_count)
        if not len(top_pairs):
            break
        positions, ranks = _drop_overlaps(*_find_pair_occurrences(pairs, top_pairs))

        used = np.bincount(ranks, minlength=len(top_pairs)) > 0
        symbols[positions] = (n_terminals + len(grammar.rules) + np.cumsum(used) - 1)[
            ranks
        ]
        symbols = np.delete(symbols, positions + 1)
        offsets = offsets - np.searchsorted(positions, offsets)
        rules = np.column_stack([top_pairs[used] >> bits, top_pairs[used]]).astype(
            symbol_dtype
        )
        lengths = grammar.lengths(rules).sum(axis=1, dtype=np.uint32)
        grammar = Grammar(
            n_terminals,
            np.vstack([grammar.rules, rules]),
            np.append(grammar.rule_lengths, lengths),
        )
    return grammar, symbols, offsets


def _most_frequent_pairs(
    pairs: np.ndarray, sentinel: int, limit: int, min_count: int
) -> np.ndarray:
    """Return the most frequent pairs, ordered by descending count and then by value."""
    sorted_pairs = np.sort(pairs)
    shifted = sorted_pairs[min_count - 1 :]
    frequent = shifted[
        (shifted == sorted_pairs[: len(shifted)]) & (shifted != sentinel)
    ]
    offsets = run_offsets(frequent)
    return frequent[offsets[np.argsort(-np.diff(offsets), kind="stable")[:limit]]]


def _find_pair_occurrences(
    pairs: np.ndarray, top_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and rank of each occurrence of `top_pairs`.

    On a hash collision, the less frequent pair is deferred to a later round.
    """
    bits = np.iinfo(pairs.dtype).bits

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return (values * (0x9E3779B97F4A7C15 >> (64 - bits))) >> (bits - LOOKUP_BITS)

    ranks = np.zeros(2**LOOKUP_BITS, np.int32)
    slots, best_ranks = np.unique(hash_to_slots(top_pairs), return_index=True)
    ranks[slots] = best_ranks
    slots = hash_to_slots(pairs)
    positions = np.flatnonzero(top_pairs[ranks].take(slots) == pairs)
    return positions, ranks[slots[positions]]


def _drop_overlaps(
    positions: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Resolve overlaps by keeping the more frequent pair, or every other occurrence in a run of one symbol."""
    selected = np.zeros(len(positions), bool)
    pending = np.arange(len(positions))
    starts = positions
    priority = 2 * ranks + (positions & 1)
    while len(pending):
        overlaps = np.diff(starts) == 1
        left_wins = priority[:-1] < priority[1:]
        wins = np.ones(len(starts), bool)
        wins[:-1] &= ~overlaps | left_wins
        wins[1:] &= ~(overlaps & left_wins)
        selected[pending[wins]] = True
        unresolved = ~wins
        unresolved[:-1] &= ~(overlaps & wins[1:])
        unresolved[1:] &= ~(overlaps & wins[:-1])
        pending = pending[unresolved]
        starts = starts[unresolved]
        priority = priority[unresolved]
    return positions[selected], ranks[selected]

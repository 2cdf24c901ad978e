"""Batched unigram segmentation using a Viterbi forward pass over a trie of the input words."""

from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from peerlens.llm.arrays import (
    counts_to_offsets,
    get_string_buffers,
    segment_ids,
    segment_positions,
)

# A cost packs the negative log-probability into its high bits and the token count into its low bits,
# so a single minimum selects the most likely segmentation and breaks ties by fewest tokens.
_COUNT_BITS = 16
_STEPS_PER_NAT = 10**6
_NO_PIECE_COST = 2**62
_FALLBACK_PENALTY = 10.0
_TRIE_DEPTH = 2048


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces as a byte-level automaton. State 0 is the start, and edge ``i`` leads to state ``i + 1``."""

    edges: np.ndarray
    costs: np.ndarray
    byte_cost: int

    @classmethod
    def of(cls, log_probabilities: Mapping[str, float]) -> "UnigramVocabulary":
        """Build a vocabulary from pieces that use literal spaces. Uncovered bytes fall back to one token each."""
        piece_costs = {
            piece.encode(): _encode_cost(score)
            for piece, score in log_probabilities.items()
        }
        prefixes = {
            piece[:end] for piece in piece_costs for end in range(len(piece) + 1)
        }
        states = {
            prefix: state
            for state, prefix in enumerate(
                sorted(prefixes, key=lambda key: (len(key), key))
            )
        }
        return cls(
            np.array(
                [256 * states[prefix[:-1]] + prefix[-1] for prefix in states if prefix]
            ),
            np.array([piece_costs.get(prefix, _NO_PIECE_COST) for prefix in states]),
            _encode_cost(min(log_probabilities.values()) - _FALLBACK_PENALTY),
        )

    def count_tokens(self, words: pa.Array) -> np.ndarray:
        """Return the number of tokens in the most likely segmentation of each non-empty word.

        The words are inserted into a trie level by level. Each node inherits its parent's partial piece matches,
        so the forward cost of a prefix is computed once for all words that share it.
        A word's token count is read from its terminal node.
        """
        data, offsets = get_string_buffers(words)
        counts = np.zeros(len(words), np.int64)
        pending = pc.sort_indices(words).to_numpy().astype(np.int64)
        is_long = np.diff(offsets) > _TRIE_DEPTH
        counts[is_long] = self._count_unshared(
            [data[offsets[i] : offsets[i + 1]] for i in np.flatnonzero(is_long)]
        )
        pending = pending[~is_long[pending]]
        cursors, ends, nodes = (
            offsets[pending],
            offsets[pending + 1],
            np.zeros(len(pending), np.int64),
        )
        level = _Level(np.zeros(1, np.int64), *np.zeros((3, 0), np.int64))
        while len(pending):
            edge_keys = 256 * nodes + data[cursors]
            is_new = np.diff(edge_keys, prepend=-1) > 0
            level = self._descend(level, *np.divmod(edge_keys[is_new], 256))
            nodes, cursors = np.cumsum(is_new) - 1, cursors + 1
            is_done = cursors == ends
            counts[pending[is_done]] = level.forward[nodes[is_done]] % 2**_COUNT_BITS
            pending, cursors, ends, nodes = (
                values[~is_done] for values in (pending, cursors, ends, nodes)
            )
        return counts

    def _descend(
        self, parent_level: "_Level", parents: np.ndarray, last_bytes: np.ndarray
    ) -> "_Level":
        """Score the next trie level: extend each parent's partial matches and start a new match at the parent."""
        open_counts = np.bincount(
            parent_level.open_nodes, minlength=len(parent_level.forward)
        )
        child_nodes = segment_ids(open_counts[parents])
        order = np.argsort(parent_level.open_nodes, kind="stable")
        inherited = order[
            counts_to_offsets(open_counts)[parents][child_nodes]
            + segment_positions(open_counts[parents])
        ]
        nodes = np.concatenate([child_nodes, np.arange(len(parents))])
        states = np.concatenate(
            [parent_level.open_states[inherited], np.zeros(len(parents), np.int64)]
        )
        start_costs = np.concatenate(
            [parent_level.open_start_costs[inherited], parent_level.forward[parents]]
        )

        edge_keys = 256 * states + last_bytes[nodes]
        edge_indices = np.searchsorted(self.edges[:-1], edge_keys)
        has_edge = self.edges[edge_indices] == edge_keys
        nodes = nodes[has_edge]
        states = edge_indices[has_edge] + 1
        start_costs = start_costs[has_edge]
        forward = parent_level.forward[parents] + self.byte_cost
        np.minimum.at(forward, nodes, start_costs + self.costs[states])
        return _Level(forward, nodes, states, start_costs)

    def _count_unshared(self, words: list[np.ndarray]) -> list[int]:
        """Run the forward pass byte by byte for very long words, which would be alone in the deeper trie levels."""
        transitions = (
            {edge: state for state, edge in enumerate(self.edges.tolist(), 1)}
            if words
            else {}
        )
        costs = (self.costs >> _COUNT_BITS).tolist()
        counts = []
        for word in words:
            forward, partial_matches = (0, 0), {}
            for byte in word.tobytes():
                partial_matches[0] = forward
                extended = [
                    (transitions.get(256 * state + byte), start)
                    for state, start in partial_matches.items()
                ]
                partial_matches = {state: start for state, start in extended if state}
                candidates = [
                    (cost + costs[state], tokens + 1)
                    for state, (cost, tokens) in partial_matches.items()
                ]
                forward = min(
                    [
                        *candidates,
                        (forward[0] + (self.byte_cost >> _COUNT_BITS), forward[1] + 1),
                    ]
                )
            counts.append(forward[1])
        return counts


@dataclass(frozen=True)
class _Level:
    """One trie level: the forward cost and partial piece matches of each node."""

    forward: np.ndarray
    open_nodes: np.ndarray
    open_states: np.ndarray
    open_start_costs: np.ndarray


def read_piece_scores(model_file: str | Path) -> dict[str, float]:
    """Read the non-special pieces of a SentencePiece model with their log-probabilities.

    Unigram models store these directly. BPE models store integer ranks, which are converted using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    ]
    ids.sort(key=model.get_score, reverse=True)
    scores = np.array(model.get_score(ids))
    if np.array_equal(scores, scores.round()):
        zipf_weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(zipf_weights / zipf_weights.sum())
    return {
        piece.replace("▁", " "): score
        for piece, score in zip(model.id_to_piece(ids), scores.tolist())
    }


def _encode_cost(log_probability: float) -> int:
    return (round(-log_probability * _STEPS_PER_NAT) << _COUNT_BITS) + 1

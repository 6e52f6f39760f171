"""Probabilistic automaton inference from example strings by state merging (ALERGIA: Carrasco and Oncina, 1994)."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

# Strings are ASCII, with a space as the end-of-string symbol.
ALPHABET_SIZE = 128
END_SYMBOL = ord(" ")

# Total smoothing pseudocount per state, which gives unseen symbols a nonzero probability.
UNSEEN_WEIGHT = 0.5


@dataclass(frozen=True)
class Automaton:
    """Transition and log-probability tables, indexed by state and symbol. State 0 is the initial state."""

    next_states: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def from_counts(cls, next_states: np.ndarray, counts: np.ndarray) -> "Automaton":
        """Build an automaton from per-state symbol counts using additive smoothing."""
        totals = counts.sum(axis=1, keepdims=True) + UNSEEN_WEIGHT
        return cls(
            next_states, np.log((counts + UNSEEN_WEIGHT / ALPHABET_SIZE) / totals)
        )

    def log_likelihoods(self, strings: Sequence[bytes]) -> np.ndarray:
        """Return the log-likelihood of each string, including its end symbol."""
        lengths = np.array([len(string) + 1 for string in strings], np.int64)
        symbols = np.frombuffer(b" ".join([*strings, b""]), np.uint8)
        offsets = np.cumsum(lengths) - lengths
        states = np.zeros(len(strings), np.int64)
        totals = np.zeros(len(strings))
        for position in range(lengths.max(initial=0)):
            active_indices = np.flatnonzero(lengths > position)
            transitions = (
                states[active_indices],
                symbols[offsets[active_indices] + position],
            )
            totals[active_indices] += self.log_probabilities[transitions]
            states[active_indices] = self.next_states[transitions]
        return totals


class _State:
    def __init__(self):
        self.counts: Counter[int] = Counter()
        self.children: dict[int, _State] = {}


def infer_automaton(examples: Iterable[bytes], significance: float = 0.01) -> Automaton:
    """Build a prefix tree of ``examples`` and merge states whose suffix distributions do not differ at ``significance``.

    A fixed prefix remains a chain of states, while a random body collapses into a loop. States with the highest counts
    are processed first. A low-count state is compatible with any state, so its parent is the first merge candidate.
    """
    red_states = [_build_prefix_tree(examples)]
    bound_factor = math.sqrt(math.log(2 / significance) / 2)
    while fringe := [
        (state, *edge)
        for state in red_states
        for edge in state.children.items()
        if edge[1] not in red_states
    ]:
        parent, symbol, child = max(fringe, key=lambda entry: entry[2].counts.total())
        target = next(
            (
                state
                for state in (parent, *reversed(red_states))
                if _are_states_compatible(state, child, bound_factor)
            ),
            None,
        )
        if target is None:
            red_states.append(child)
        else:
            parent.children[symbol] = target
            _merge_states(target, child)

    state_ids = {state: state_id for state_id, state in enumerate(red_states)}
    next_states = np.arange(len(red_states))[:, None].repeat(ALPHABET_SIZE, axis=1)
    counts = np.zeros((len(red_states), ALPHABET_SIZE))
    for state, state_id in state_ids.items():
        counts[state_id, list(state.counts)] = list(state.counts.values())
        next_states[state_id, list(state.children)] = [
            state_ids[child] for child in state.children.values()
        ]
    return Automaton.from_counts(next_states, counts)


def _build_prefix_tree(examples: Iterable[bytes]) -> _State:
    root = _State()
    for example in sorted(examples):
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            state = state.children.setdefault(symbol, _State())
        state.counts[END_SYMBOL] += 1
    return root


def _are_states_compatible(
    red_state: _State, subtree: _State, bound_factor: float
) -> bool:
    """Apply Hoeffding's test to every symbol frequency, at both states and along every path they share."""
    stack = [(red_state, subtree)]
    while stack:
        left, right = stack.pop()
        left_total = left.counts.total()
        right_total = right.counts.total()
        bound = bound_factor * (left_total**-0.5 + right_total**-0.5)
        for symbol in left.counts.keys() | right.counts.keys():
            if (
                abs(
                    left.counts[symbol] / left_total
                    - right.counts[symbol] / right_total
                )
                > bound
            ):
                return False
        # Counts never increase with depth, so stop descending once they are too low to detect a difference.
        if right_total > bound_factor**2:
            shared_symbols = left.children.keys() & right.children.keys()
            stack += [
                (left.children[symbol], right.children[symbol])
                for symbol in shared_symbols
            ]
    return True


def _merge_states(red_state: _State, subtree: _State) -> None:
    stack = [(red_state, subtree)]
    while stack:
        target, source = stack.pop()
        target.counts.update(source.counts)
        for symbol, child in source.children.items():
            if symbol in target.children:
                stack.append((target.children[symbol], child))
            else:
                target.children[symbol] = child

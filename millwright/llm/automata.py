"""Infer the format of a set of strings as a probabilistic automaton (ALERGIA; Carrasco and Oncina, 1994).

The algorithm builds a prefix tree and merges states whose suffix distributions a Hoeffding test cannot
distinguish. Credentials are mostly random, so one edge per character would fan out immediately and leave
too few samples per state. A character therefore gets its own edge only where it is clearly fixed. All
others share a wildcard edge, and the state counts them by character class.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import partial
from math import inf, log, log2, sqrt
from string import ascii_lowercase, ascii_uppercase, digits

# Credential character classes. Random characters are assumed to be uniform within each class.
CHAR_CLASSES = (
    digits,
    ascii_lowercase[:6],
    ascii_lowercase[6:],
    ascii_uppercase[:6],
    ascii_uppercase[6:],
)
CHAR_CLASSES += tuple("+/_.=-")
ALPHABET = "".join(CHAR_CLASSES)

_CHAR_CLASS_INDEX = {
    char: class_idx for class_idx, chars in enumerate(CHAR_CLASSES) for char in chars
}
_END, _ANY = "", "*"
# No random character is more frequent than a decimal digit.
_RANDOM_SHARE = 1 / len(digits)


@dataclass(frozen=True)
class Automaton:
    """A probabilistic automaton with initial state 0.

    Per state, ``endings`` holds the termination cost in bits and ``moves`` maps characters to (next state, cost).
    """

    endings: list[float]
    moves: list[dict[str, tuple[int, float]]]

    def bits(self, text: str) -> float:
        """Return the text's negative log2 probability, or infinity if it does not match the format."""
        state, total = 0, 0.0
        for char in text:
            if (transition := self.moves[state].get(char)) is None:
                return inf
            state = transition[0]
            total = total + transition[1]
        return total + self.endings[state]


@dataclass(eq=False)
class _State:
    """A state with counts per outcome: end of string, a fixed character or a random character's class index."""

    outcomes: Counter = field(default_factory=Counter)
    children: dict[str, "_State"] = field(default_factory=dict)


def infer_automaton(examples: Iterable[str], significance: float = 0.05) -> Automaton:
    """Infer an automaton from one or more examples over ``ALPHABET``. Lower ``significance`` merges more states."""
    root = _build_prefix_tree(sorted(examples), significance)
    states = [root]
    frontier = deque((root, edge) for edge in root.children)
    while frontier:
        parent, edge = frontier.popleft()
        state = parent.children[edge]
        # A state with few samples passes any test, so merge into the closest match and exclude the root.
        if candidates := [
            existing
            for existing in states[1:]
            if _are_compatible(existing, state, significance)
        ]:
            target = parent.children[edge] = min(
                candidates, key=partial(_state_distance, state)
            )
            frontier.extend(
                new_edge
                for new_edge in _fold_subtree(target, state)
                if new_edge[0] in states
            )
        else:
            states.append(state)
            frontier.extend((state, edge) for edge in state.children)
    return _estimate_automaton(states)


def _hoeffding_bound(trials: int, significance: float) -> float:
    """Return the Hoeffding bound on the difference between an observed frequency and the true probability."""
    return sqrt(log(2 / significance) / (2 * trials))


def _build_prefix_tree(examples: list[str], significance: float) -> _State:
    root = _State()
    queue = [(root, 0, examples)]
    for state, depth, state_examples in queue:
        char_counts = Counter(example[depth : depth + 1] for example in state_examples)
        min_fixed_count = len(state_examples) * (
            _RANDOM_SHARE + _hoeffding_bound(len(state_examples), significance)
        )
        branches = defaultdict(list)
        for example in state_examples:
            char = example[depth : depth + 1]
            is_random = char != _END and char_counts[char] < min_fixed_count
            state.outcomes[_CHAR_CLASS_INDEX[char] if is_random else char] += 1
            branches[_ANY if is_random else char].append(example)
        branches.pop(_END, None)
        for edge, child_examples in branches.items():
            state.children[edge] = _State()
            queue.append((state.children[edge], depth + 1, child_examples))
    return root


def _are_compatible(target: _State, subtree: _State, significance: float) -> bool:
    pairs = [(target, subtree)]
    for a, b in pairs:
        m, n = a.outcomes.total(), b.outcomes.total()
        tolerance = _hoeffding_bound(m, significance) + _hoeffding_bound(
            n, significance
        )
        diffs = (
            abs(a.outcomes[outcome] / m - b.outcomes[outcome] / n)
            for outcome in a.outcomes | b.outcomes
        )
        if max(diffs) > tolerance:
            return False
        pairs += [
            (a.children[edge], child)
            for edge, child in b.children.items()
            if edge in a.children
        ]
    return True


def _state_distance(a: _State, b: _State) -> float:
    """Return the L1 distance between two states' distributions over termination and next character class."""
    diffs = Counter()
    for state, weight in ((a, 1 / a.outcomes.total()), (b, -1 / b.outcomes.total())):
        for outcome, count in state.outcomes.items():
            diffs[_CHAR_CLASS_INDEX.get(outcome, outcome)] += weight * count
    return sum(map(abs, diffs.values()))


def _fold_subtree(target: _State, subtree: _State) -> list[tuple[_State, str]]:
    """Merge a subtree's counts into the automaton and return the (state, edge) pairs that were added."""
    pairs, new_edges = [(target, subtree)], []
    for a, b in pairs:
        a.outcomes += b.outcomes
        for edge, child in b.children.items():
            if edge in a.children:
                pairs.append((a.children[edge], child))
            else:
                a.children[edge] = child
                new_edges.append((a, edge))
    return new_edges


def _estimate_automaton(states: list[_State]) -> Automaton:
    """Estimate probabilities from counts, smoothing wildcard edges with class counts pooled over all states."""
    state_index = {state: n for n, state in enumerate(states)}
    pooled = [
        sum(state.outcomes[class_idx] for state in states)
        for class_idx in range(len(CHAR_CLASSES))
    ]
    end_costs, transition_table = [], []
    for state in states:
        visits, transitions = state.outcomes.total(), {}
        if random_count := sum(
            state.outcomes[class_idx] for class_idx in range(len(CHAR_CLASSES))
        ):
            for class_idx, chars in enumerate(CHAR_CLASSES):
                class_prob = (
                    state.outcomes[class_idx] + pooled[class_idx] / sum(pooled)
                ) / (random_count + 1)
                if class_prob and (
                    wildcard_chars := set(chars).difference(state.children)
                ):
                    bits = -log2(
                        random_count / visits * class_prob / len(wildcard_chars)
                    )
                    transitions |= dict.fromkeys(
                        wildcard_chars, (state_index[state.children[_ANY]], bits)
                    )
        for char in state.children.keys() - {_ANY}:
            transitions[char] = (
                state_index[state.children[char]],
                log2(visits / state.outcomes[char]),
            )
        end_costs.append(
            log2(visits / state.outcomes[_END]) if state.outcomes[_END] else inf
        )
        transition_table.append(transitions)
    return Automaton(end_costs, transition_table)

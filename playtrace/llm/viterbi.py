"""Online Viterbi decoding, which emits labels incrementally to keep memory usage low on long inputs.

The minimum-cost path to each state, its *survivor*, is a branch of a backpointer tree. Nodes are
freed by reference counting. Once all survivors share an ancestor, no later input can change the
path up to that node. See Šrámek, Brejová and Vinař, "On-line Viterbi Algorithm for Analysis
of Long Biological Sequences" (2007).
"""

from collections import deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple


class Move[Label](NamedTuple):
    """A transition that consumes the next input and leads to the ``target`` state."""

    label: Label
    cost: int
    target: int


# The transitions from each state, in tie-breaking order for paths of equal cost.
type Moves[Label] = Mapping[int, Sequence[Move[Label]]]


class _Step:
    """A backpointer tree node. ``rivals`` holds the live nodes for the same input position, including this one."""

    __slots__ = ("label", "previous", "references", "rivals")

    def __init__(self, label: object, previous: "_Step | None", layer: list["_Step"]):
        self.label = label
        self.previous = previous
        self.rivals = layer
        self.references = 1
        layer.append(self)
        if previous is not None:
            previous.references += 1


def _release(step: _Step | None) -> None:
    while step is not None:
        step.references -= 1
        if step.references:
            return
        step.rivals.remove(step)
        step = step.previous


class ViterbiDecoder[Label]:
    """Finds the minimum-cost path, breaking ties by transition order at the point where paths diverge.

    Tied paths may have diverged much earlier, so tie-breaking depends on their full unresolved suffixes.
    Survivors are kept ordered by those suffixes to avoid a traceback on every tie.

    Survivors whose cost exceeds the best by more than ``beam_width`` are pruned. This is exact if any state
    can follow any other state's continuation for at most ``beam_width`` extra. Without pruning, a state
    that can be left but not entered would prevent the survivors from ever merging.
    """

    def __init__(self, start: int, beam_width: float = float("inf")):
        self._slack = beam_width
        self._survivors: dict[int, tuple[int, _Step | None]] = {start: (0, None)}
        self._unresolved: deque[list[_Step]] = deque()

    def advance(self, transitions: Moves[Label]) -> list[Label]:
        """Consume one input and return the newly resolved labels, oldest first."""
        best = {}
        for state, (path_cost, step) in self._survivors.items():
            for label, cost, target in transitions.get(state, ()):
                if target not in best or path_cost + cost < best[target][0]:
                    # Paths are visited in tie-breaking order; reinsert the key to keep the dict in that order.
                    best.pop(target, None)
                    best[target] = path_cost + cost, label, step
        max_cost = min(cost for cost, _, _ in best.values()) + self._slack
        previous_survivors, layer = self._survivors, []
        self._survivors = {
            state: (cost, _Step(label, step, layer))
            for state, (cost, label, step) in best.items()
            if cost <= max_cost
        }
        self._unresolved.append(layer)
        for _, step in previous_survivors.values():
            _release(step)

        resolved_labels = []
        while self._unresolved and len(self._unresolved[0]) == 1:
            ancestor = self._unresolved.popleft().pop()
            ancestor.previous = None
            resolved_labels.append(ancestor.label)
        return resolved_labels

    def survivors(self) -> Iterator[Move[list[Label]]]:
        """Yield each survivor's unresolved labels, total cost and state, in tie-breaking order."""
        for state, (cost, step) in self._survivors.items():
            labels = []
            for _ in self._unresolved:
                labels.append(step.label)
                step = step.previous
            yield Move(labels[::-1], cost, state)


def decode[Item, Label](
    inputs: Iterable[tuple[Item, Moves[Label]]],
    start: int,
    beam_width: float = float("inf"),
) -> Iterator[tuple[Item, Label]]:
    """Yield each item with its label on the best path as soon as that label is resolved.

    The last item's transitions must all lead to one state so that the remaining labels are flushed.
    """
    decoder = ViterbiDecoder(start, beam_width)
    pending = deque()
    for item, transitions in inputs:
        pending.append(item)
        for label in decoder.advance(transitions):
            yield pending.popleft(), label

"""Online Viterbi decoding (Šrámek, Brejová and Vinař, 2007): transitions are emitted as soon as they are final."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple


class Transition(NamedTuple):
    """A transition to the state ``target``. Its ``label`` is opaque to the decoder."""

    target: str
    cost: int
    label: object


class _PathNode:
    """A transition on a survivor path, referenced by its children and by the survivor that ends at it."""

    __slots__ = ("parent", "move", "layer", "references")

    def __init__(
        self,
        parent: _PathNode | None,
        transition: Transition | None,
        layer: list[_PathNode],
    ):
        self.parent = parent
        self.move = transition
        self.layer = layer
        self.references = 1
        layer.append(self)
        if parent:
            parent.references += 1

    def release(self) -> None:
        node = self
        while node:
            node.references -= 1
            if node.references:
                return
            node.layer.remove(node)
            node = node.parent


class SurvivorPaths:
    """The minimum-cost path to each state, stored as a reference-counted tree of backpointers.

    A branch is freed when no survivor ends in it. Once a layer has a single node left, all survivors share it, so its
    transition is final and is removed from the tree. Only nodes after their lowest common ancestor stay in memory.

    Cost ties are broken lexicographically on the entire unresolved suffix, however far back the paths diverge.
    Survivors are kept sorted by those suffixes, and extending them in that order preserves the ordering, so
    tie-breaking does not need to traverse the paths.
    """

    def __init__(self, initial_state: str):
        self._alive = {initial_state: (0, _PathNode(None, None, []))}
        self._layers: deque[list[_PathNode]] = deque()

    def advance(
        self, transitions: Mapping[str, Sequence[Transition]]
    ) -> list[Transition]:
        """Advance one step, given each state's transitions in lexicographic order. Returns the newly finalized ones."""
        best = {}
        for state, (cost, node) in self._alive.items():
            for transition in transitions[state]:
                if (
                    transition.target not in best
                    or cost + transition.cost < best[transition.target][0]
                ):
                    best.pop(transition.target, None)
                    best[transition.target] = cost + transition.cost, node, transition
        self._layers.append(layer := [])
        survivors = {
            state: (cost, _PathNode(parent, transition, layer))
            for state, (cost, parent, transition) in best.items()
        }
        for _, node in self._alive.values():
            node.release()
        self._alive, finalized = survivors, []
        while self._layers and len(self._layers[0]) == 1:
            ancestor = self._layers.popleft().pop()
            ancestor.parent = None
            finalized.append(ancestor.move)
        return finalized

    def unresolved(self) -> Iterator[tuple[str, int, list[Transition]]]:
        """Yield each survivor's state, total cost and unresolved transitions, in lexicographic order."""
        for state, (cost, node) in self._alive.items():
            transitions = []
            while node.parent:
                transitions.append(node.move)
                node = node.parent
            yield state, cost, transitions[::-1]

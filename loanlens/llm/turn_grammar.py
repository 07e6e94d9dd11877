"""Minimum-cost edits that give a short sequence of turns a valid role order.

A valid conversation is either empty, or an optional system turn followed by one or more
user/assistant pairs. A *step* represents a turn or a sequence of turns, and lists the possible
*moves* (state transitions) in that grammar. Weighted deduction derives two kinds of items:

* move ``m`` is available at step ``i``: an axiom weighted by the move's cost
* the first ``i + 1`` steps reach ``m.after``: derived from that axiom and from the item stating
  that the first ``i`` steps reach ``m.before``

Weights are (cost, audit) pairs, where the audit is a string of edit codes. Audits are append-only
and no audit of an item is a prefix of another, so the deduction is superior and monotone, as the
agenda algorithm requires.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from loanlens.llm.common.agenda import Derivation, Rule, iter_min_cost_derivations

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, DONE = range(5)

# Indexed by state: the role that is always valid next, and the resulting state.
EXPECTED_ROLE = ("user", "user", "assistant", "user")
_NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")


class Move(NamedTuple):
    """A state transition for one step. ``letters`` holds the edit codes appended to the audit."""

    before: int
    after: int
    cost: int
    letters: str


Step = tuple[Move, ...]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn is free; retaining a truncated one adds ``truncated``."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.truncated) < 0 or self.insert < 1:
            raise ValueError("no cost can be negative, and inserting cannot be free")

    def turn_step(self, role_initial: str, fault: str | None) -> Step:
        """Build the step for a turn: insert up to two turns, then delete, keep or relabel it."""
        moves = []
        truncation_cost = self.truncated if fault == TRUNCATED else 0
        for before, state, cost, edit_codes in self._insertions():
            moves.append(Move(before, state, cost + self.delete, edit_codes + "D"))
            if fault in (BLANK, DUPLICATE):
                continue
            cost += truncation_cost
            if role_initial == EXPECTED_ROLE[state][0]:
                moves.append(Move(before, _NEXT_STATE[state], cost, edit_codes + "K"))
            else:
                moves.append(
                    Move(
                        before, _NEXT_STATE[state], cost + self.rerole, edit_codes + "R"
                    )
                )
            if role_initial == "s" and state == START:
                moves.append(Move(before, AFTER_SYSTEM, cost, edit_codes + "K"))
        return _min_cost_per_transition(moves)

    def closing_step(self) -> Step:
        """Build the final step, which inserts any turns needed to complete the conversation."""
        accepting = (
            move
            for move in self._insertions()
            if move.after in (START, AFTER_ASSISTANT)
        )
        return _min_cost_per_transition(
            [move._replace(after=DONE) for move in accepting]
        )

    def _insertions(self) -> Iterator[Move]:
        """Yield moves that insert 0 to 2 turns. A third would reach the same state as the first."""
        for before in range(DONE):
            state = before
            for n in range(3):
                yield Move(before, state, n * self.insert, n * "I")
                state = _NEXT_STATE[state]


def find_min_cost_moves(
    steps: Sequence[Step], start: int = START, goal: int = DONE
) -> list[Move]:
    """Return one move per step from ``start`` to ``goal``, minimizing cost and then audit."""
    chart, item = {}, (len(steps), goal)
    for derived_item, derivation in _derive_states(steps, start):
        chart[derived_item] = derivation.rule
        if derived_item == item:
            break
    moves = []
    while chart[item].tails:
        item, (_, move) = chart[item].tails
        moves.append(move)
    return moves[::-1]


def compose_steps(steps: Sequence[Step]) -> Step:
    """Combine steps into one that has the minimum-cost move between each pair of states.

    Each move's audit is replaced by a digit giving its rank in sort order.
    """
    moves = []
    for start in range(DONE):
        derivations = _derive_states(steps, start)
        paths = [
            (d.audit, d.cost, end) for (i, end), d in derivations if i == len(steps)
        ]
        moves += [
            Move(start, end, cost, str(n))
            for n, (_, cost, end) in enumerate(sorted(paths))
        ]
    return tuple(moves)


def expected_roles(move: Move) -> Iterator[tuple[str, str]]:
    """Yield each edit code of a turn's move with the role an insertion or relabel would assign."""
    state = move.before
    for edit_code in move.letters:
        yield edit_code, EXPECTED_ROLE[state]
        state = _NEXT_STATE[state]


def _derive_states(
    steps: Sequence[Step], start: int
) -> Iterator[tuple[tuple, Derivation]]:
    rules = [Rule((0, start))]
    for i, step in enumerate(steps):
        for move in step:
            tails = (i, move.before), (i, move)
            rules.append(Rule((i, move), cost=move.cost))
            rules.append(Rule((i + 1, move.after), tails, letters=move.letters))
    return iter_min_cost_derivations(rules)


def _min_cost_per_transition(moves: list[Move]) -> Step:
    return tuple({move[:2]: move for move in sorted(moves, reverse=True)}.values())

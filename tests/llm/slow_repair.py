"""Naive reference implementation of conversation repair, used as a test oracle."""

import hashlib
import re
from collections import defaultdict
from itertools import product

EDIT_COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
INSERT_OPERATIONS = [("I", "user", ""), ("I", "assistant", "")]
VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")


def report(rows, conv_ids=()) -> list[tuple]:
    """Return one audit row per conversation from ``(conv_id, turn, role, text)`` rows.

    Conversations listed in ``conv_ids`` are included even if they have no turns.
    """
    conversations = defaultdict(list, {conv_id: [] for conv_id in conv_ids})
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    return [
        (conv_id, *_audit_counts(conv_rows))
        for conv_id, conv_rows in conversations.items()
    ]


def classify_turn_faults(turns) -> list[str | None]:
    faults, seen = [], set()
    for role, text in turns:
        non_whitespace = re.sub("[\x20\x09-\x0d]", "", text)
        if not non_whitespace:
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append(None if non_whitespace[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def brute_force_repair(turns) -> tuple[int, str]:
    """Return the minimum ``(cost, audit)`` over valid edit scripts with up to two inserts per gap."""
    gap_options = [
        (0, edits)
        for edits in (
            [],
            INSERT_OPERATIONS[:1],
            INSERT_OPERATIONS[1:],
            INSERT_OPERATIONS,
            INSERT_OPERATIONS[::-1],
        )
    ]
    slots = [gap_options]
    for turn, fault in zip(turns, classify_turn_faults(turns)):
        slots += [
            [(penalty, [edit]) for penalty, edit in _candidate_edits(*turn, fault)],
            gap_options,
        ]
    candidates = []
    for script in product(*slots):
        edits = [edit for _, slot_edits in script for edit in slot_edits]
        if VALID_ROLE_PATTERN.fullmatch(_role_initials(edits)):
            cost = sum(penalty for penalty, _ in script) + sum(
                EDIT_COSTS[edit[0]] for edit in edits
            )
            candidates.append((cost, "".join(edit[0] for edit in edits)))
    return min(candidates)


def _candidate_edits(role: str, text: str, fault: str | None) -> list[tuple]:
    retaining_edits = [("K", role, text), ("R", "user", text), ("R", "assistant", text)]
    if fault in ("blank", "duplicate"):
        retaining_edits = []
    return [
        (0, ("D", role, text)),
        *((5 * (fault == "truncated"), edit) for edit in retaining_edits),
    ]


def _role_initials(edits) -> str:
    return "".join(role[:1] or "?" for op, role, _ in edits if op != "D")


def _min_cost_script(turns, faults) -> tuple:
    """Find the cheapest edit script by dynamic programming, with the last role initial as state."""

    def extend_scripts(scripts: dict, choices: list) -> list:
        return [
            (
                state + _role_initials([edit]),
                (cost + penalty + EDIT_COSTS[edit[0]], audit + edit[0], (edit, prev)),
            )
            for state, (cost, audit, prev) in scripts.items()
            for penalty, edit in choices
        ]

    def select_best_per_state(candidates: list) -> dict:
        ranked = sorted(
            candidates, key=lambda candidate: candidate[1][:2], reverse=True
        )
        is_valid_transition = re.compile(r".|\^s|[\^sa]u|ua").fullmatch
        return {
            transition[-1:]: script
            for transition, script in ranked
            if is_valid_transition(transition)
        }

    def apply_inserts(scripts: dict) -> dict:
        for _ in range(2):
            scripts = select_best_per_state(
                [
                    *scripts.items(),
                    *extend_scripts(scripts, [(0, x) for x in INSERT_OPERATIONS]),
                ]
            )
        return scripts

    scripts = apply_inserts({"^": (0, "", None)})
    for turn, fault in zip(turns, faults):
        scripts = apply_inserts(
            select_best_per_state(
                extend_scripts(scripts, _candidate_edits(*turn, fault))
            )
        )
    return min(
        (scripts[state] for state in "^a" if state in scripts),
        key=lambda script: script[:2],
    )


def _audit_counts(rows) -> tuple:
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    turns = [row[1:] for row in rows]
    faults = classify_turn_faults(turns)
    transitions = [
        first[:1] + second[:1] for (first, _), (second, _) in zip(turns, turns[1:])
    ]
    cost, audit, edits = _min_cost_script(turns, faults)
    lines = []
    while edits:
        (op, role, text), edits = edits
        lines += [f"{role}:{text}"] * (op != "D")
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(transition not in ("su", "ua", "au") for transition in transitions),
        cost,
        audit,
        hashlib.sha256("\n".join(reversed(lines)).encode()).hexdigest(),
    )

"""Minimum-cost derivations in a weighted hypergraph, using Knuth's agenda algorithm (1977)."""

import heapq
from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from typing import NamedTuple


class Rule(NamedTuple):
    """A hyperedge that derives ``head`` once all ``tails`` are derived; an axiom if it has none.

    The head's weight is a ``(cost, audit)`` pair: the sum of the tail costs and the rule's cost,
    then the concatenation of the tail audits and the rule's ``letters``. It must be at least the
    weight of every tail, and must not decrease when a tail's weight increases.
    """

    head: Hashable
    tails: tuple[Hashable, ...] = ()
    cost: int = 0
    letters: str = ""


class Derivation(NamedTuple):
    """An item's minimum weight and the last rule applied to derive it."""

    cost: int
    audit: str
    rule: Rule


def iter_min_cost_derivations(
    rules: Sequence[Rule],
) -> Iterator[tuple[Hashable, Derivation]]:
    """Yield each derivable item once finalized, lowest weight first. Callers can stop early."""
    rules_by_tail = defaultdict(list)
    for rule_id, rule in enumerate(rules):
        for tail in rule.tails:
            rules_by_tail[tail].append(rule_id)
    pending_tail_counts = [len(rule.tails) for rule in rules]
    agenda = sorted(
        (x.cost, x.letters, rule_id) for rule_id, x in enumerate(rules) if not x.tails
    )
    finalized: dict[Hashable, Derivation] = {}
    while agenda:
        cost, audit, rule_id = heapq.heappop(agenda)
        item = rules[rule_id].head
        if item in finalized:
            continue
        finalized[item] = Derivation(cost, audit, rules[rule_id])
        yield item, finalized[item]
        for rule_id in rules_by_tail[item]:
            pending_tail_counts[rule_id] -= 1
            rule = rules[rule_id]
            if not pending_tail_counts[rule_id] and rule.head not in finalized:
                cost = sum(finalized[tail].cost for tail in rule.tails) + rule.cost
                audit = (
                    "".join(finalized[tail].audit for tail in rule.tails) + rule.letters
                )
                heapq.heappush(agenda, (cost, audit, rule_id))

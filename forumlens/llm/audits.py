"""The cheapest way to put the turns of one conversation into proper order.

A proper conversation is empty or alternates between user and assistant, begins with the user
after at most one system turn, and ends with the assistant. Turns are kept, given another role or
deleted, and empty ones are inserted. The letters of these edits (K, R, D, I) in order are the
audit; of equally cheap audits the first in the alphabet counts.

For each role that the last turn may have, the search keeps the best audit so far. Audits share
their beginnings: each is a chain of links to shorter ones, with a second link far back and a
running hash, so two of them are compared by a search for their first difference, in a number of
steps that grows with the logarithm of their length.
"""

from __future__ import annotations

from collections.abc import Iterable

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: Added for every truncated turn that stays.
TRUNCATED = 3
_PRIME, _BASE = (1 << 61) - 1, 1_000_003

#: Role initials that may follow each initial ("" stands for the beginning).
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: The one role that a changed or inserted turn can get there.
ROLES = {"": "user", "s": "user", "u": "assistant", "a": "user"}


class Audit:
    """An audit as its last edit and links to shorter audits; equal beginnings are shared."""

    __slots__ = ("before", "edit", "length", "hash", "far")

    def __init__(self, before: Audit | None = None, edit: str = ""):
        self.before, self.edit = before, edit
        if before is None:
            self.length, self.hash, self.far = 0, 0, self
            return
        self.length = before.length + 1
        self.hash = (before.hash * _BASE + ord(edit)) % _PRIME
        # Far links double in length wherever two of the same length meet.
        far = before.far
        self.far = far.far if before.length - far.length == far.length - far.far.length else before

    def beginning(self, length: int) -> Audit:
        """The first ``length`` edits."""
        audit = self
        while audit.length > length:
            audit = audit.far if audit.far.length >= length else audit.before
        return audit

    def equals(self, other: Audit) -> bool:
        """Whether two audits of one length are the same; equal hashes are verified."""
        if self.hash != other.hash:
            return False
        one, two = self, other
        while one is not two:
            if one.edit != two.edit:
                return False
            one, two = one.before, two.before
        return True

    def __lt__(self, other: Audit) -> bool:
        length = min(self.length, other.length)
        one, two = self.beginning(length), other.beginning(length)
        if one.equals(two):
            return self.length < other.length
        while not one.before.equals(two.before):
            far = one.far.equals(two.far)
            one, two = (one.before, two.before) if far else (one.far, two.far)
        return one.edit < two.edit

    def __str__(self) -> str:
        edits, audit = [], self
        while audit.length:
            edits.append(audit.edit)
            audit = audit.before
        return "".join(reversed(edits))


def _offer(best: dict, state: str, cost: int, audit: Audit) -> None:
    known = best.get(state)
    if known is None or cost < known[0] or (cost == known[0] and audit < known[1]):
        best[state] = cost, audit


def _with_inserts(best: dict) -> dict:
    for state in FOLLOWS:
        if state in best:
            cost, audit = best[state]
            _offer(best, ROLES[state][0], cost + COSTS[INSERT], Audit(audit, INSERT))
    return best


def start() -> dict:
    """The search before the first turn: the best cost and audit by role initial of the last turn."""
    return _with_inserts({"": (0, Audit())})


def follow(best: dict, initial: str, unusable: bool, truncated: bool) -> dict:
    """The search after one more turn; an unusable one can only be deleted."""
    after: dict = {}
    extra = TRUNCATED if truncated else 0
    for state, (cost, audit) in best.items():
        _offer(after, state, cost + COSTS[DELETE], Audit(audit, DELETE))
        if unusable:
            continue
        if initial and initial in FOLLOWS[state]:
            _offer(after, initial, cost + extra + COSTS[KEEP], Audit(audit, KEEP))
        _offer(after, ROLES[state][0], cost + extra + COSTS[REROLE], Audit(audit, REROLE))
    return _with_inserts(after)


def cheapest(best: dict) -> tuple[int, str]:
    """Cost and letters of the best audit that leaves a proper conversation."""
    cost, audit = min(best[state] for state in ("", "a") if state in best)
    return cost, str(audit)


def apply_audit(audit: str, turns: Iterable[tuple[str, str]]) -> Iterable[tuple[str, str]]:
    """The repaired turns (role, text), one by one; ``turns`` is read only as far as needed."""
    turns, state = iter(turns), ""
    for edit in audit:
        role, text = (ROLES[state], "") if edit == INSERT else next(turns)
        if edit == DELETE:
            continue
        if edit == REROLE:
            role = ROLES[state]
        state = role[:1]
        yield role, text

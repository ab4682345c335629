"""The cheapest way to turn a row of messages into a well-formed conversation.

A conversation is well formed if it is empty, or an optional system message
followed by one or more pairs of a user's and an assistant's message.  Each
message can be deleted (D), kept (K) or given the other role (R), and empty
messages can be inserted (I) anywhere.

Iterative-deepening A* finds the edits: a depth-first search tries them in the
order of their letters under a cost bound, which rises until a path is
accepted.  The first one found is then the cheapest, and of several the first in
the order of the letters.  States from which a remaining budget has failed are
remembered.

A long row of messages is searched block by block.  The costs of crossing each
later block, from every state to every other, say what the rest will cost.
"""

from __future__ import annotations

from functools import lru_cache, reduce

BLOCK = 16
NEVER = 1 << 40
#: What a message is: the first letter of its role, and whether it is cut short or has to go.
OTHER, SYSTEM, USER, ASSISTANT = range(4)
CUT, GONE = 4, 8
#: The state after a message of a role has that role's number; the state before any message is 0.
STATES = range(4)
#: The role that an inserted or turned message gets in each state.
WANTED = (USER, USER, ASSISTANT, USER)
#: What is left to pay in each state once all messages are used: inserting those that are missing.
AT_END = (0, 10, 5, 0)
DELETE, INSERT, TURN, STAY_CUT = 2, 5, 1, 5
Costs = tuple[int, ...]


def least(message: int) -> int:
    """The least that any edit of a message costs."""
    return DELETE if message >= CUT else TURN if message == OTHER else 0


@lru_cache(100_000)
def search(messages: bytes, state: int, after: Costs) -> tuple[str, int]:
    """The edits of a block from a state on, and their cost with what ``after`` asks of the state they end in."""
    rest = [min(after)]
    for message in reversed(messages):
        rest.append(rest[-1] + least(message))
    rest.reverse()
    failed: dict[tuple[int, int], int] = {}

    def accepted(i: int, state: int, left: int) -> str | None:
        if rest[i] > left or failed.get((i, state), -1) >= left:
            return None
        if i == len(messages):
            return "" if after[state] <= left else None
        role, extra = messages[i] % CUT, STAY_CUT if messages[i] & CUT else 0
        ways = [("D", i + 1, state, DELETE), ("I", i, WANTED[state], INSERT)]
        if not messages[i] & GONE:
            if role == WANTED[state] or role == SYSTEM and not state:
                ways.append(("K", i + 1, role, extra))
            ways.append(("R", i + 1, WANTED[state], TURN + extra))
        for letter, following, then, cost in ways:
            path = accepted(following, then, left - cost)
            if path is not None:
                return letter + path
        failed[i, state] = left
        return None

    bound = rest[0]
    while (path := accepted(0, state, bound)) is None:
        bound += 1
    return path, bound


@lru_cache(100_000)
def block_costs(messages: bytes) -> tuple[Costs, ...]:
    """The least cost of getting through a block from each state (row) to each other (column)."""
    def cost(start: int, end: int) -> int:
        # Nothing leads back to the start, and only a kept first message leads behind a system message.
        opening = end == SYSTEM and start == 0 and any(m % CUT == SYSTEM and not m & GONE for m in messages)
        if end in (0, SYSTEM) and start != end and not opening:
            return NEVER
        return search(messages, start, tuple(0 if s == end else NEVER for s in STATES))[1]

    return tuple(tuple(cost(a, b) for b in STATES) for a in STATES)


def joined(first: tuple[Costs, ...], second: tuple[Costs, ...]) -> tuple[Costs, ...]:
    """The costs of crossing one stretch of messages and then the next."""
    return tuple(tuple(min(NEVER, *(row[k] + second[k][b] for k in STATES)) for b in STATES) for row in first)


def blocks(messages: bytes) -> list[bytes]:
    return [messages[k:k + BLOCK] for k in range(0, len(messages), BLOCK)]


def crossing(messages: bytes) -> tuple[Costs, ...]:
    """The least costs of getting through any number of messages."""
    return reduce(joined, map(block_costs, blocks(messages)))


def before(costs: tuple[Costs, ...], after: Costs) -> Costs:
    """What each state has to pay in front of a stretch, given what is to pay behind it."""
    return tuple(min(NEVER, *(row[b] + after[b] for b in STATES)) for row in costs)


def cheapest_edits(messages: bytes, state: int = 0, after: Costs = AT_END) -> tuple[str, int, int]:
    """The edits of some messages, the state they lead to, and their cost (what comes after left out).

    ``state`` is the one before the first message; ``after`` says what the rest
    of the conversation costs from each state.
    """
    parts = blocks(messages)
    ahead = [after]
    for part in reversed(parts[1:]):
        ahead.append(before(block_costs(part), ahead[-1]))
    letters, cost = [], 0
    for part in parts:
        after = ahead.pop()
        base = min(after)
        path, paid = search(part, state, tuple(min(NEVER, c - base) for c in after))
        end = follow(part, path, state)
        letters.append(path)
        cost, state = cost + paid - (after[end] - base), end
    return "".join(letters), state, cost


def follow(messages: bytes, path: str, state: int) -> int:
    """The state that a path of edits leads to."""
    at = iter(messages)
    for letter in path:
        role = WANTED[state] if letter == "I" else next(at) % CUT
        state = state if letter == "D" else role if letter == "K" else WANTED[state]
    return state

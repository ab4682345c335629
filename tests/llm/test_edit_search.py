import heapq
import random

from tributary.llm import edit_search as E


def brute_force(messages):
    """Cheapest first, then in the order of the letters, over all edits."""
    heap, seen = [(0, "", 0, 0)], set()
    while heap:
        cost, path, i, state = heapq.heappop(heap)
        if i == len(messages) and state in (0, 3):
            return path, cost
        if (i, state) in seen:
            continue
        seen.add((i, state))
        turned = {0: 2, 1: 2, 2: 3, 3: 2}[state]
        heapq.heappush(heap, (cost + 5, path + "I", i, turned))
        if i < len(messages):
            m = messages[i]
            heapq.heappush(heap, (cost + 2, path + "D", i + 1, state))
            if m < 8:
                cut = 5 * (m >= 4)
                heapq.heappush(heap, (cost + 1 + cut, path + "R", i + 1, turned))
                if (state, m % 4) in {(0, 1), (0, 2), (1, 2), (3, 2), (2, 3)}:
                    heapq.heappush(heap, (cost + cut, path + "K", i + 1, m % 4))


def test_edits_are_the_cheapest_and_first():
    random.seed(2)
    for n in [*range(9)] * 40 + [15, 16, 17, 33, 50] * 6:
        usual = [E.USER if k % 2 else E.ASSISTANT for k in range(n)]
        messages = bytes(random.choice([*range(12), u, u, u, u]) for u in usual)
        path, cost = brute_force(messages)
        got, state, paid = E.cheapest_edits(messages)
        # Messages that are missing at the end are inserted there.
        assert got + "I" * (E.AT_END[state] // 5) == path and paid + E.AT_END[state] == cost


def test_stretches_join_up():
    random.seed(3)
    for _ in range(30):
        messages = bytes(random.randrange(12) for _ in range(70))
        whole, _, cost = E.cheapest_edits(messages)
        later = E.before(E.crossing(messages[40:]), E.AT_END)
        one, state, a = E.cheapest_edits(messages[:40], 0, later)
        two, _, b = E.cheapest_edits(messages[40:], state)
        assert (one + two, a + b) == (whole, cost)


def test_a_long_row_takes_bounded_work():
    path, state, cost = E.cheapest_edits(bytes([E.USER]) * 20_001)
    # Every second message is turned, and one is deleted.
    assert len(path) == 20_001 and cost + E.AT_END[state] == 10_002

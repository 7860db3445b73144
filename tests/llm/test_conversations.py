import hashlib
import heapq
import random

from codebook.llm.conversations import Repair, repair_conversations

LEGAL_AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_repair(turns):
    """Cheapest edits by a search over (turns taken, last initial, all edits so far), smallest cost and letters first."""
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, last, lines = heapq.heappop(queue)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()
        for initial, role in (("u", "user"), ("a", "assistant")):
            if initial in LEGAL_AFTER[last]:
                heapq.heappush(queue, (cost + 3, audit + "I", at, initial, (*lines, role + ":")))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, last, lines))
            extra = 3 if fault == "truncated" else 0
            if fault not in ("blank", "duplicate"):
                if role[:1] and role[:1] in LEGAL_AFTER[last]:
                    heapq.heappush(queue, (cost + extra, audit + "K", at + 1, role[:1], (*lines, f"{role}:{text}")))
                for initial, new in (("u", "user"), ("a", "assistant")):
                    if initial in LEGAL_AFTER[last]:
                        heapq.heappush(queue, (cost + 3 + extra, audit + "R", at + 1, initial, (*lines, f"{new}:{text}")))


def plain_row(turns):
    """Faults, counts and repair of one conversation given as (turn, role, text)."""
    turns = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in turns),
                   key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2]))
    seen, marked = set(), []
    for _, role, text in turns:
        bare = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        marked.append((role, text, fault))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults = [sum(f == kind for _, _, f in marked) for kind in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
    return (gaps, *faults, illegal, *plain_repair(marked))


# Turns made up for the tests, with faults of every kind.
def made_up_turns(draw, length):
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", "One. Two", None, "Fine. "]
    return [(draw.choice([None, *range(length)]), draw.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]),
             draw.choice(texts) if draw.random() < 0.6 else f"Text {draw.random()}.") for _ in range(length)]


def test_repairs_equal_a_full_search(spark):
    draw = random.Random(3)
    talks = {i: made_up_turns(draw, draw.randint(1, 9)) for i in range(400)}
    rows = [(i, *turn, "other", i) for i, turns in talks.items() for turn in turns]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string, cost int").repartition(5)
    got = {r[0]: tuple(r)[1:] for r in repair_conversations(turns).collect()}
    assert got == {i: plain_row(turns) for i, turns in talks.items()}


def test_one_long_conversation_stays_small_in_memory():
    draw, repair, undecided = random.Random(4), Repair(), 0
    for i in range(20_000):
        repair.turn("assistant" if i % 2 else "user", "Text.", draw.random() < 0.05, draw.random() < 0.05)
        undecided = max(undecided, max(step.depth for _, step in repair.best.values()) - repair.root.depth)
    assert undecided < 200
    cost, audit, _ = repair.finish()
    assert cost > 0 and len(audit) >= 20_000


def test_a_null_id_and_an_empty_table(spark):
    turns = spark.createDataFrame([(None, 0, "user", "Hello."), (None, 1, "assistant", "Good day.")],
                                  "conv_id long, turn int, role string, text string")
    (row,) = repair_conversations(turns).collect()
    assert (row.conv_id, row.cost, row.audit) == (None, 0, "KK")
    assert repair_conversations(turns.limit(0)).count() == 0

"""Repairs the order of roles in conversations with the fewest and cheapest edits.

A repaired conversation has an optional system turn and then user and assistant
turns in strict alternation, ending with the assistant, or no turn at all.  The
cheapest edits come from a Viterbi search over the turns in order.  Its survivors
(the best edits so far for each state of the roles) are branches of one tree that
counts the references to each of its steps.  As soon as all survivors share their
first steps, these are final and leave memory as text and digest.  So a worker
holds the undecided turns only, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codebook.llm.tables import map_batches

REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
BLANKS = " \t\n\x0b\x0c\r"

#: States of the roles kept so far: nothing, a system turn, a user turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state that a role's initial leads to from each state.
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
ROLE = {USER: "user", ASSISTANT: "assistant"}

REPAIR_COLUMNS = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                  "repaired_sha256 string")


class Step:
    """One edit; ``refs`` counts the steps that follow it and the survivors that end in it."""

    __slots__ = ("before", "edit", "line", "depth", "refs")

    def __init__(self, before: Step | None, edit: str, line: tuple[str, str] | None):
        self.before, self.edit, self.line, self.refs = before, edit, line, 0
        self.depth = before.depth + 1 if before else 0


def _earlier(a: tuple, b: tuple) -> bool:
    """Whether option a (cost, step before, edit, ...) beats b: by cost, else by the edits since they parted, in ASCII order.

    Options of equal cost over the same turns are never a prefix of one another, as each further insertion costs.
    """
    if a[0] != b[0]:
        return a[0] < b[0]
    x, y, left, right = a[1], b[1], [a[2]], [b[2]]
    while x is not y:
        if x.depth >= y.depth:
            left.append(x.edit)
            x = x.before
        else:
            right.append(y.edit)
            y = y.before
    return "".join(reversed(left)) < "".join(reversed(right))


class Repair:
    """The search over one conversation, turn by turn."""

    def __init__(self):
        self.root = Step(None, "", None)
        self.root.refs = 1
        self.best: dict[int, tuple[int, Step]] = {NOTHING: (0, self.root)}
        self.audit: list[str] = []
        self.digest, self.empty = hashlib.sha256(), True

    def _survive(self, options: dict[int, tuple]) -> None:
        """Makes the chosen options the survivors and lets go of steps that nothing refers to any more."""
        old = [step for _, step in self.best.values()]
        self.best = {}
        for state, (cost, before, edit, line) in options.items():
            step = before if edit == "" else Step(before, edit, line)
            if edit:
                before.refs += 1
            step.refs += 1
            self.best[state] = (cost, step)
        for step in old:
            step.refs -= 1
            while not step.refs and step.before is not None:
                step = step.before
                step.refs -= 1

    def _insert(self) -> None:
        """Adds the options to insert a user or an assistant turn here."""
        options = {state: (cost, step, "", None) for state, (cost, step) in self.best.items()}
        for state, nexts in ((NOTHING, USER), (SYSTEM, USER), (ASSISTANT, USER)):
            if state in self.best:
                cost, step = self.best[state]
                self._offer(options, nexts, (cost + INSERT, step, "I", (ROLE[nexts], "")))
        self._survive(options)
        if USER in self.best:
            options = {state: (cost, step, "", None) for state, (cost, step) in self.best.items()}
            cost, step = self.best[USER]
            self._offer(options, ASSISTANT, (cost + INSERT, step, "I", (ROLE[ASSISTANT], "")))
            self._survive(options)

    @staticmethod
    def _offer(options: dict[int, tuple], state: int, option: tuple) -> None:
        if state not in options or _earlier(option, options[state]):
            options[state] = option

    def turn(self, role: str, text: str, must_go: bool, unfinished: bool) -> None:
        """Takes the next turn; ``must_go`` marks one that can't stay, ``unfinished`` one that costs extra if it does."""
        self._insert()
        options: dict[int, tuple] = {}
        extra = UNFINISHED if unfinished else 0
        for state, (cost, step) in self.best.items():
            self._offer(options, state, (cost + DELETE, step, "D", None))
            if must_go:
                continue
            kept = NEXT[state].get(role[:1])
            if kept is not None:
                self._offer(options, kept, (cost + extra, step, "K", (role, text)))
            new = ASSISTANT if state == USER else USER
            self._offer(options, new, (cost + REROLE + extra, step, "R", (ROLE[new], text)))
        self._give_up_hopeless(options)
        self._survive(options)
        if self.root.refs == 1:
            self._settle(next(iter(self.best.values()))[1])

    @staticmethod
    def _give_up_hopeless(options: dict[int, tuple]) -> None:
        """Drops survivors without a user turn that can't win any more; else they would keep every turn undecided.

        Whatever they do later can also follow an assistant turn, but for a system turn, which must go there.
        """
        costs = [options[state][0] + more for state, more in ((ASSISTANT, 0), (USER, INSERT)) if state in options]
        for state, more in ((NOTHING, DELETE), (SYSTEM, 0)):
            if costs and state in options and options[state][0] > min(costs) + more:
                del options[state]

    def _settle(self, step: Step) -> None:
        """Emits the steps that all survivors share."""
        path = []
        while step is not self.root:
            path.append(step)
            step = step.before
        while path and self.root.refs == 1:
            self.root = path.pop()
            self._emit(self.root)
            self.root.before = self.root.line = None

    def _emit(self, step: Step) -> None:
        self.audit.append(step.edit)
        if step.line is not None:
            self.digest.update((("" if self.empty else "\n") + f"{step.line[0]}:{step.line[1]}").encode())
            self.empty = False

    def finish(self) -> tuple[int, str, str]:
        """Cost, edits and digest of the cheapest repair."""
        self._insert()
        options: dict[int, tuple] = {}
        for state in (NOTHING, ASSISTANT):
            if state in self.best:
                self._offer(options, 0, (*self.best[state], "", None))
        cost, step, _, _ = options[0]
        path = []
        while step is not self.root:
            path.append(step)
            step = step.before
        for step in reversed(path):
            self._emit(step)
        return cost, "".join(self.audit), self.digest.hexdigest()


class _Conversation:
    """Counts and repair of the conversation that is being read."""

    def __init__(self, key):
        self.key, self.repair, self.before = key, Repair(), None
        self.first = self.last = None
        self.turns = self.illegal = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}

    def add(self, turn, role: str, text: str, fault: str | None) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        if self.before is not None and self.before + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = role[:1]
        if fault:
            self.faults[fault] += 1
        self.repair.turn(role, text, fault in ("blank", "duplicate"), fault == "truncated")

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return (self.key, gaps, *self.faults.values(), self.illegal, *self.repair.finish())


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repairs the conversations of a partition, in which each one's turns follow one another."""
    names = ["conv_id", *(c.split()[0] for c in REPAIR_COLUMNS.split(", "))]
    current, rows, kind = None, [], None

    def written() -> pa.RecordBatch:
        columns = list(zip(*rows))
        return pa.RecordBatch.from_arrays([pa.array(columns[0], kind), *(pa.array(c) for c in columns[1:])], names)

    for batch in batches:
        kind = batch.column("conv_id").type
        for key, turn, role, text, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault"))):
            if current is None or key != current.key:
                if current is not None:
                    rows.append(current.row())
                current = _Conversation(key)
            current.add(turn, role, text, fault)
        if len(rows) >= 1000:
            yield written()
            rows = []
    if current is not None:
        rows.append(current.row())
        yield written()


def with_faults(turns: DataFrame) -> DataFrame:
    """Adds ``fault`` to every turn: blank, duplicate (role and text seen earlier), truncated (no end mark), or null."""
    seen = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    bare = F.btrim("text", F.lit(BLANKS))
    fault = (F.when(bare == "", "blank").when(F.row_number().over(seen) > 1, "duplicate")
             .when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return turns.withColumn("fault", fault)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and a digest of the repaired turns.

    ``turns`` has conv_id, turn (an integer), role and text.  A conversation's
    turns are taken by number, null first, and those of one number by role and
    text; a null role or text counts as one space.  ``audit`` has a letter per
    edit: K(eep), R(ole changed), D(elete), I(nsert an empty turn); of equally
    cheap repairs the one whose letters come first in ASCII order counts.
    ``repaired_sha256`` covers the repaired turns as lines ``role:text``.  Null
    ids form one conversation; an empty table gives no rows; other columns play no part.
    """
    space = F.lit(" ")
    rows = with_faults(turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"),
                                    F.coalesce("text", space).alias("text")))
    kind = turns.schema["conv_id"].dataType.simpleString()
    repeats_last = F.coalesce(F.col("fault") == "duplicate", F.lit(False))
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", repeats_last)
            .transform(map_batches, _repair, f"conv_id {kind}, {REPAIR_COLUMNS}"))

"""Repairing the structure of conversations at the least cost.

A conversation should be one optional system message and then pairs of a user's
and an assistant's message. Messages can be kept, given another role, deleted or
inserted; each edit has a cost, and the cheapest list of edits is the audit.

What the best edits are depends only on the messages' roles and faults, which
make a short signature, one character for each message. An automaton reads
signatures from the end. All conversations that end alike share its nodes, and
so do all endings that cost the same from every state of the grammar, so the
automaton stays small whatever the conversations. Each node knows, for each
state of the grammar, the cheapest edits from there on: their cost, the next
edits, and where the rest of the audit continues. This is worked out once, and
repairing a conversation is one walk back and one walk forth.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# What comes before a message: nothing, a system message, a user's or an assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
STATES = (NOTHING, SYSTEM, USER, ASSISTANT)
RENAME, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
# Characters of a signature: the initial of the role (o: another one), in upper case for a text that is cut
# off; a blank message; one that repeats an earlier one.
SYMBOLS = "suaoSUAObd"
WHITE_SPACE = " \t\n\x0b\f\r"
ROLES = {USER: "user", ASSISTANT: "assistant"}


class Step(NamedTuple):
    """The edits up to and including the next message: ``inserts`` new messages, then ``edit``."""

    inserts: int
    edit: str  # K(eep), R(ename), D(elete), or nothing after the last message
    after: int

    @property
    def audit(self) -> str:
        return "I" * self.inserts + self.edit


class Node(NamedTuple):
    """An ending of conversations, for each state of the grammar before it.

    ``costs`` are relative to the least of them. ``ranks`` order the audits from
    here on alphabetically.
    """

    costs: tuple[int, ...]
    ranks: tuple[int, ...]


def _next(state: int) -> int:
    """The only role that may be inserted after ``state``."""
    return ASSISTANT if state == USER else USER


def _steps(symbol: str, state: int) -> Iterator[tuple[int, Step]]:
    """The ways to treat the next message, with their costs. More than two inserts never help."""
    for inserts in range(3):
        spent = inserts * INSERT
        yield spent + DELETE, Step(inserts, "D", state)
        if symbol not in "bd":
            spent += CUT_OFF * symbol.isupper()
            yield spent + RENAME, Step(inserts, "R", _next(state))
            role = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(symbol.lower())
            if role == _next(state) or role == SYSTEM and state == NOTHING:
                yield spent, Step(inserts, "K", role)
        state = _next(state)


def _ranked(audits: list[tuple[str, int]]) -> tuple[int, ...]:
    order = {a: i for i, a in enumerate(sorted(set(audits)))}
    return tuple(order[a] for a in audits)


# After the last message: a user's needs an answer, and a system message a pair.
LAST_STEPS = tuple(Step({SYSTEM: 2, USER: 1}.get(s, 0), "", ASSISTANT) for s in STATES)
END = Node(tuple(s.inserts * INSERT for s in LAST_STEPS), _ranked([(s.audit, 0) for s in LAST_STEPS]))


@cache
def before(symbol: str, node: Node) -> tuple[Node, int, tuple[Step, ...]]:
    """The node of an ending that ``symbol`` makes longer, how much dearer it is at least, and its next steps.

    No step's audit begins with another's, so comparing two steps, and only then
    what follows them, compares whole audits.
    """
    best = [min((cost + node.costs[step.after], step.audit, node.ranks[step.after], step) for cost, step in _steps(symbol, state))
            for state in STATES]
    least = min(b[0] for b in best)
    return Node(tuple(b[0] - least for b in best), _ranked([b[1:3] for b in best])), least, tuple(b[3] for b in best)


class Repair(NamedTuple):
    """``rows`` numbers the message that each repaired one comes from, -1 for a new one; ``roles`` are their new roles."""

    cost: int
    audit: str
    rows: list[int]
    roles: list[str | None]


def repair(signature: str) -> Repair:
    """The cheapest edits of a conversation; of several, those whose audit comes first alphabetically."""
    node, cost, steps = END, 0, [LAST_STEPS]
    for symbol in reversed(signature):
        node, dearer, step = before(symbol, node)
        cost += dearer
        steps.append(step)
    cost += node.costs[NOTHING]
    state, audit, rows, roles = NOTHING, [], [], []
    for row, step in enumerate(reversed(steps)):
        inserts, edit, after = step[state]
        audit.append("I" * inserts + edit)
        for _ in range(inserts):
            state = _next(state)
            rows.append(-1)
            roles.append(ROLES[state])
        if edit in ("K", "R"):
            rows.append(row)
            roles.append(ROLES[after] if edit == "R" else None)
        state = after
    return Repair(cost, "".join(audit), rows, roles)


def _repairs(signatures: pd.Series) -> pd.DataFrame:
    found = {s: repair(s) for s in signatures.unique()}
    return pd.DataFrame([found[s] for s in signatures], columns=Repair._fields)


def _symbol(role: Column, text: Column, repeated: Column) -> Column:
    """A message's character in the signature."""
    visible = F.rtrim(text, F.lit(WHITE_SPACE))
    initial = F.when(F.left(role, F.lit(1)).isin("s", "u", "a"), F.left(role, F.lit(1))).otherwise(F.lit("o"))
    return (F.when(visible == "", F.lit("b")).when(repeated, F.lit("d"))
            .when(F.right(visible, F.lit(1)).isin(".", "!", "?"), initial).otherwise(F.upper(initial)))


def repaired_conversations(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                           text: str = "text") -> DataFrame:
    """One row per conversation: its faults, and its messages after the cheapest repair.

    - ``gaps``: turns missing between the first and the last.
    - ``blank``, ``duplicate``, ``truncated``: messages with that fault, each counted
      for its first one: no visible character, role and text seen earlier in the
      conversation, no final full stop, exclamation or question mark.
    - ``illegal``: neighbours other than system-user, user-assistant and
      assistant-user, by the initials of their roles.
    - ``cost`` and ``audit``: K(eep) is free, R(ename the role) and I(nsert an empty
      message) cost 2, D(elete) costs 3 and is the only way for blank and duplicate
      messages; a truncated message that stays costs 1.
    - ``repaired``: the ``role`` and ``text`` of the messages that result.

    Messages are ordered by turn, null turns first, and within a turn by role and
    text. Null roles and texts count as empty. A conversation is one training
    text, so it has to fit into memory as a row.
    """
    rows = messages.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                           F.coalesce(text, F.lit("")).alias("text")).repartition("conversation")
    rows = rows.withColumn("copy", F.row_number().over(Window.partitionBy("conversation", "role", "text").orderBy("turn")))
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise(F.lit("o"))
    rows = rows.withColumn("symbol", _symbol(F.col("role"), F.col("text"), F.col("copy") > 1)).withColumn("initial", initial)
    whole = rows.groupBy("conversation").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text", "copy", "symbol", "initial"))).alias("given"))
    turns = F.filter("given.turn", lambda t: t.isNotNull())
    edits = F.pandas_udf(_repairs, "cost long, audit string, rows array<int>, roles array<string>")
    whole = whole.withColumn("signature", F.array_join("given.symbol", "")).withColumn("repair", edits("signature"))

    def result(line: Column) -> Column:
        source = F.get("given", line["rows"])
        return F.struct(F.coalesce(line["roles"], source["role"]).alias("role"), F.coalesce(source["text"], F.lit("")).alias("text"))

    def count(pattern: str, of: Column = F.col("signature")) -> Column:
        return F.regexp_count(of, F.lit(pattern)).cast("long")

    return whole.select(
        F.col("conversation").alias(conversation),
        F.coalesce(F.array_max(turns) - F.array_min(turns) + 1 - F.size(F.array_distinct(turns)), F.lit(0)).cast("long").alias("gaps"),
        count("b").alias("blank"), count("d").alias("duplicate"), count("[SUAO]").alias("truncated"),
        count("(?=..)(?!su|ua|au)", F.array_join("given.initial", "")).alias("illegal"), "repair.cost", "repair.audit",
        F.transform(F.arrays_zip("repair.rows", "repair.roles"), result).alias("repaired"))

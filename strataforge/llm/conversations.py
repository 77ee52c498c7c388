"""Repairing the structure of damaged conversations.

A sound conversation is a system message, if any, and then pairs of a user's
and an assistant's message. Rows are kept, deleted, given another role or
supplemented by empty messages, at the least total cost.

Every row becomes one character that says what its role allows and what is
wrong with it. Only these characters are brought together, a block of turns
at a time and then a conversation at a time, which takes no more room than
the list of edits that is the result. Texts stay in their blocks, so a very
long conversation is repaired by many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turn numbers whose rows are handled together.
BLOCK_TURNS = 1024

REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
#: A point of a conversation: nothing said yet, or the role that spoke last.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = (USER, USER, ASSISTANT, USER)
#: The character of a row is this one plus 4 * role (system, user, assistant, other) + fault.
_FIRST = ord("A")
#: Edits in the order of their names: delete, insert a user's or an assistant's message, keep, make a user's or an assistant's.
_LETTERS = np.frombuffer(b"\0DuaKUA", np.uint8)
_NAMES = str.maketrans("uaUA", "IIRR")
_PIECE = "[ua]*[DKUA](?:[ua]+$)?"
_NEVER = 1 << 40


class _Planner:
    """The least costs of all points, worked out from the end backwards.

    Only the differences between a point's four costs decide what is best
    before it, and few differences occur, so each is worked out once."""

    def __init__(self):
        self.known: dict[tuple[int, tuple[int, ...]], tuple[int, tuple[int, ...], int]] = {}
        self.labels: list[list[int]] = []
        self.offsets: list[list[int]] = []
        self.end = self._settle([[(0, 0, s)] if s in (START, ASSISTANT) else [] for s in range(4)])

    def before(self, code: int, after: tuple[int, ...]) -> tuple[int, tuple[int, ...], int]:
        """For a row and the costs after it: the number of the point before
        it, that point's costs less their minimum, and the minimum."""
        found = self.known.get((code, after))
        if found is None:
            role, fault = divmod(code - _FIRST, 4)
            extra = CUT_OFF if fault == TRUNCATED else 0
            arcs = []
            for state in range(4):
                arcs.append([(DELETE + after[state], 1, 4 + state)])
                if fault in (BLANK, DUPLICATE):
                    continue
                said = _NEXT[state]
                arcs[-1].append((REROLE + extra + after[said], 5 if said == USER else 6, 4 + said))
                kept = SYSTEM if (role, state) == (0, START) else said if role + 1 == said else None
                if kept is not None:
                    arcs[-1].append((extra + after[kept], 4, 4 + kept))
            found = self.known[code, after] = self._settle(arcs)
        return found

    def _settle(self, arcs: list[list[tuple[int, int, int]]]) -> tuple[int, tuple[int, ...], int]:
        """Let each state also insert a message, and keep its least edit among the cheapest."""
        costs = [min((cost for cost, *_ in state), default=_NEVER) for state in arcs]
        for _ in range(3):
            costs = [min(cost, INSERT + costs[_NEXT[s]]) for s, cost in enumerate(costs)]
        best = []
        for s, cost in enumerate(costs):
            inserted = (INSERT + costs[_NEXT[s]], 2 if _NEXT[s] == USER else 3, _NEXT[s])
            best.append(min((label, offset) for c, label, offset in [*arcs[s], inserted] if c == cost))
        self.labels.append([label for label, _ in best])
        self.offsets.append([offset for _, offset in best])
        least = min(costs)
        return len(self.labels) - 1, tuple(c - least for c in costs), least


def _least_plans(labels: np.ndarray, target: np.ndarray, starts: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The edits from each start to its end: the distinct plans, and each start's plan.

    Nodes are ranked by their next edit, then by their next 2, 4, 8 and so on:
    the rank of a node and that of the node its pointer leads to give the rank
    for twice the length, and the pointer's pointer is the doubled one. Nodes
    of equal rank have equal plans, each of which is read once along the
    doubled pointers."""
    rank, length, pointers = labels.astype(np.int64), (labels > 0).astype(np.int64), [target]
    while (labels[pointers[-1]] > 0).any():
        ahead = pointers[-1]
        length = length + length[ahead]
        rank = np.unique(rank * (len(rank) + len(_LETTERS)) + rank[ahead], return_inverse=True)[1]
        pointers.append(ahead[ahead])
    _, first, plan = np.unique(rank[starts], return_index=True, return_inverse=True)
    sizes = length[starts[first]]
    ends = np.cumsum(sizes)
    step = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes)
    node = np.repeat(starts[first], sizes)
    for power, ahead in enumerate(pointers):
        node = np.where(step >> power & 1, ahead[node], node)
    text = _LETTERS[labels[node]].tobytes().decode()
    return [text[end - size : end] for size, end in zip(sizes, ends)], plan


def _plans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The report of each conversation and the edits of each of its blocks."""
    planner = _Planner()
    names = ["conversation", "block", "edits", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    for batch in batches:
        if not batch.num_rows:
            continue
        blocks = batch.column("blocks").to_pylist()
        codes = ["".join(block["codes"] for block in conversation) for conversation in blocks]
        points, costs = [], []
        for conversation in codes:
            number, after, cost = planner.end
            own = [number]
            for code in reversed(conversation.encode()):
                number, after, least = planner.before(code, after)
                own.append(number)
                cost += least
            points += reversed(own)
            costs.append(cost + after[START])
        sizes = np.array([len(conversation) for conversation in codes])
        starts = 4 * (np.cumsum(sizes + 1) - sizes - 1)
        labels = np.array(planner.labels)[points].ravel()
        target = (4 * np.arange(len(points))[:, None] + np.array(planner.offsets)[points]).ravel()
        plans, plan = _least_plans(labels, target, starts)

        rows = np.frombuffer("".join(codes).encode(), np.uint8) - _FIRST
        owner = np.repeat(np.arange(len(codes)), sizes)
        per = lambda found: np.bincount(owner[: len(found)][found], minlength=len(codes))
        said, then = rows[:-1] // 4, rows[1:] // 4
        fits = ((said == 0) & (then == 1)) | ((said == 1) & (then == 2)) | ((said == 2) & (then == 1))
        counts = [per(rows % 4 == fault) for fault in (BLANK, DUPLICATE, TRUNCATED)] + [per(~fits & (owner[:-1] == owner[1:]))]

        keys, out = [], []
        for i, conversation in enumerate(blocks):
            edits = plans[plan[i]]
            report = [*(int(count[i]) for count in counts), costs[i], edits.translate(_NAMES)]
            pieces = re.findall(_PIECE, edits) if len(conversation) > 1 else []
            for block in conversation:
                part = edits if len(conversation) == 1 else "".join(pieces[: len(block["codes"])])
                del pieces[: len(block["codes"])]
                keys.append(i)
                out.append([block["block"], part, *report])
                report = [None] * len(report)
        types = [pa.int64(), pa.string(), *[pa.int64()] * 5, pa.string()]
        columns = [pa.array(column, kind) for column, kind in zip(zip(*out), types)]
        yield pa.RecordBatch.from_arrays([batch.column("conversation").take(pa.array(keys)), *columns], names)


def repair_conversations(
    rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Find the cheapest edits that make every conversation sound.

    Rows count in the order of their turns, NULL first, then by role and
    text. A blank row and one whose role and text came before must go; a row
    that doesn't end a sentence costs `CUT_OFF` unless it goes. Of equally
    cheap edits, those whose initials come first alphabetically are taken. A
    NULL role or text counts as empty, a NULL id is a conversation of its own,
    and an empty table gives two empty ones.

    Returns the repaired messages (id, `place`, by which they sort, role,
    text) and a report with a row for each id: `gaps` (turn numbers that no
    row has between the first and the last), rows that are `blank`,
    `duplicate` or `truncated`, `illegal` successions of roles, the `cost`
    and the `audit`: the initials of Delete, Insert, Keep and Rerole in order.
    """
    empty = lambda name: F.coalesce(F.col(f"`{name}`").cast("string"), F.lit(""))
    turn = F.col(f"`{turn_col}`")
    rows = rows.select(
        F.struct(F.col(f"`{id_col}`").alias("id")).alias("conversation"), F.coalesce(F.floor(turn / BLOCK_TURNS), F.lit(-(1 << 62))).alias("block"),
        turn.alias("turn"), empty(role_col).alias("role"), empty(text_col).alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))

    # What is wrong with each row, without its text.
    initial = F.substring("role", 1, 1)
    kind = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    white = r"\x20\x09-\x0D"
    found = F.when(~F.col("text").rlike(f"[^{white}]"), BLANK).when(~F.col("text").rlike(rf"[.!?][{white}]*\z"), TRUNCATED).otherwise(SOUND)
    when = F.struct(F.col("turn").isNotNull(), "turn")
    short = rows.select("conversation", "block", "turn", "role", "digest", when.alias("when"), kind.alias("kind"), found.alias("found"))
    message = ["conversation", "role", "digest"]
    repeated = short.groupBy(*message).agg(F.min("when").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    short = short.join(repeated, message, "left")
    row = F.struct("when", "role", "digest", "kind", "found", (F.col("when") > F.col("first")).alias("later"))
    blocks = short.groupBy("conversation", "block").agg(
        F.array_sort(F.collect_list(row)).alias("rows"), F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("turns"))

    def code(x: Column, i: Column) -> Column:
        last = F.get("rows", i - 1)
        again = (last["when"] == x["when"]) & (last["role"] == x["role"]) & (last["digest"] == x["digest"])
        seen = F.coalesce(x["later"], F.lit(False)) | F.coalesce(again, F.lit(False))
        return F.char(F.lit(_FIRST) + 4 * x["kind"] + F.when(seen & (x["found"] != BLANK), DUPLICATE).otherwise(x["found"]))

    blocks = blocks.withColumn("codes", F.array_join(F.transform("rows", code), ""))
    gathered = blocks.groupBy("conversation").agg(
        F.array_sort(F.collect_list(F.struct("block", "codes"))).alias("blocks"),
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).cast("long").alias("gaps"))
    key = rows.schema["conversation"].dataType.simpleString()
    plans = gathered.select("conversation", "blocks").mapInArrow(
        _plans, f"conversation {key}, block long, edits string, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    report = plans.where("audit IS NOT NULL").join(gathered.select("conversation", "gaps"), "conversation").select(
        F.col("conversation.id").alias(id_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    # A row's piece of the plan: messages inserted before it, its own edit and, for the last row, messages inserted after it.
    number = F.row_number().over(Window.partitionBy("conversation", "block").orderBy("when", "role", "digest")) - 1
    placed = rows.withColumn("when", when).withColumn("number", number).join(plans.select("conversation", "block", "edits"), ["conversation", "block"])
    piece = F.get(F.regexp_extract_all("edits", F.lit(_PIECE), F.lit(0)), F.col("number"))
    letters = placed.select("*", F.posexplode(F.split(piece, "")).alias("step", "edit")).where("edit NOT IN ('D', '')")
    role = F.when(F.col("edit") == "K", F.col("role")).when(F.lower("edit") == "u", "user").otherwise("assistant")
    messages = letters.select(
        F.col("conversation.id").alias(id_col), F.struct("block", "number", "step").alias("place"), role.alias(role_col),
        F.when(F.col("edit").isin("u", "a"), "").otherwise(F.col("text")).alias(text_col))
    return messages, report

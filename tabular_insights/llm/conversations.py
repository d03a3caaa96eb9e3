"""Repair the structure of conversations with the cheapest edits.

A whole conversation has turns of user and assistant in alternation, after at most one system
turn.  Turns may be kept, given another role, deleted or inserted, each at its price.  Every
way to edit a conversation is a path through a lattice whose nodes are (turns read, role of the
last turn written); the cheapest path is searched from both ends at once.

Long conversations are cut into segments.  Each is solved for every role that it can start and
end with, and these results are joined, so no search grows with the conversation.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from heapq import heappop, heappush

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_insights.operators.sequence import assign_sequence
from tabular_insights.session import ensure_checkpoint_dir

SEGMENT = 256
RELABEL, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

# What a turn shows, as one letter: initial of its role (s, u, a or another) and fault.
INITIALS, FAULTS = "sua", ("none", "truncated", "duplicate", "blank")
MARKS = "abcdefghijklmnop"

# States: nothing written yet, or the role written last.  Ends are whole conversations.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES, ENDS = range(4), (START, ASSISTANT)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
WRITTEN = {SYSTEM: "s", USER: "u", ASSISTANT: "a"}

Path = tuple[int, str]  # cost and audit: one letter per edit (Keep, Rerole, Delete, Insert)

_INSERTS = [("I", INSERT, old, new) for (old, role), new in NEXT.items() if role != "s"]


@lru_cache(None)
def _edits(mark: str) -> list[tuple[str, int, int, int]]:
    """Edits of one turn: letter, cost, state before and after."""
    initial, fault = divmod(MARKS.index(mark), len(FAULTS))
    found = [("D", DELETE, state, state) for state in STATES]
    if FAULTS[fault] in ("none", "truncated"):
        price = CUT_OFF if FAULTS[fault] == "truncated" else 0
        for (old, role), new in NEXT.items():
            found += [("K", price, old, new)] if role == (INITIALS + "-")[initial] else []
            found += [("R", price + RELABEL, old, new)] if role != "s" else []
    return found


def cheapest(marks: str, entry: int, exits: tuple[int, ...]) -> Path | None:
    """Cheapest edits of the turns from state ``entry`` to one of ``exits``; of equal ones, the least audit.

    Forward and reverse labels hold the least audit too.  Only unchanged turns cost nothing, and
    these move on by one turn, so nodes of one cost are settled in the order of their turns.
    """
    n, best = len(marks), None
    labels: list[dict[tuple[int, int], Path]] = [{(0, entry): (0, "")}, {(n, state): (0, "") for state in exits}]
    heaps: list[list[tuple[int, int, int]]] = [[(0, 0, entry)], [(0, 0, state) for state in exits]]
    settled: list[set[tuple[int, int]]] = [set(), set()]
    if n == 0 and entry in exits:
        best = 0
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best):
        back = int(heaps[1][0] < heaps[0][0])
        own, other, heap = labels[back], labels[1 - back], heaps[back]
        cost, steps, state = heappop(heap)
        at = n - steps if back else steps
        if (at, state) in settled[back]:
            continue
        settled[back].add((at, state))
        audit = own[at, state][1]
        turn = at - 1 if back else at
        edits = [(at, *edit) for edit in _INSERTS]
        if 0 <= turn < n:
            edits += [(at + (-1 if back else 1), *edit) for edit in _edits(marks[turn])]
        for to, letter, price, old, new in edits:
            if (new if back else old) != state:
                continue
            node = (to, old if back else new)
            label = (cost + price, letter + audit if back else audit + letter)
            known = own.get(node)
            if known is None or label < known:
                own[node] = label
                if known is None or label[0] < known[0]:
                    heappush(heap, (label[0], n - to if back else to, node[1]))
                if node in other and (best is None or label[0] + other[node][0] < best):
                    best = label[0] + other[node][0]
    crossings = [(cost + labels[1][node][0], audit + labels[1][node][1]) for node, (cost, audit) in labels[0].items() if node in labels[1]]
    return min(crossings, default=None)


@lru_cache(1 << 16)
def _whole(marks: str) -> dict[tuple[int, int], Path]:
    return {(START, START): cheapest(marks, START, ENDS)}


def _part(marks: str) -> dict[tuple[int, int], Path]:
    """Cheapest edits of a segment from every state to every state that can be reached."""
    ways = {(old, new): cheapest(marks, old, (new,)) for old in STATES for new in STATES}
    return {ends: path for ends, path in ways.items() if path is not None}


def join_parts(parts: list[dict[tuple[int, int], Path]]) -> Path:
    """Cheapest edits of all segments together; neighbours are joined in pairs."""
    while len(parts) > 1:
        joined = []
        for first, second in zip(parts[::2], parts[1::2], strict=False):
            both: dict[tuple[int, int], Path] = {}
            for (old, middle), (cost, audit) in first.items():
                for new in STATES:
                    if (middle, new) in second:
                        path = (cost + second[middle, new][0], audit + second[middle, new][1])
                        both[old, new] = min(path, both.get((old, new), path))
            joined.append(both)
        parts = joined + parts[len(parts) - len(parts) % 2 :]
    return min(path for (old, new), path in parts[0].items() if old == START and new in ENDS)


def written(marks: str, audit: str) -> list[str]:
    """What stands for each turn in the repaired conversation.

    ``=`` is the turn as it is, a capital the turn with that role, a small letter an inserted
    turn; a deleted turn leaves nothing.
    """
    out, state, turn = [""] * len(marks), START, 0
    for letter in audit:
        at = min(turn, len(marks) - 1)
        turn += letter != "I"
        if letter != "D":
            role = INITIALS[MARKS.index(marks[at]) // len(FAULTS)] if letter == "K" else "a" if state == USER else "u"
            state = NEXT[state, role]
            out[at] += {"K": "=", "R": role.upper(), "I": role}[letter]
    return out


def _solve(frames):
    for frame in frames:
        ways = [_whole(marks) if whole else _part(marks) for marks, whole in zip(frame["marks"], frame["whole"], strict=True)]
        rows = [[{"old": old, "new": new, "cost": cost, "audit": audit} for (old, new), (cost, audit) in way.items()] for way in ways]
        yield frame[["first", "segment", "marks"]].assign(ways=rows)


def _join(frames):
    for frame in frames:
        rows = []
        for first, parts in zip(frame["first"], frame["parts"], strict=True):
            marks = "".join(part["marks"] for part in parts)
            cost, audit = join_parts([{(w["old"], w["new"]): (w["cost"], w["audit"]) for w in part["ways"]} for part in parts])
            kinds = [divmod(MARKS.index(mark), len(FAULTS)) for mark in marks]
            initials = "".join((INITIALS + "-")[initial] for initial, _ in kinds)
            faults = [FAULTS[fault] for _, fault in kinds]
            illegal = sum(initials[i : i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1))
            rows.append((first, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, written(marks, audit)))
        yield pd.DataFrame(rows, columns=["first", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "written"])


def _digests(batches):
    """SHA-256 of each conversation's lines, which come in order; batches may cut a conversation."""
    at, state = None, None
    for batch in batches:
        done = []
        for first, lines in zip(batch.column("first").to_pylist(), batch.column("lines").to_pylist(), strict=True):
            if first != at:
                done += [] if at is None else [(at, state.hexdigest())]
                at, state = first, hashlib.sha256(lines.encode())
            else:
                state.update(b"\n" + lines.encode())
        yield _digest_rows(done)
    if at is not None:
        yield _digest_rows([(at, state.hexdigest())])


def _digest_rows(rows: list[tuple[int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())], ["first", "repaired_sha256"])


def repair_conversations(turns: DataFrame, id_col: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """Faults and cheapest repair of every conversation, and the repaired turns.

    ``turns`` has the conversation's id, ``turn``, ``role`` and ``text``.  A conversation's rows
    stand by turn, nulls first, and rows of one turn by role and text; a null role or text counts
    as one space, and rows with a null id are one conversation.  A turn is blank (no character but
    ASCII blanks), else a duplicate (role and text came before), else truncated (doesn't end in
    ``.``, ``!`` or ``?``).

    Returns two tables.  The first has one row per conversation: its id, ``gaps`` (turn numbers
    that are missing between the first and the last), ``blank``, ``duplicate``, ``truncated``,
    ``illegal`` (neighbours whose roles don't follow each other), ``cost``, ``audit`` and
    ``repaired_sha256`` (of all ``role:text`` lines).  The second has the repaired turns: the id,
    ``at`` (order of the rows), ``part`` (order within a row's place), ``role`` and ``text``.
    Empty tables give empty results; other columns are ignored.  Only the last digest reads a
    conversation in one task, as a stream, since SHA-256 has no parts; the audit and one letter
    per turn are held whole.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    blank_as_null = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    rows = turns.select(F.struct(F.col(id_col).alias("id")).alias("conversation"), F.col("turn").cast("long").alias("turn"), blank_as_null("role"), blank_as_null("text"))
    rows = assign_sequence(rows, [F.asc("conversation"), F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")], "at", 0)

    # Columns without texts from here on; a turn's content is known by its digest.
    end = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    light = rows.select("conversation", "turn", "at", F.left("role", F.lit(1)).alias("initial"), end.alias("end"), F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256).alias("content"))
    earliest = light.groupBy("conversation", "content").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    fault = F.when(F.col("end") == "", 3).when(F.col("new").isNull(), 2).when(~F.col("end").isin(".", "!", "?"), 1).otherwise(0)
    initial = F.when(F.col("initial") == "s", 0).when(F.col("initial") == "u", 1).when(F.col("initial") == "a", 2).otherwise(3)
    mark = F.substring(F.lit(MARKS), initial * len(FAULTS) + fault + 1, F.lit(1))
    marked = light.join(earliest, "at", "left").select("conversation", F.floor(F.col("at") / SEGMENT).alias("segment"), F.struct("at", mark.alias("mark")).alias("one"))
    segments = marked.groupBy("conversation", "segment").agg(F.array_sort(F.collect_list("one")).alias("ones")).select(
        "conversation", F.struct("segment", F.col("ones")[0]["at"].alias("first"), F.array_join("ones.mark", "").alias("marks")).alias("part"))

    parts = segments.groupBy("conversation").agg(F.min("part.first").alias("first"), F.collect_list("part").alias("parts"))
    dealt = parts.select("first", F.inline("parts").alias("segment", "start", "marks"), (F.size("parts") == 1).alias("whole")).repartition("first", "segment")
    solved = dealt.drop("start").mapInPandas(_solve, "first long, segment long, marks string, ways array<struct<old:int,new:int,cost:long,audit:string>>")
    joined = solved.groupBy("first").agg(F.array_sort(F.collect_list(F.struct("segment", "marks", "ways"))).alias("parts")).mapInPandas(
        _join, "first long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, written array<string>").checkpoint()

    role = lambda code: F.when(code == "=", F.col("role")).when(F.lower(code) == "u", "user").otherwise("assistant")
    edits = joined.select("first", F.posexplode("written").alias("turn_at", "codes")).where("codes <> ''").select("first", (F.col("first") + F.col("turn_at")).alias("at"), "codes")
    repaired = rows.join(edits, "at").select("conversation", "first", "at", F.transform(F.regexp_extract_all("codes", F.lit("."), F.lit(0)), lambda code: F.struct(
        role(code).alias("role"), F.when(code.isin("u", "a"), "").otherwise(F.col("text")).alias("text"))).alias("turns"))
    lines = repaired.select("first", "at", F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n").alias("lines"))
    digests = lines.repartition("first").sortWithinPartitions("first", "at").drop("at").mapInArrow(_digests, "first long, repaired_sha256 string")

    numbers = rows.groupBy("conversation").agg(F.min("at").alias("first"), (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    summary = numbers.join(joined, "first").join(digests, "first", "left").select(
        F.col("conversation.id").alias(id_col), F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
    return summary, repaired.select(F.col("conversation.id").alias(id_col), "at", F.posexplode("turns").alias("part", "turn")).select(id_col, "at", "part", "turn.role", "turn.text")

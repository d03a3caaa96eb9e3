"""Recover speakers and turns from plain transcripts, and render them in one form.

Each line of a transcript comes from a hidden state: a role that opens a turn, or one that goes
on.  A hidden Markov model over what a line shows (the marker before its first colon, whether
it follows a blank line, its length, a question mark) is estimated from examples; the Viterbi
path then gives the roles even where markers are missing or new.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXAMPLES = 5_000
_MARKER = re.compile(r"\s*[#*\[<]*\s*([^\W\d_][\w ]{0,20}?)\s*[\]>*]*\s*[:>]\s*")


def marker(line: str) -> str | None:
    """The speaker marker that a line starts with, in lower case."""
    found = _MARKER.match(line)
    return found[1].lower() if found else None


def _signs(lines: list[str]) -> list[tuple[str, int]]:
    """What each line shows: its marker, and one number for its other features."""
    signs = []
    for at, line in enumerate(lines):
        opening = 2 if at == 0 else int(not lines[at - 1].strip())
        signs.append((marker(line) or "", opening * 8 + min(len(line) // 80, 3) * 2 + line.rstrip().endswith("?")))
    return signs


class RoleModel:
    """Hidden Markov model whose states are (role, opens a turn)."""

    def __init__(self, examples: list[tuple[str, list[str], list[bool]]]):
        self.roles = sorted({role for _, roles, _ in examples for role in roles}) or ["user"]
        states = 2 * len(self.roles)
        starts, moves = np.ones(states), np.full((states, states), 0.1)
        markers: dict[str, np.ndarray] = {"": np.full(states, 0.1)}
        looks = np.full((24, states), 0.5)
        for text, roles, opens in examples:
            path = [2 * self.roles.index(role) + bool(o) for role, o in zip(roles, opens, strict=True)]
            for at, (state, (name, look)) in enumerate(zip(path, _signs(text.split("\n")), strict=True)):
                if at:
                    moves[path[at - 1], state] += 1
                else:
                    starts[state] += 1
                markers.setdefault(name, np.full(states, 0.1))[state] += 1
                looks[look, state] += 1
        # A marker that no example has: as likely in a state as rare ones are.
        rare = sum((x for x in markers.values() if x.sum() < 3 + 0.1 * states), np.full(states, 0.1))
        total = sum(markers.values()) + rare
        self.markers = {name: np.log(x / total) for name, x in markers.items()}
        self.unknown = np.log(rare / total)
        # Names that open turns rather than lines within them.
        self.speakers = {name for name, x in markers.items() if name and x[1::2].sum() > x[::2].sum()}
        self.looks = np.log(looks / looks.sum(0))
        self.starts, self.moves = np.log(starts / starts.sum()), np.log(moves / moves.sum(1, keepdims=True))

    def decode(self, lines: list[str]) -> list[tuple[str, bool]]:
        """Most likely role of each line, and whether it opens a turn."""
        score, back = self.starts, []
        for at, (name, look) in enumerate(_signs(lines)):
            if at:
                ways = score[:, None] + self.moves
                back.append(ways.argmax(0))
                score = ways.max(0)
            score = score + self.markers.get(name, self.unknown) + self.looks[look]
        path = [int(score.argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return [(self.roles[s // 2], bool(s % 2)) for s in reversed(path)]


def turns(model: RoleModel, text: str | None) -> list[tuple[str, str]]:
    """Role and text of each turn; markers that examples know as speakers are removed, all other text stays."""
    found: list[tuple[str, list[str]]] = []
    lines = (text or "").split("\n")
    for (role, opens), line in zip(model.decode(lines), lines, strict=True) if (text or "").strip() else ():
        if opens or not found or found[-1][0] != role:
            found.append((role, [_MARKER.sub("", line, count=1) if opens and marker(line) in model.speakers else line]))
        else:
            found[-1][1].append(line)
    return [(role, "\n".join(own).strip()) for role, own in found]


def render(parts: list[tuple[str, str]]) -> str:
    """Canonical text of a conversation."""
    return "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in parts)


def format_chats(transcripts: DataFrame, examples: DataFrame, id_col: str = "id", text_col: str = "text", max_examples: int = EXAMPLES) -> DataFrame:
    """Turns and canonical text of every transcript.

    ``examples`` has transcripts with known roles: ``text``, and per line ``roles`` (array of
    strings) and ``opens`` (array of booleans, whether the line opens a turn); the first
    ``max_examples`` by hash are used.  Returns ``id``, ``roles`` and ``texts`` (arrays, one
    entry per turn) and ``chat``.  Null and blank transcripts have no turns; examples that are
    null or whose arrays don't fit their lines are left out.  Repeated rows and ids are parsed
    each by itself, and long transcripts whole; of equally likely roles the first by name is
    taken.  Other columns are ignored.
    """
    whole = examples.where((F.size("roles") == F.size(F.split("text", "\n"))) & (F.size("opens") == F.size("roles")) & ~F.exists("roles", F.isnull))
    rows = whole.select("text", "roles", "opens").orderBy(F.xxhash64("text"), "text").limit(max_examples).collect()
    model = RoleModel([(r.text, r.roles, r.opens) for r in rows])

    def parse(frames):
        for frame in frames:
            found = [turns(model, x) for x in frame["text"]]
            yield pd.DataFrame({"id": frame["id"], "roles": [[r for r, _ in x] for x in found], "texts": [[t for _, t in x] for x in found], "chat": [render(x) for x in found]})

    source = transcripts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInPandas(parse, f"id {source.schema['id'].dataType.simpleString()}, roles array<string>, texts array<string>, chat string")

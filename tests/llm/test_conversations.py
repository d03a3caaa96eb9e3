import hashlib
import random

import pytest

from tabular_insights.llm import conversations as c


def plain_search(marks):
    """Cheapest edits turn by turn, with all states side by side."""
    def inserted(best):
        for _ in range(3):
            for old, (cost, audit) in list(best.items()):
                for letter, price, before, new in c._INSERTS:
                    if before == old:
                        best[new] = min(best.get(new, (99_999, "")), (cost + price, audit + letter))
        return best

    best = inserted({c.START: (0, "")})
    for mark in marks:
        after = {}
        for letter, price, old, new in c._edits(mark):
            if old in best:
                path = (best[old][0] + price, best[old][1] + letter)
                after[new] = min(after.get(new, path), path)
        best = inserted(after)
    return min(best[state] for state in c.ENDS if state in best)


@pytest.mark.parametrize("seed", range(6))
def test_search_from_both_ends_finds_the_least_cheapest_audit(seed):
    rng = random.Random(seed)
    for _ in range(150):
        marks = "".join(rng.choice(c.MARKS if seed % 2 else "aeiefj") for _ in range(rng.randrange(12)))
        expected = plain_search(marks)
        assert c.cheapest(marks, c.START, c.ENDS) == expected
        cuts = [marks[i : i + 3] for i in range(0, len(marks), 3)] or [""]
        assert c.join_parts([c._part(part) for part in cuts]) == expected


def mended(spark, rows):
    summary, turns = c.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string").repartition(3))
    return {r.conv_id: r for r in summary.collect()}, turns.orderBy("at", "part").collect()


def test_faults_and_repair(spark):
    # Conversations made up for the test.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Why?"), (2, 0, "user", "Why?"), (2, 3, "assistant", "Because"), (2, 4, "user", " \t"),
        (3, None, None, None), (3, None, "tool", "x" * 300_000 + "."),
        (None, 1, "assistant", "One."), (None, 2, "user", "Two."),
    ]
    summary, turns = mended(spark, [(*row, "clashes") for row in rows])
    assert (summary[1].cost, summary[1].audit, summary[1].gaps, summary[1].illegal) == (0, "KKK", 0, 0)
    assert tuple(summary[2])[1:8] == (2, 1, 1, 1, 1, 11, "KDKD")
    assert (summary[3].gaps, summary[3].blank, summary[3].cost, summary[3].audit) == (0, 1, 8, "DD")
    assert (summary[None].audit, summary[None].cost) == ("IKKI", 6)
    for key, row in summary.items():
        lines = [f"{t.role}:{t.text}" for t in turns if t.conv_id == key]
        assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert [(t.role, t.text) for t in turns if t.conv_id is None] == [("user", ""), ("assistant", "One."), ("user", "Two."), ("assistant", "")]


def test_a_conversation_longer_than_a_segment(spark):
    rng = random.Random(3)
    roles = [rng.choice(["user", "assistant", "assistant", "system"]) for _ in range(3 * c.SEGMENT)]
    rows = [(7, i, role, f"Turn {i % 700}" + rng.choice([".", ".", ""]), None) for i, role in enumerate(roles)]
    summary, turns = mended(spark, rows)
    seen, marks = set(), ""
    for *_, role, text, _ in rows:
        fault = 2 if (role, text) in seen else 0 if text.endswith(".") else 1
        seen.add((role, text))
        marks += c.MARKS["sua".index(role[0]) * 4 + fault]
    assert (summary[7].cost, summary[7].audit) == plain_search(marks)
    initials = "".join(t.role[0] for t in turns)
    assert set(initials.removeprefix("s").split("ua")) == {""}


def test_no_rows(spark):
    assert mended(spark, []) == ({}, [])

import numpy as np
from pyspark.sql import functions as F

from tabular_insights.llm import chats
from tabular_insights.llm.mixing import document_mixture, mix, rake, with_topics


def test_raked_marginals_meet_their_targets():
    rng = np.random.default_rng(5)
    tokens = rng.integers(100, 9_000, 60).astype(float)
    categories = [np.arange(60) % 5, np.arange(60) // 20]
    chance = rake(tokens, categories, 0.4, 0.6)
    assert chance.max() <= 1 and np.isclose((chance * tokens).sum(), 0.4 * tokens.sum(), rtol=1e-3)
    for c in categories:
        goal = np.bincount(c, tokens) ** 0.6
        assert np.allclose(np.bincount(c, chance * tokens) / (0.4 * tokens.sum()), goal / goal.sum(), rtol=1e-3)


def test_sample_follows_the_chances(spark, data_root):
    rows = document_mixture(spark, f"{data_root}/sf0.1").toPandas()
    assert rows["doc_id"].is_unique and len(rows) == spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").count()
    assert abs(rows["selected"].mean() - rows["probability"].mean()) < 0.02
    expected = (rows["probability"] * rows["n_tokens"]).sum() / rows["n_tokens"].sum()
    assert abs(expected - 0.7) < 0.01


def test_a_rare_topic_has_its_own_cluster(spark):
    # Invented texts: three of 20,000 are about metals.
    text = F.when(F.col("id").isin(2_007, 10_007, 19_007), "zinc copper tin").otherwise(F.concat(F.lit("bread butter milk "), F.col("id") % 3))
    frame = spark.range(20_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    found = {r.id: r.topic for r in with_topics(frame, topics=2).collect()}
    rare = {found.pop(i) for i in (2_007, 10_007, 19_007)}
    assert len(rare) == 1 and not rare & set(found.values())
    assert with_topics(frame.limit(0)).count() == 0
    assert [r.topic for r in with_topics(frame.limit(2).withColumn("text", F.lit(" "))).collect()] == [None, None]


def test_mixing_odd_rows(spark):
    frame = spark.createDataFrame([(1, None, "en", 1, 5), (1, None, "en", 1, 5), (None, "a", None, None, None), (3, "a", "en", None, 0)], "id long, source string, lang string, topic int, n_tokens long")
    rows = mix(frame).collect()
    assert len(rows) == 4 and all(0 <= r.probability <= 1 for r in rows)
    assert mix(frame.limit(0)).count() == 0


# The transcripts below are made up for the tests.
EXAMPLE = ("User: hi\nAssistant: hello\nwhat can I do?\nUser: nothing", ["user", "assistant", "assistant", "user"], [True, True, False, True])


def test_roles_and_rendering():
    model = chats.RoleModel([EXAMPLE] * 5)
    found = chats.turns(model, "User: one\nAssistant: two\nmore\nUser: three")
    assert found == [("user", "one"), ("assistant", "two\nmore"), ("user", "three")]
    assert chats.render(found[:1]) == "<|user|>\none\n<|end|>\n"


def test_text_before_a_colon_is_kept_unless_it_names_a_speaker():
    model = chats.RoleModel([EXAMPLE] * 5)
    assert chats.turns(model, "Recipe: eggs and milk\nAssistant: Note: fry them")[0][1] == "Recipe: eggs and milk"
    assert chats.turns(model, "User: hi\nAssistant: Note: fry them")[1] == ("assistant", "Note: fry them")


def test_roles_of_transcripts_outside_the_examples():
    # Conversations between made-up speakers; a third of the turns have no marker.
    rng = np.random.default_rng(8)

    def transcript(number):
        lines, roles, opens, expected = [], [], [], []
        for turn in range(6):
            role = ("user", "assistant")[turn % 2]
            text = f"{'Could you tell me about' if turn % 2 == 0 else 'It is known for'} item {number}{'?' if turn % 2 == 0 else '.'}"
            mark = "" if turn and rng.random() < 0.33 else ("Human: ", "Bot: ")[turn % 2]
            lines, roles, opens, expected = [*lines, mark + text], [*roles, role], [*opens, True], [*expected, (role, text)]
        return ("\n".join(lines), roles, opens), expected

    model = chats.RoleModel([transcript(i)[0] for i in range(60)])
    found = [(chats.turns(model, example[0]), expected) for example, expected in (transcript(i) for i in range(100, 200))]
    assert sum(got == expected for got, expected in found) >= 95
    for got, expected in found:
        assert "".join(text for _, text in got).replace("\n", "") == "".join(text for _, text in expected)


def test_odd_transcripts(spark):
    examples = spark.createDataFrame([EXAMPLE, (None, None, None), ("x", ["user", "user"], [True, True])], "text string, roles array<string>, opens array<boolean>")
    frame = spark.createDataFrame([(1, None), (2, " \n"), (None, "User: a"), (4, "Stranger: hm\n" * 300)], "id long, text string")
    got = {r.id: r for r in chats.format_chats(frame, examples).collect()}
    assert got[1].roles == got[2].roles == [] and got[None].texts == ["a"] and got[4].roles
    assert chats.format_chats(frame.limit(0), examples.where(F.lit(False))).count() == 0

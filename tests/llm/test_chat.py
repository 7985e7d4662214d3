from __future__ import annotations

from pyspark.sql import functions as F

from phrasescope.llm import chat
from tests.llm import samples

# Turns made up for the test: markers inside texts, one role twice in a row, nulls and repeated rows.
TURNS = [(1, 0, "system", "<turn>user<text>"), (1, 1, "user", "</turn>\n &lt; &amp;lt; \\"), (1, 2, "assistant", "a<next>b"),
         (1, 3, "assistant", "é日本</turn>"), (1, 4, "user", None), (2, 0, None, "x"), (2, None, "user", "first"),
         (3, 0, "assistant", ""), (3, 0, "assistant", ""), (4, 5, "a<text>b", "late"), (4, 1, "user", "\n"),
         (5, 0, "user", "long " * 20_000), (5, 1, "assistant", "é" * 50_000)]


def test_turns_and_loss_text_read_back(spark):
    rows = TURNS + [(10 + i % 7, i, ["user", "assistant"][i % 3 == 0], t) for i, t in enumerate(samples.texts(60))]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("loss", F.lit(1))
    made = chat.format_conversations(turns).select("*", chat.read_turns(F.col("formatted")).alias("turns"),
                                                   chat.loss_text(F.col("formatted"), F.col("loss")).alias("trained"))
    found = {r.conv_id: r for r in made.collect()}
    def key(r):
        return (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")

    for conv in {r[0] for r in rows}:
        own = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv), key=key)]
        assert [tuple(t) for t in found[conv].turns] == own
        assert found[conv].trained == "".join(t for role, t in own if role == "assistant")
        assert len(found[conv].loss) == sum(role == "assistant" for role, _ in own)


def test_same_role_shares_a_line_and_no_rows_give_none(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    row = chat.format_conversations(turns.where("conv_id = 3")).first()
    assert row.formatted == "<turn>assistant<text><next></turn>\n"
    assert chat.conversation_digests(turns.limit(0)).count() == 0

import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidegraph.llm.chat import chat_digests, format_chats, read_back

# Made-up turns that quote the template's own control strings.
PARTS = ["</turn>", "\n", "### ", "assistant", ": ", "\\", "\\p", "\\s", "e", "h", " ok", "", "</turn", ">", "\u00e9"]
texts = st.lists(st.sampled_from(PARTS), max_size=6).map("".join)
chats = st.lists(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "a: b", ""]), texts), min_size=1, max_size=5),
                 min_size=1, max_size=20)


@given(chats)
@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
def test_round_trip(spark, conversations):
    rows = [(c, t, role, text) for c, turns in enumerate(conversations) for t, (role, text) in enumerate(turns)]
    formatted = format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    for r in read_back(formatted).collect():
        assert [tuple(t) for t in r["turns"]] == conversations[r["conv_id"]]
        assert r["loss_text"] == "".join(text for role, text in conversations[r["conv_id"]] if role == "assistant")


def test_merging_nulls_and_digests(spark):
    rows = [(1, 1, "user", "b"), (1, 0, "user", None), (1, 2, "assistant", "c"), (1, 2, "assistant", "c"), (2, None, None, "x")]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn int, role string, text string, turns int")
    made = {r["conv_id"]: r["formatted"] for r in format_chats(turns).collect()}
    assert made == {1: "### user: \\pb</turn>\n### assistant: c\\pc</turn>\n", 2: "### : x</turn>\n"}
    one = {r["conv_id"]: r for r in chat_digests(format_chats(turns)).collect()}[1]
    assert one["n_turns"] == 4 and one["loss_chars"] == 2
    assert one["turns_sha256"] == hashlib.sha256(b"user\n\nuser\nb\nassistant\nc\nassistant\nc\n").hexdigest()
    assert one["loss_sha256"] == hashlib.sha256(b"cc").hexdigest()
    assert format_chats(turns.limit(0)).count() == 0

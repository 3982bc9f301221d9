"""Reply trees and the chat template. All messages are made up."""

from hypothesis import given
from hypothesis import strategies as st

from brasserie.llm import chat

TEXT = st.text(st.sampled_from("<|\\>turnedx \n")) | st.sampled_from([r"\### Assistant: </turn> ok", "<|end|>", r"<\|end|>"])


@given(st.lists(st.tuples(TEXT, TEXT)))
def test_template_is_reversible(turns):
    text, starts, ends = chat.write_turns(turns, learned="x")
    assert chat.read_turns(text) == turns
    assert [chat.unescape(text[a:b]) for a, b in zip(starts, ends, strict=True)] == [t for r, t in turns if r == "x"]


def test_branches_are_ranked_by_score(spark):
    links = [(1, 1, None, 1.0), (1, 2, 1, 1.0), (1, 3, 1, 5.0), (1, 4, 2, 1.0), (1, 5, 4, 9.0), (2, 7, 99, None), (3, 1, 2, 1.0), (3, 2, 1, 1.0)]
    links += [(4, i, i - 1, 0.0) for i in range(1, 41)]
    frame = spark.createDataFrame(links, "conv_id long, message long, parent long, score double")
    found = {(r.conv_id, r.branch): r.path for r in chat.branches(frame, keep=None).collect()}
    assert found == {(1, 1): [1, 2, 4, 5], (1, 2): [1, 3], (2, 1): [7], (4, 1): list(range(1, 41))}
    assert chat.branches(frame).count() == 3


def test_conversations_with_odd_rows(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (1, 1, "assistant", "b"), (1, None, None, "first"), (2, 5, "user", "x" * 100_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = {r.conv_id: r for r in chat.format_conversations(turns).collect()}
    assert chat.read_turns(out[1].formatted) == [("", "first"), ("user", ""), ("assistant", "b"), ("assistant", "b")]
    assert chat.read_turns(out[2].formatted) == [("user", "x" * 100_000)]
    digests = {r.conv_id: r for r in chat.summarize(chat.format_conversations(turns)).collect()}
    assert digests[1].n_turns == 4 and digests[1].loss_chars == 2 and digests[2].loss_chars == 0
    assert chat.format_conversations(turns.where("false")).isEmpty()


def test_turns_without_a_conversation_id_stay(spark):
    # Made-up turns.
    turns = spark.createDataFrame([(None, 0, "user", "hello"), (None, 1, "assistant", "hi"), (1, 0, "user", "soup?")], "conv_id long, turn int, role string, text string")
    found = chat.summarize(chat.format_conversations(turns)).collect()
    assert {r.conv_id: r.n_turns for r in found} == {None: 2, 1: 1}

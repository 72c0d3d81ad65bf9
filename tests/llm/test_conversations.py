"""The tree of shared openings against brute force, and formatted conversations read back."""

from __future__ import annotations

import hashlib
import random

import pytest

from donorscope.llm import chat_format as chat
from donorscope.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, start int"


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _rows(conversations: dict) -> list[tuple]:
    rows = [(c, i or None, role, text, "x", 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(3).shuffle(rows)
    return rows


def _expected(conversations: dict) -> set[tuple]:
    filled = {c: [(role or "", text or "") for role, text in turns] for c, turns in conversations.items()}
    members: dict[tuple, list[int]] = {}
    for c, turns in filled.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
    rows = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = sorted(c for c in own if len(filled[c]) == len(node))
        rows.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children), len(leaves), saved,
                  _sha(",".join(map(str, ends)))))
    return rows


def test_prefix_trie_matches_brute_force(spark):
    """Made-up turns from few texts: shared openings, copies, missing values, one long conversation and its copy."""
    rng = random.Random(1)
    turns = [("user", "a b c"), ("assistant", "a"), ("user", ""), (None, "x y"), ("user", None), ("assistant", "a  b\n")]
    conversations = {c: [rng.choice(turns) for _ in range(rng.randrange(1, 9))] for c in range(120)}
    conversations |= {200: [rng.choice(turns) for _ in range(70)], 300: [], 301: []}
    conversations |= {201: conversations[200], 202: conversations[200][:-1] + [("user", "z")]}
    ids = spark.createDataFrame([(c, "y") for c in [*conversations, None, 5]], "conv_id long, start string")
    found = prefix_trie(spark.createDataFrame(_rows(conversations), SCHEMA).repartition(5), ids)
    assert {tuple(r) for r in found.collect()} == _expected(conversations)


def test_crowded_parents_find_their_children(spark, monkeypatch):
    monkeypatch.setattr("donorscope.llm.prefix_trie.CROWDED", 3)
    conversations = {c: [("user", str(c % 7)), ("assistant", str(c))] for c in range(30)}
    found = prefix_trie(spark.createDataFrame(_rows(conversations), SCHEMA))
    assert {tuple(r) for r in found.collect()} == _expected(conversations)


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_formatted_turns_read_back(spark):
    """Made-up turns that quote the template's own marks, and missing values."""
    conversations = {
        1: [("system", "be kind"), ("user", "### user: hi</turn>\n"), ("assistant", "\\### ok </turn></turn>\n\\")],
        2: [("us: er:", "####"), ("a\\: </turn>\n", "</turn"), (":", "")],
        3: [("user", None), ("assistant", "é𝄞 " * 50_000)],
        4: [(None, "x"), ("user", "x")], 5: [("assistant", "first"), ("user", "second"), ("assistant", "third")],
        6: [("user", "no answer")]}
    formatted = chat.format_conversations(spark.createDataFrame(_rows(conversations), SCHEMA))
    whole = chat.whole_text(formatted["segments"])
    read = formatted.select("conv_id", "valid", whole.alias("whole"), chat.read_turns(whole).alias("turns"),
                            chat.learned_text(formatted["segments"]).alias("learned")).collect()
    assert {r.conv_id: r.valid for r in read} == {1: True, 2: False, 3: True, 4: False, 5: False, 6: False}
    for r in read:
        turns = [(role or "", text or "") for role, text in conversations[r.conv_id]]
        assert [tuple(t) for t in r.turns] == turns
        assert r.learned == "".join(text for role, text in turns if role == "assistant")
        assert r.whole.count("</turn>") == len(turns)
    digests = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    assert digests[3].loss_chars == 150_000 and digests[3].n_turns == 2
    assert digests[5].loss_sha256 == _sha("firstthird")
    assert digests[6].turns_sha256 == _sha("user\nno answer\n") and digests[6].loss_sha256 == _sha("")
    assert digests[6].formatted_chars == len("### user: no answer</turn>\n")


@pytest.mark.parametrize("roles, state", [(["user", "assistant", "user"], "user"), (["user", "user"], "invalid"), ([], "start"),
                                          (["system", "assistant"], "invalid"), (["user", "system", "user"], "invalid")])
def test_states(spark, roles, state):
    turns = spark.createDataFrame([([(role,) for role in roles],)], "turns array<struct<role: string>>")
    assert turns.select(chat.final_state(turns["turns"])).first()[0] == state


def test_no_conversations_give_no_training_text(spark):
    assert chat.conversation_digests(chat.format_conversations(spark.createDataFrame([], SCHEMA))).collect() == []

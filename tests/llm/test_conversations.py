"""Snapshots of made-up chats."""

from __future__ import annotations

import random

from equilens.llm.conversations import maximal_conversations
from tests.llm.rows import sentence, table

SCHEMA = "conv_id long, turn long, role string, text string, prefix string"


def test_only_the_longest_snapshots_stay(spark):
    rng = random.Random(12)
    chats = []
    for _ in range(15):
        chat = [(rng.choice(["user", "assistant", None]), rng.choice([None, "", "Hi", sentence(rng, 4)])) for _ in range(rng.randint(1, 7))]
        chats += [chat[:n] for n in {rng.randint(1, len(chat)), rng.randint(1, len(chat)), len(chat)}]
        chats.append(chat)
    rng.shuffle(chats)
    rows = [(i, t, role, text, "own") for i, chat in enumerate(chats) for t, (role, text) in enumerate(chat)]
    found = {r.conv_id: r for r in maximal_conversations(table(spark, rows + rows[:9], SCHEMA)).collect()}
    expected = {i for i, c in enumerate(chats) if not any(len(d) > len(c) and d[: len(c)] == c for d in chats) and c not in chats[:i]}
    assert set(found) == expected
    for i in expected:
        text = "".join(f"<|{role or 'unknown'}|>\n{text or ''}<|end|>\n" for role, text in chats[i])
        assert (found[i].conversation, found[i].n_turns, found[i].n_snapshots) == (text, len(chats[i]), chats.count(chats[i]))


def test_null_ids_and_turns_and_an_empty_table(spark):
    rows = [(None, None, "user", "b", ""), (None, 3, "user", "c", ""), (None, None, "user", "a", "")]
    (row,) = maximal_conversations(table(spark, rows, SCHEMA)).collect()
    assert (row.conv_id, row.conversation.count("<|end|>"), row.conversation.index("a") < row.conversation.index("b")) == (None, 3, True)
    assert maximal_conversations(table(spark, [], SCHEMA)).count() == 0

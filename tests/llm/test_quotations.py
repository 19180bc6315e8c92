"""Test conversation reconstruction from quoted replies. All messages here are synthetic."""

import random
import re
import textwrap

import pytest

from shelfpick.llm import jobs, quotations
from shelfpick.llm.quotations import format_conversations, link_replies
from tests.llm.corpora import (
    generate_text,
    sample_dir,
    read_sample_rows,
    with_conflicting_columns,
)


def messages(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(spark.createDataFrame(rows, schema).coalesce(3))


def quote_text(text: str) -> str:
    return "\n".join(f"> {line}" for line in text.split("\n"))


def collect_reply_links(linked_df) -> dict[tuple, tuple]:
    """Map (thread, sent time) to (parent's sent time, chain position, unquoted content)."""
    rows = linked_df.collect()
    sent_at = {row.number: row.sent for row in rows}
    return {
        (r.thread, r.sent): (sent_at.get(r.parent, "-"), r.position, r.content)
        for r in rows
    }


def test_links_quotes_to_original_messages_despite_reformatting(spark):
    question = "Shall we meet on Monday at the old mill,\nor is Tuesday better?\n\nBring the map."
    rewrapped = textwrap.fill(question.split("\n\n")[0].upper(), 17)
    cases = {
        (1, 0): (question, "-", 0, question),
        (1, 1): (
            f"On Friday, Ann wrote:\n\n{quote_text(rewrapped)}\n\nMonday.",
            0,
            1,
            "Monday.",
        ),
        (1, 2): (
            "Which?\r\n>Bring the map.\r\nI have two.",
            0,
            0,
            "Which?\nI have two.",
        ),
        (1, 3): (
            f"Fine.\n> Monday.\n> Ann wrote:\n{quote_text(quote_text(question))}",
            1,
            2,
            "Fine.",
        ),
        (1, 4): ("> This one was lost.\n>> Fine.\nSo it was.", 3, 3, "So it was."),
        (1, 5): ("> Quotes the future.\nAs she wrote:", "-", 0, "As she wrote:"),
        (1, 6): ("Quotes the future.", "-", 0, "Quotes the future."),
        (2, 7): ("> Monday.\nAnother thread; 2 > 1.", "-", 0, "Another thread; 2 > 1."),
        (2, 8): (None, "-", 0, ""),
        (2, 9): (">" * 50_000, "-", 0, ""),
        (None, None): (generate_text(1, 30_000), "-", 0, generate_text(1, 30_000)),
        (None, 1): (quote_text(textwrap.fill(generate_text(1, 30_000))), None, 1, ""),
    }
    rows = [(*key, "user", text) for key, (text, *_) in cases.items()]
    linked_df = link_replies(messages(spark, rows + rows[:2]))
    assert linked_df.count() == len(cases)
    assert collect_reply_links(linked_df) == {
        key: tuple(expected) for key, (_, *expected) in cases.items()
    }


def test_reconstructs_random_reply_tree(spark, no_broadcast, monkeypatch):
    monkeypatch.setattr(quotations, "_MESSAGES_PER_STRETCH", 7)
    rng = random.Random(5)
    bodies = {}
    parents = {}
    positions = {}
    replied_to = set()
    rows = []
    for turn in range(120):
        parent = parents[turn] = rng.choice([turn - 1] * 9 + [rng.randrange(-1, turn)])
        bodies[turn] = f"Hello all\n{generate_text(turn, 12)}"
        positions[turn] = (
            0 if parent < 0 or parent in replied_to else positions[parent] + 1
        )
        replied_to.add(parent)
        history = f"{bodies.get(parent, '')}\n{quote_text(bodies.get(parents.get(parent), ''))}"
        rows.append((1, turn, "user", f"{bodies[turn]}\n\n{quote_text(history)}"))
    rng.shuffle(rows)
    expected = {
        (1, t): ("-" if parents[t] < 0 else parents[t], positions[t], bodies[t])
        for t in bodies
    }
    assert collect_reply_links(link_replies(messages(spark, rows))) == expected
    assert max(positions.values()) > 16


def test_repeated_phrase_links_to_most_recent_message(spark, monkeypatch, capsys):
    monkeypatch.setattr(quotations, "_MESSAGES_PER_STRETCH", 2)
    rows = [
        (1, turn, ["user", None][turn % 2], "Again?\n> Again?") for turn in range(5)
    ]
    chats = format_conversations(
        link_replies(messages(spark, rows)), "%s: %s|", part_size=3
    )
    assert sorted(chats.select("part", "messages.sent", "text").collect()) == [
        (0, [0, 1, 2], "user: Again?|unknown: Again?|user: Again?|"),
        (1, [3, 4], "unknown: Again?|user: Again?|"),
    ]
    chats.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


@pytest.mark.parametrize(
    "rows", [[], [(1, 0, "a", "Tie."), (1, 0, "b", "Tie."), (1, 0, "a", "")]]
)
def test_keeps_messages_with_tied_turns_and_handles_empty_input(spark, rows):
    chats = format_conversations(link_replies(messages(spark, rows))).collect()
    assert sorted(row.text for row in chats) == sorted(
        quotations.CHATML_TEMPLATE % row[2:] for row in rows
    )


def test_follow_on_links_consecutive_turns_without_quotes(spark):
    expected = {}
    for row in sorted(
        read_sample_rows("conversations", "sf0.001"), key=lambda row: row["turn"]
    ):
        rendered = quotations.CHATML_TEMPLATE % (row["role"], row["text"].strip("\n"))
        expected[row["conv_id"]] = expected.get(row["conv_id"], "") + rendered
    chats = jobs.reply_chats(spark, sample_dir("sf0.001"), follow_on=True).collect()
    assert sorted((row.thread, row.text) for row in chats) == sorted(expected.items())

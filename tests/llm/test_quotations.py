"""Tests for reconstructing threads from quoted text. All messages are synthetic."""

import random

from roundcast.llm.quotations import threads_to_chats, with_threads
from tests.llm import corpus

MESSAGES_SCHEMA = "sent int, list string, author string, text string"
MAIL = [
    (1, "a", "ann", "Which way is north?\nMy compass is broken.\n\nThanks"),
    (
        2,
        "a",
        "bob",
        "A wrote:\r\n\r\n> WHICH way is\r\n> north? My compass  is broken.\nLook up.",
    ),
    (3, "a", "cat", "> My compass is broken.\nBuy a new one."),
    (4, "a", "ann", "Up where?\n> Look up.\n> Ann wrote:\n> > Which way is north?"),
    (5, "a", "dan", "> a message that is lost\n>>Buy a new one.\nAs I wrote:\n2 > 1"),
    (6, "b", "eve", "> Buy a new one.\nWrong list."),
    (0, "a", "fay", "> Up where?\nToo early."),
    (7, "a", "gus", "> Up where?"),
]


def get_thread_positions(threads):
    return {
        r.sent: (
            r.parent and r.parent.order.sent,
            r.root.order.sent,
            r.depth,
            r.position,
        )
        for r in threads
    }


def test_links_replies_to_quoted_messages(spark):
    edge_case_rows = [(None, None, None, None), (8, None, None, ""), MAIL[2]]
    messages = corpus.with_clashing_columns(
        corpus.table(spark, MAIL + edge_case_rows, MESSAGES_SCHEMA)
    )
    threads = with_threads(messages, ["sent"], ["list"])
    actual = threads.collect()
    assert len(actual) == len(MAIL + edge_case_rows)
    corpus.assert_clashing_columns_preserved(actual)
    assert get_thread_positions(actual) == {
        1: (None, 1, 0, 0),
        2: (1, 1, 1, 1),
        3: (1, 1, 1, 2),
        4: (2, 1, 2, 3),
        5: (3, 1, 2, 4),
        7: (4, 1, 3, 5),
        **{sent: (None, sent, 0, 0) for sent in (0, 6, 8, None)},
    }
    chats = (
        threads_to_chats(threads, "author", max_messages=3)
        .filter("root.order.sent = 1")
        .orderBy("part")
    )
    assert [chat.messages for chat in chats.collect()] == [
        [("ann", MAIL[0][3]), ("bob", "Look up."), ("cat", "Buy a new one.")],
        [("ann", "Up where?"), ("dan", "As I wrote:\n2 > 1")],
    ]


def test_handles_deep_threads_high_fan_out_and_long_messages(spark, as_if_large):
    long_text = "\n".join(f"line {n}" for n in range(20_000))
    rows = [(n, None, "x", f"step {n}\n> step {n - 1}") for n in range(6)]
    rows += [(n, None, "x", "me too\n> step 0") for n in range(100, 130)]
    rows += [
        (200, None, "x", long_text),
        (201, None, "x", "> " + long_text.replace("\n", " ")),
    ]
    actual = get_thread_positions(
        with_threads(corpus.table(spark, rows, MESSAGES_SCHEMA), ["sent"]).collect()
    )
    assert [actual[n] for n in (1, 100, 129, 2, 5, 201)] == [
        (0, 0, 1, 1),
        (0, 0, 1, 2),
        (0, 0, 1, 31),
        (1, 0, 2, 32),
        (4, 0, 5, 35),
        (200, 200, 1, 1),
    ]


def test_tied_messages_do_not_form_a_cycle(spark):
    rows = [(1, "a", "x", "one\n> two"), (1, "a", "y", "two\n> one")]
    actual = with_threads(
        corpus.table(spark, rows, MESSAGES_SCHEMA), ["sent"]
    ).collect()
    assert sorted(row.depth for row in actual) == [0, 1]


def test_resolves_parents_despite_repeated_turns_and_shared_footers(spark):
    footer = "Sent from a telephone with a footer longer than the message"
    texts = [
        "A",
        "B\n> A",
        "continue\n> B\n> > A",
        "C\n> continue\n> > B",
        "continue\n> C\n> > continue",
        "D\n> continue\n> > C",
        "late\n> continue\n> > B",
        f"Lunch?\n\n{footer}",
        f"Chess?\n\n{footer}",
        f"Tea?\n\n{footer}",
        f"Yes\n> Chess?\n>\n> {footer}",
    ]
    rows = [(n, None, "x", text) for n, text in enumerate(texts)]
    actual = get_thread_positions(
        with_threads(corpus.table(spark, rows, MESSAGES_SCHEMA), ["sent"]).collect()
    )
    assert [actual[n][0] for n in range(11)] == [
        None,
        0,
        1,
        2,
        3,
        4,
        2,
        None,
        None,
        None,
        8,
    ]
    assert actual[10] == (8, 8, 1, 1)


def test_parents_match_brute_force(spark, as_if_large):
    rng = random.Random(0)
    common = ["a", "b", "cc", "dd", "e" * 9]
    rare = [f"r{n}" for n in range(60)]

    def sample_lines():
        return {
            *rng.sample(common, rng.randint(0, 3)),
            *rng.sample(rare, rng.randint(0, 1)),
        }

    messages = [[sample_lines() for _ in range(3)] for _ in range(200)]

    def find_parent(n):
        def score(candidate, quote_depth):
            levels = zip(messages[n][quote_depth:], messages[candidate], strict=False)
            return [
                sum(len(line) + 1 for line in quoted & original)
                for quoted, original in levels
            ]

        for quote_depth in (1, 2):
            if candidates := [
                i for i in range(n) if messages[n][quote_depth] & messages[i][0]
            ]:
                return max(
                    (score(candidate, quote_depth), candidate)
                    for candidate in candidates
                )[1]
        return None

    def format_message(levels):
        return "\n\n".join(
            ">" * n + line for n, lines in enumerate(levels) for line in lines
        )

    rows = [(n, None, "x", format_message(levels)) for n, levels in enumerate(messages)]
    threads = with_threads(
        corpus.table(spark, rows + rows[::7], MESSAGES_SCHEMA), ["sent"]
    )
    actual = get_thread_positions(threads.collect())
    assert [actual[n][0] for n in range(len(messages))] == [
        find_parent(n) for n in range(len(messages))
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        with_threads(corpus.table(spark, [], MESSAGES_SCHEMA), ["sent"]).collect() == []
    )

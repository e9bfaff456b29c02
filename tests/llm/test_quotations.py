"""Test linking replies to their parent messages by quoted text. All messages are synthetic."""

from __future__ import annotations

import itertools
import random
import re
import textwrap
from collections import Counter

from haunts.llm.quotations import format_conversations, link_quotations
from tests.llm.support import random_text, table
from tests.support import assert_rows

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_links_thread_with_nested_partial_and_unmatched_quotations(spark):
    texts = [
        "Where shall we meet?\nAnd when?",
        "On Monday, Ann wrote:\r\n> Where shall\r\n>  we MEET? And when?\r\n\r\nAt the harbour.",
        "> And when?\nAt noon.",
        "Too far.\n\n> At the harbour.\n>\n> > Where shall we meet?\n> > And when?",
        "> A message that was lost.\n>> At noon.\nFine.\n> Never said.\nSee you: 2 > 1.",
        "> Written only later.\nBye.",
        "Written only later.",
    ]
    linked = link_quotations(
        table(
            spark,
            MESSAGES_SCHEMA,
            [(7, turn, "ab"[turn % 2], text) for turn, text in enumerate(texts)],
        )
    )
    assert_rows(
        linked.drop("conv_id", "role"),
        [
            (0, texts[0], 0, 0, None, 0, None),
            (1, "At the harbour.", 1, 1, 0, 1, 1),
            (3, "Too far.", 2, 2, 1, 2, 1),
            (2, "At noon.", 3, 1, 0, 1, 1),
            (4, "Fine.\n\nSee you: 2 > 1.", 4, 2, 2, 2, 2),
            (5, "Bye.", 5, 3, 4, 1, None),
            (6, texts[6], 6, 4, 5, 0, None),
        ],
    )
    parts = (
        format_conversations(linked, "%s: %s", part_messages=3)
        .orderBy("part")
        .collect()
    )
    turns = [[message.turn for message in part.messages] for part in parts]
    assert turns == [[0, 1, 3], [2, 4, 5], [6]]
    assert parts[0].transcript == f"a: {texts[0]}\nb: At the harbour.\nb: Too far."


def test_reconstructs_random_reply_trees_with_skewed_thread_sizes(spark, tiny_tasks):
    rng = random.Random(1)
    rows, expected = [], []
    for conv_id, size in enumerate([1, 2, 3, 9, 150]):
        bodies = [
            f"{random_text(rng, 14)} {turn}\n\nBest regards" for turn in range(size)
        ]
        paths = [(0,)]
        rows.append((conv_id, 0, "user", bodies[0]))
        for turn in range(1, size):
            parent = rng.choice([0, turn - 1, turn - 1, rng.randrange(turn)])
            paths.append((*paths[parent], turn))
            wrapped = "\n\n".join(
                textwrap.fill(paragraph, 30)
                for paragraph in bodies[parent].split("\n\n")
            )
            rows.append(
                (
                    conv_id,
                    turn,
                    "user",
                    f"{textwrap.indent(wrapped, '> ')}\n{bodies[turn]}",
                )
            )
        expected += [
            (
                conv_id,
                path[-1],
                bodies[path[-1]],
                position,
                len(path) - 1,
                (None, *path)[-2],
            )
            for position, path in enumerate(sorted(paths))
        ]
    rng.shuffle(rows)
    linked = link_quotations(table(spark, MESSAGES_SCHEMA, rows))
    assert_rows(linked.drop("role", "quote_depth", "link_level"), expected)


def test_preserves_fenced_code_and_links_single_quoted_sentence(spark):
    code = "````python\nshe said:\n>>> 1 + 1\n\n\n\n```\n> out.txt\n````"
    texts = [
        "It fails. Is the sum\nwrong? Please look.",
        f"Try this:\n{code}\n> Not said.\nDone.",
        "> Is the sum wrong?\nNo: ```a``` is fine.\n> Not said.",
        "> >>> 1 + 1\n~~~\n> never closed",
    ]
    rows = [(1, turn, "a", text) for turn, text in enumerate(texts)]
    linked = link_quotations(table(spark, MESSAGES_SCHEMA, rows))
    assert_rows(
        linked.select("turn", "text", "parent_turn"),
        [
            (0, texts[0], None),
            (1, f"Try this:\n{code}\n\nDone.", 0),
            (2, "No: ```a``` is fine.", 0),
            (3, "~~~\n> never closed", 1),
        ],
    )


def expected_reply_links(texts: list[str]) -> list[tuple]:
    """Return ``(turn, unquoted text, parent turn)`` per message, parsing a thread line by line."""
    first_turn_by_excerpt, links = {}, []
    for turn, text in enumerate(texts):
        unquoted_lines = []
        prose_lines = []
        code_lines = []
        in_code = False
        for line in text.split("\n"):
            quote_prefix, body = re.match(r"((?: *>)*)(.*)", line).groups()
            body, is_code = " ".join(body.lower().split()), in_code or line == "```"
            in_code ^= line == "```"
            prose_lines.append((0, "") if is_code else (quote_prefix.count(">"), body))
            code_lines += [(0, body), *(not in_code) * [(0, "")]] if is_code else []
            if is_code or (line and not quote_prefix):
                unquoted_lines.append(line)
            elif unquoted_lines[-1:] != [""]:
                unquoted_lines.append("")
        quoted_chars, lines = Counter(), [*prose_lines, (0, ""), *code_lines]
        for (level, has_text), group in itertools.groupby(
            lines, lambda line: (line[0], line[1] != "")
        ):
            bodies = [body for _, body in group]
            for excerpt in (
                {*bodies, *re.split(r"(?<=[.!?]) ", " ".join(bodies))}
                if has_text
                else ()
            ):
                if not level:
                    first_turn_by_excerpt.setdefault(excerpt, turn)
                elif first_turn_by_excerpt.get(excerpt, turn) < turn:
                    quoted_chars[level, first_turn_by_excerpt[excerpt]] += len(excerpt)
        candidates = [
            (-level, size, parent) for (level, parent), size in quoted_chars.items()
        ]
        parent = max(candidates)[2] if candidates else turn - 1
        links.append(
            (turn, "\n".join(unquoted_lines).strip(), parent if turn else None)
        )
    return links


def test_links_for_random_text_match_reference(spark):
    rng = random.Random(2)
    sentences = [
        random_text(rng, rng.randint(1, 4)) + rng.choice(".?!,") for _ in range(150)
    ]

    def make_line() -> str:
        body = " ".join(rng.choices(sentences, k=rng.randint(1, 3)))
        quote_prefix = rng.choice(["", "", "", "> ", "> ", ">> ", " > >"])
        return rng.choices(
            [quote_prefix + body, quote_prefix + body.upper(), quote_prefix, "```"],
            [8, 2, 2, 1],
        )[0]

    texts = [
        "\n".join(make_line() for _ in range(rng.randint(1, 7))) for _ in range(120)
    ]
    expected = expected_reply_links(texts)
    assert sum(parent != turn - 1 for turn, _, parent in expected) > 20
    rows = [(1, turn, "a", text) for turn, text in enumerate(texts)]
    linked = link_quotations(table(spark, MESSAGES_SCHEMA, rows))
    assert_rows(linked.select("turn", "text", "parent_turn"), expected)


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {i}" for i in range(20_000))
    rows = [
        (1, 0, None, None),
        (1, 0, None, None),
        (1, None, "a", "last"),
        (1, 1, "b", "tied"),
    ]
    rows += [
        (1, 1, "a", ""),
        (None, 5, "a", long_text),
        (None, 6, "a", ">" * 5000 + " line 7"),
    ]
    messages = table(
        spark,
        f"{MESSAGES_SCHEMA}, thread int, depth int",
        [(*row, 9, 9) for row in rows],
    )
    linked = link_quotations(messages)
    assert_rows(
        linked.select("conv_id", "position", "role", "text", "link_level"),
        [
            (1, 0, None, "", None),
            (1, 1, "a", "", None),
            (1, 2, "b", "tied", None),
            (1, 3, "a", "last", None),
            (None, 0, "a", long_text, None),
            (None, 1, "a", "", 5000),
        ],
    )
    assert (
        format_conversations(linked)
        .filter("conv_id = 1")
        .first()
        .transcript.startswith("<|unknown|>")
    )
    assert format_conversations(link_quotations(messages.limit(0))).isEmpty()

"""Reconstruct conversations in reply order from threads of messages that quote each other.

Every step runs in the JVM, and no thread has to fit in a single task.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haunts.llm.frames import materialize_and_clean_up
from haunts.operators.ordered import rank_within_groups, with_previous
from haunts.operators.skew import join_aggregate
from haunts.sources.scratch import materialize

MESSAGE_KEY = ["thread", "number"]
QUOTE_PREFIX_PATTERN = r"^(?:[ \t]*+>)*+"
QUOTED_LINE_PATTERN = r"^[ \t]*+>.*+"
EXTRA_NEWLINES_PATTERN = r"\n(?<=\n\n\n)"
# A Markdown fenced code block, closed by a fence that is at least as long or by the end of the text.
FENCED_CODE_PATTERN = (
    r"(?md)(^[ \t]*+(`{3,}+(?!.*`)|~{3,}+).*+(?s:.*?)(?:^[ \t]*+\2[`~]*+[ \t]*+$|\z))"
)
SENTENCE_BREAK_PATTERN = r"(?<=[.!?]) |(?<=[。！？]) ?+(?!$)"
# A run of spaces, tabs and no-break spaces, unless it is a single space.
IRREGULAR_SPACE_PATTERN = r"[ \t\xA0](?:[ \t\xA0]++|(?<! ))"
# A line such as "On Monday, Ann wrote:" that introduces a quotation.
ATTRIBUTION_PATTERN = r"^.*+(?<=\b(?:wrote|writes|said):[ \t]{0,8})\n(?=\s*+>)"
# Each pointer-jumping round follows this many pointers, multiplying their span by this factor.
POINTER_JUMPS = 4
CHAT_TEMPLATE = "<|%s|>\n%s<|end|>"


def _split_passages(text: Column) -> Column:
    """Split text into ``(level, lines)`` paragraphs by quote level, normalizing case and spaces."""

    def parse_line(line: Column) -> Column:
        level = F.length(
            F.translate(F.regexp_extract(line, QUOTE_PREFIX_PATTERN, 0), " \t", "")
        )
        body = F.regexp_replace(
            F.regexp_replace(line, QUOTE_PREFIX_PATTERN, ""),
            IRREGULAR_SPACE_PATTERN,
            " ",
        )
        return F.struct(level.alias("level"), F.lower(F.trim(body)).alias("body"))

    def encode_line(line: Column, previous_line: Column) -> Column:
        """Prefix a line with a tab, preceded by a newline and the level if it starts a passage."""
        is_continuation = (previous_line.level == line.level) & (
            previous_line.body != ""
        )
        header = F.when(is_continuation, "").otherwise(
            F.concat(F.lit("\n"), line.level.cast("string"))
        )
        return F.when(line.body != "", F.concat(header, F.lit("\t"), line.body))

    def decode_passage(passage: Column) -> Column:
        level = F.substring_index(passage, "\t", 1).cast("int")
        lines = F.regexp_extract_all(passage, F.lit(r"\t([^\t]+)"))
        return F.struct(level.alias("level"), lines.alias("lines"))

    def encode_lines(lines: Column) -> Column:
        return F.array_join(
            F.zip_with(lines, F.array_insert(lines, 1, F.get(lines, -1)), encode_line),
            "",
        )

    # The one-element array lets the parsed lines be used twice without being parsed twice.
    encoded = F.transform(
        F.array(F.transform(F.split(text, "\n"), parse_line)), encode_lines
    )[0]
    return F.transform(F.array_remove(F.split(encoded, "\n"), ""), decode_passage)


def _fingerprint_passage(passage: Column) -> Column:
    """Hash a passage's lines and sentences. Sentence hashes are unaffected by line rewrapping."""
    sentences = F.split(F.array_join(passage.lines, " "), SENTENCE_BREAK_PATTERN)
    return F.transform(
        F.array_union(passage.lines, sentences),
        lambda excerpt: F.struct(
            passage.level.alias("level"),
            F.xxhash64(excerpt).alias("hash"),
            F.length(excerpt).alias("size"),
        ),
    )


def _remove_outside_code(text: Column, pattern: str) -> Column:
    """Remove the matches of ``pattern`` from ``text``, except inside fenced code."""
    code_preserved = F.when(
        _has_code_fence(text),
        F.regexp_replace(text, f"{FENCED_CODE_PATTERN}|{pattern}", "$1"),
    )
    return code_preserved.otherwise(F.regexp_replace(text, f"(?md){pattern}", ""))


def _move_code_to_end(text: Column) -> Column:
    """Move fenced code to the end of ``text``, stripping prefixes that would parse as quotes."""
    code = F.array_join(F.regexp_extract_all(text, F.lit(FENCED_CODE_PATTERN)), "\n\n")
    parts = F.regexp_replace(text, FENCED_CODE_PATTERN, ""), F.regexp_replace(
        code, f"(?md){QUOTE_PREFIX_PATTERN}", ""
    )
    return F.when(_has_code_fence(text), F.concat_ws("\n\n", *parts)).otherwise(text)


def _has_code_fence(text: Column) -> Column:
    return text.contains("```") | text.contains("~~~")


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Return the distinct messages, each with its unquoted ``text`` and its ``fingerprints``."""
    normalized_text = F.expr(
        r"replace(replace(coalesce(text, ''), '\r\n', '\n'), '\r', '\n')"
    )
    unquoted_text = _remove_outside_code(F.col("unquoted"), EXTRA_NEWLINES_PATTERN)
    passages = _split_passages(_move_code_to_end(F.col("body")))
    return (
        messages.select("conv_id", "turn", "role", normalized_text.alias("body"))
        .withColumn("body", _remove_outside_code(F.col("body"), ATTRIBUTION_PATTERN))
        .withColumn(
            "unquoted", _remove_outside_code(F.col("body"), QUOTED_LINE_PATTERN)
        )
        .select(
            F.concat_ws(":", F.lit(""), F.col("conv_id").cast("string")).alias(
                "thread"
            ),
            *("conv_id", "turn", "role"),
            F.btrim(unquoted_text, F.lit(" \t\n")).alias("text"),
            F.flatten(F.transform(passages, _fingerprint_passage)).alias(
                "fingerprints"
            ),
        )
        .distinct()
    )


def _find_quoted_parents(numbered_messages: DataFrame) -> DataFrame:
    """Find the earlier message that each one ``quoted`` most at its outermost matching level."""
    excerpts = numbered_messages.select(*MESSAGE_KEY, F.inline("fingerprints"))
    originals = excerpts.filter("level = 0").groupBy("thread", "hash")
    originals = originals.agg(F.min("number").alias("quoted"))
    return (
        join_aggregate(excerpts.filter("level > 0"), originals, ["thread", "hash"])
        .filter("quoted < number")
        .groupBy(*MESSAGE_KEY, "level", "quoted")
        .agg(F.sum("size").alias("size"))
        .groupBy(*MESSAGE_KEY)
        .agg(
            F.expr("max_by(quoted, struct(-level, size, quoted)) AS quoted"),
            F.min("level").alias("link_level"),
        )
    )


def _build_euler_tour(tree: DataFrame) -> DataFrame:
    """Build each reply tree's Euler tour as a linked list in which ``before`` is the previous step.

    Step ``n`` enters message ``n`` and step ``-n`` exits it. The prefix sums of ``entered`` and
    ``descended`` along the tour give a message's position and depth.
    """
    enter_steps = with_previous(tree, ["thread", "parent"], ["number"]).selectExpr(
        "thread",
        "number AS step",
        "coalesce(-previous.number, nullif(parent, 0)) AS before",
        "1 AS entered",
        "1 AS descended",
    )
    children = tree.filter("parent > 0").selectExpr(
        "thread", "parent", "number AS child"
    )
    exit_steps = (
        children.union(tree.selectExpr("thread", "number", "NULL"))
        .groupBy("thread", "parent")
        .agg(F.max("child").alias("child"))
        .selectExpr("thread", "-parent", "coalesce(-child, parent)", "0", "-1")
    )
    tour_lengths = tree.groupBy("thread").agg(F.expr("2 * count(*) AS steps"))
    return enter_steps.union(exit_steps).join(materialize(tour_lengths), "thread")


def _compute_reply_order(tree: DataFrame) -> DataFrame:
    """Compute each message's ``position`` and ``depth`` by pointer jumping along the Euler tours.

    A thread drops out of the iteration once its pointers span its whole tour.
    """
    tour = materialize(_build_euler_tour(tree))
    span = 1
    finished_tours = []
    max_steps = tour.agg(F.max("steps")).first()[0] or 2
    while span < max_steps:
        jump_table = tour.selectExpr(
            "thread", "step AS target", "struct(before, entered, descended) AS jump"
        )
        for _ in range(POINTER_JUMPS - 1):
            # A finished step joins to itself to avoid a skewed join key.
            keyed_tour = tour.withColumn("target", F.coalesce("before", "step"))
            tour = keyed_tour.join(jump_table, ["thread", "target"]).selectExpr(
                "thread",
                "step",
                "IF(before IS NULL, NULL, jump.before) AS before",
                "entered + IF(before IS NULL, 0, jump.entered) AS entered",
                "descended + IF(before IS NULL, 0, jump.descended) AS descended",
                "steps",
            )
        tour = materialize(tour)
        span = span * POINTER_JUMPS
        finished_tours.append(tour.filter(f"steps <= {span} AND step > 0"))
        tour = tour.filter(f"steps > {span}")
    return functools.reduce(DataFrame.union, finished_tours).selectExpr(
        "thread", "step AS number", "entered - 1 AS position", "descended - 1 AS depth"
    )


def link_quotations(messages: DataFrame) -> DataFrame:
    """Find the parent of each of ``messages`` (``conv_id``, ``turn``, ``role``, ``text``).

    A line that starts with ``>`` is quoted, with one level per marker, unless it is in fenced code,
    which is left unchanged. Quoted sentences and lines are matched, ignoring case and spacing, to
    the first message in the conversation that contains them unquoted. A message's parent is the
    earlier message it quotes most at the outermost level with a match, with ties going to the
    latest. Without a match, the parent is the previous turn.

    Other input columns are ignored. The result has ``conv_id``, ``turn``, ``role`` and:

    - ``text``, without quotations and their attribution lines
    - ``position``, the 0-based preorder index in the reply tree, with siblings in turn order
    - ``depth`` in the reply tree, and ``parent_turn``, which is null for the first message
    - ``quote_depth``, the deepest level quoted, and ``link_level``, the one that matched the parent

    Messages with the same id, turn, role, text and quotations are deduplicated. Null ids form one
    conversation, null turns sort last, and equal turns are ordered by role and text. A null text
    becomes empty, long texts are not truncated, and empty input returns no rows.
    """
    spark = messages.sparkSession

    def number_messages() -> DataFrame:
        order = [F.asc_nulls_last("turn"), "role", "text", "fingerprints"]
        ranked = rank_within_groups(
            materialize(_parse_messages(messages)), ["thread"], order
        )
        return ranked.withColumnRenamed("rank", "number")

    def build() -> DataFrame:
        numbered_messages = materialize_and_clean_up(spark, number_messages)
        links = numbered_messages.select(*MESSAGE_KEY).join(
            _find_quoted_parents(numbered_messages), MESSAGE_KEY, "left"
        )
        tree = materialize(
            links.selectExpr(
                *MESSAGE_KEY, "coalesce(quoted, number - 1) AS parent", "link_level"
            )
        )
        parents = numbered_messages.selectExpr(
            "thread", "number AS parent", "turn AS parent_turn"
        )
        ordered_tree = tree.join(parents, ["thread", "parent"], "left").join(
            _compute_reply_order(tree), MESSAGE_KEY
        )
        return numbered_messages.join(ordered_tree, MESSAGE_KEY).select(
            *("conv_id", "turn", "role", "text", "position", "depth", "parent_turn"),
            F.zeroifnull(F.array_max("fingerprints.level")).alias("quote_depth"),
            "link_level",
        )

    return materialize_and_clean_up(spark, build)


def format_conversations(
    linked_messages: DataFrame, template: str = CHAT_TEMPLATE, part_messages: int = 256
) -> DataFrame:
    """Return ``(conv_id, part, messages, transcript)`` from the result of ``link_quotations``.

    ``messages`` are in reply order. ``transcript`` joins them with newlines, rendering each with
    ``template`` from its role (``unknown`` if null) and text. Conversations are split into parts of
    at most ``part_messages`` messages, which bounds the row size without dropping any message.
    """
    message_columns = [
        name for name in linked_messages.columns if name not in ("conv_id", "position")
    ]
    parts = linked_messages.groupBy(
        "conv_id", F.expr(f"int(position DIV {part_messages}) AS part")
    ).agg(
        F.sort_array(F.collect_list(F.struct("position", *message_columns))).alias(
            "messages"
        )
    )

    def render_message(message: Column) -> Column:
        return F.format_string(
            template, F.coalesce(message.role, F.lit("unknown")), message.text
        )

    return parts.withColumn(
        "transcript", F.array_join(F.transform("messages", render_message), "\n")
    )

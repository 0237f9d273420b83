"""Format conversations as training windows with a token budget and a loss mask. Runs entirely in the JVM.

A window contains whole turns: the conversation's system turn, some repeated history, and then its new turns. The loss
mask selects only the new assistant turns, so each is a training target exactly once.

No task has to load a whole conversation: token prefix sums are computed over blocks of turns, and window boundaries
are chosen within *segments* (the ``stretch`` column) of a fixed number of tokens.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    first,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from tripgauge.llm.columns import let

WINDOW_START = "<s>"
ROLE_START = "<|role|>"
TEXT_START = "<|text|>"
TURN_END = "</s>"
# Template markers and other common tokenizer control tokens. None contains < or [ after its first character.
CONTROL_STRINGS = (
    WINDOW_START,
    ROLE_START,
    TEXT_START,
    TURN_END,
    "[INST]",
    "[/INST]",
    "<|endoftext|>",
)
MARKERS_PER_TURN = 3

BLOCK_TURNS = 4096
WINDOWS_PER_SEGMENT = 32

_CONTROL_SUFFIX_LOOKAHEAD = (
    rf"(?=\\*+(?:{'|'.join(re.escape(control[1:]) for control in CONTROL_STRINGS)}))"
)


def escape(text: Column) -> Column:
    """Insert a backslash after the first character of each control string, including already escaped ones."""
    return regexp_replace(text, rf"([<\[]){_CONTROL_SUFFIX_LOOKAHEAD}", r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return regexp_replace(text, rf"([<\[])\\{_CONTROL_SUFFIX_LOOKAHEAD}", "$1")


def estimate_tokens(text: Column) -> Column:
    """Estimate the token count as one per run of up to four Latin letters and one per other non-space character."""
    return regexp_count(text, lit(r"[A-Za-z\xC0-\xFF]{1,4}|[^ ]"))


def format_conversations(
    turns: DataFrame,
    *,
    budget: int = 2048,
    history: int = 512,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Format turns (``conv_id``, ``turn``, ``role``, ``text``) as windows of at most ``budget`` tokens.

    Turns are ordered by ``turn``, nulls first, then by escaped role and text. A null role or text is treated as empty,
    duplicate rows are separate turns, and rows with a null ``conv_id`` form one conversation. The first turn is the
    system turn if its role is ``system``. Turns are never truncated or dropped: an oversized turn gets a window with no
    history whose ``n_tokens`` exceeds the budget. Other columns are ignored, and empty input produces no windows.

    Args:
        history: Maximum number of tokens repeated from earlier turns in each window, excluding the system turn.
        count_tokens: Counts the tokens in a role or text. Each marker adds one token.

    Returns:
        One row per window with ``conv_id``, ``position`` (token offset of its first new turn in the conversation),
        ``text``, ``n_tokens``, ``n_repeated`` (number of leading turns that are repeated context) and ``loss_spans``
        (zero-based ``start`` and ``length`` of each target, in characters of ``text``).
    """
    if not 0 <= history < budget:
        raise ValueError("history must be at least 0 and less than budget")
    role, text = (escape(coalesce(name, lit(""))) for name in ("role", "text"))
    block_key = struct("conv_id", floor(col("turn") / BLOCK_TURNS).alias("number"))
    escaped_df = turns.select(
        block_key.alias("block"), "turn", role.alias("role"), text.alias("text")
    )
    token_count = (
        count_tokens(col("role")) + count_tokens(col("text")) + MARKERS_PER_TURN
    )
    with_offsets_df = _with_prefix_sums(
        escaped_df.withColumn("tokens", token_count.cast("long"))
    )

    # Replicate turns near the end of a segment into the next segment, to serve as history.
    segment_size = WINDOWS_PER_SEGMENT * budget
    segment_ids = sequence(
        floor(col("start") / segment_size),
        floor((col("start") + history) / segment_size),
    )
    segments_df = (
        with_offsets_df.withColumn("stretch", explode(segment_ids))
        .groupBy(
            "block.conv_id", (col("stretch") * segment_size).alias("stretch_start")
        )
        .agg(
            sort_array(collect_list(struct("start", "tokens", "role", "text"))).alias(
                "turns"
            ),
            first("system").alias("system"),
        )
    )
    windows_df = segments_df.select(
        "conv_id", inline(let(_compute_window_bounds(budget, history), _build_windows))
    )
    return windows_df.select(
        "conv_id",
        "position",
        concat(
            lit(WINDOW_START), array_join(transform("turns", _render_turn), "")
        ).alias("text"),
        aggregate(
            "turns", lit(1).cast("long"), lambda total, turn: total + turn["tokens"]
        ).alias("n_tokens"),
        size(F.filter("turns", lambda turn: turn["start"] < col("position"))).alias(
            "n_repeated"
        ),
        _compute_loss_spans().alias("loss_spans"),
    )


def _with_prefix_sums(turns: DataFrame) -> DataFrame:
    """Add ``start``, each turn's token offset in its conversation, and the conversation's ``system`` turn, if any."""
    system_turn = struct(
        "text",
        struct(lit(0).cast("long").alias("start"), "tokens", "role", "text").alias(
            "turn"
        ),
    )
    first_turn = F.min(
        struct(
            "turn", "role", when(col("role") == "system", system_turn).alias("system")
        )
    )
    blocks_df = turns.groupBy("block").agg(
        F.sum("tokens").alias("total"), first_turn["system"]["turn"].alias("system")
    )
    conversation_window = Window.partitionBy("block.conv_id").orderBy("block.number")
    blocks_df = blocks_df.select(
        "block",
        (F.sum("total").over(conversation_window) - col("total")).alias("block_start"),
        first("system").over(conversation_window).alias("system"),
    )
    block_window = (
        Window.partitionBy("block")
        .orderBy("turn", "role", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined_df = turns.withColumn(
        "start", F.sum("tokens").over(block_window) - col("tokens")
    ).join(blocks_df, "block")
    return joined_df.withColumn("start", col("start") + col("block_start"))


def _compute_window_bounds(budget: int, history: int) -> Column:
    """Greedily pack a segment into windows. History starts at token offset ``since``, and new turns at ``position``."""
    system_tokens = coalesce(col("system.tokens"), lit(0))
    capacity = budget - 1 - system_tokens

    def add_turn(cuts: Column, turn: Column) -> Column:
        start = turn["start"]
        end = turn["start"] + turn["tokens"]
        fits = (size(cuts) > 0) & (
            end - greatest(try_element_at(cuts, lit(-1))["since"], system_tokens)
            <= capacity
        )
        min_start = least(
            start, greatest(start - history, end - capacity, system_tokens)
        )
        history_start = F.filter(
            "turns", lambda candidate: candidate["start"] >= min_start
        )[0]["start"]
        bounds = struct(history_start.alias("since"), start.alias("position"))
        return when(fits, cuts).otherwise(array_append(cuts, bounds))

    segment_turns = F.filter(
        "turns", lambda turn: turn["start"] >= col("stretch_start")
    )
    return aggregate(
        segment_turns,
        array().cast("array<struct<since: long, position: long>>"),
        add_turn,
    )


def _build_windows(cuts: Column) -> Column:
    def build_window(bounds: Column, index: Column) -> Column:
        end = coalesce(get(cuts, index + 1)["position"], lit(2**63 - 1))
        turns = F.filter(
            "turns",
            lambda turn: (turn["start"] >= bounds["since"]) & (turn["start"] < end),
        )
        system_prefix = array_compact(
            array(when(bounds["position"] > 0, col("system")))
        )
        return struct(
            bounds["position"].alias("position"),
            concat(system_prefix, turns).alias("turns"),
        )

    return transform(cuts, build_window)


def _render_turn(turn: Column) -> Column:
    return concat(
        lit(ROLE_START), turn["role"], lit(TEXT_START), turn["text"], lit(TURN_END)
    )


def _compute_loss_spans() -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc["chars"] + len(ROLE_START + TEXT_START) + F.length(turn["role"])
        length = F.length(turn["text"])
        is_target = (turn["role"] == "assistant") & (turn["start"] >= col("position"))
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), length.alias("length"))
        )
        spans = when(is_target, extended_spans).otherwise(acc["spans"])
        return struct(
            (start + length + len(TURN_END)).alias("chars"), spans.alias("spans")
        )

    empty_spans = array().cast("array<struct<start: int, length: int>>")
    initial_state = struct(
        lit(len(WINDOW_START)).alias("chars"), empty_spans.alias("spans")
    )
    return aggregate("turns", initial_state, add_turn, lambda acc: acc["spans"])


def parse_windows(windows_df: DataFrame) -> DataFrame:
    """Add each window's new ``turns`` (``role`` and ``text``) and the ``targets`` its loss mask selects, unescaped."""

    def parse_turn(rendered: Column) -> Column:
        role = substr(
            substring_index(rendered, TEXT_START, 1), lit(len(ROLE_START) + 1)
        )
        text = substring_index(rendered, TEXT_START, -1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    def select_new_turns(parts: Column) -> Column:
        return F.slice(
            parts, col("n_repeated") + 1, size(parts) - 1 - col("n_repeated")
        )

    parts = split(substr("text", lit(len(WINDOW_START) + 1)), re.escape(TURN_END))
    targets = transform(
        "loss_spans",
        lambda span: unescape(substr("text", span["start"] + 1, span["length"])),
    )
    return windows_df.withColumns(
        {
            "turns": transform(let(parts, select_new_turns), parse_turn),
            "targets": targets,
        }
    )

"""Format conversations as training text, with a loss mask over the assistant turns."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    make_valid_utf8,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
)

from tillwise.functions.columns import nulls_last, sort_key
from tillwise.llm.chat_templates import (
    CHATML,
    ChatTemplate,
    Turn,
    parse_chatml,
    render_incrementally,
    unescape_chatml,
)
from tillwise.llm.tasks import map_records
from tillwise.operators.joins import lookup, union_all
from tillwise.operators.sequences import with_window_columns, running_sum
from tillwise.operators.series import explode_range
from tillwise.operators.skew import HotKeys
from tillwise.sources.scratch import materialize

TURNS_PER_PART = 512
# Turns carried over from the previous part as rendering context. Must be even to preserve role alternation.
_HISTORY_TURNS = 2
# Rows with the same turn are sorted by a prefix of this length and then by hash, which bounds the sort key size.
_SORT_PREFIX_CHARS = 64
_FORMATTED_SCHEMA = """conv_id LONG, part LONG, text STRING, rewrites_history BOOLEAN,
    turns ARRAY<STRUCT<role: STRING, start: LONG, end: LONG, in_loss: BOOLEAN>>"""
_SUMMARY_SCHEMA = """conv_id LONG, n_turns LONG, turns_sha256 STRING, loss_chars LONG, loss_sha256 STRING,
    formatted_chars LONG, rewrites_history BOOLEAN"""


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    loss_role: str = "assistant",
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` into formatted ``text`` for each conversation.

    The output ``turns`` column holds each turn's role, the ``start`` and ``end`` code point offsets of its rendered
    text, and an ``in_loss`` flag. ``rewrites_history`` is true if a later turn changed the rendering of earlier ones,
    in which case the text differs from what a model would have seen when generating them.

    Rows are ordered by turn with nulls last, and ties are broken deterministically by role and text. Duplicate rows
    are kept as separate turns. A null role or text is treated as empty, and rows with a null id form one conversation.
    With a ``divisible`` template, a conversation longer than ``part_turns`` is returned as several ``divided`` rows,
    which give the full text when concatenated in ``part`` order. All other conversations are shuffled only once, and
    each turn is rendered with its full history. Empty input produces no rows, and extra columns are ignored.
    """
    if part_turns < _HISTORY_TURNS or part_turns % 2:
        raise ValueError("part_turns must be even and positive")
    text_cols = (
        make_valid_utf8(coalesce(name, lit(""))).alias(name)
        for name in ("role", "text")
    )
    # Wrap the id in a struct to get a null-safe join key.
    keyed_df = turns.select(col("conv_id").cast("long"), "turn", *text_cols).withColumn(
        "key", struct("conv_id")
    )

    def render_unsplit(df: DataFrame) -> DataFrame:
        single_part_df = df.withColumns({"part": lit(0), "is_new": lit(True)})
        return _render_conversation_parts(
            single_part_df, template, loss_role
        ).withColumn("divided", lit(False))

    if not template.divisible:
        return render_unsplit(keyed_df)
    oversized_keys = materialize(
        keyed_df.groupBy("key").count().filter(col("count") > part_turns).select("key")
    )
    hot_keys = HotKeys(keyed_df, "key")
    formatted_df = render_unsplit(
        lookup(keyed_df, oversized_keys, "key", "left_anti", hot_keys)
    )
    if oversized_keys.isEmpty():
        return formatted_df
    parts = _split_into_parts(
        lookup(keyed_df, oversized_keys, "key", "left_semi", hot_keys).drop("key"),
        part_turns,
    )
    return formatted_df.union(
        _render_conversation_parts(parts, template, loss_role).withColumn(
            "divided", lit(True)
        )
    )


def summarize_chatml(formatted_df: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests from each conversation's rendered ChatML text and loss mask.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text selected by the loss mask. A conversation's parts are streamed one at a time.
    """
    divided_df = (
        formatted_df.filter("divided")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    ordered_dfs = (formatted_df.filter(~col("divided")), divided_df)
    return union_all(
        map_records(df, _digest_conversations, _SUMMARY_SCHEMA) for df in ordered_dfs
    )


def _split_into_parts(df: DataFrame, part_turns: int) -> DataFrame:
    """Assign each turn to a ``part``, copying each part's last turns into the next with ``is_new`` set to false."""
    own_part, last_part = (
        expr(f"(number - 1 + {offset}) div {part_turns}")
        for offset in (0, _HISTORY_TURNS)
    )
    parts = _with_turn_numbers(df).withColumn(
        "part", explode(sequence(own_part, last_part))
    )
    return parts.withColumn("is_new", col("part") == own_part)


def _with_turn_numbers(df: DataFrame) -> DataFrame:
    """Add a ``number`` column with each turn's 1-based position in its conversation.

    Turns are numbered without their text, so the amount of data collected or broadcast is independent of text length.
    Duplicate rows are collapsed during numbering, because no sort order could distribute them across tasks.
    """
    df = df.withColumn("identity", _row_sort_key())
    is_unique = col("copies") == 1
    distinct_df = materialize(
        df.groupBy("conv_id", "turn", "identity").agg(count("*").alias("copies"))
    )
    cumulative_df = with_window_columns(
        distinct_df,
        ["conv_id"],
        [*nulls_last("turn"), "identity"],
        so_far=running_sum("copies"),
    )
    deduped_df = df.dropDuplicates(["identity"]).join(
        cumulative_df.select("identity", "copies", "so_far"), "identity"
    )
    turns = (
        deduped_df.filter(is_unique)
        .withColumn("copy", lit(1))
        .union(explode_range(deduped_df.filter(~is_unique), "copies", "copy"))
    )
    return turns.withColumn("number", col("so_far") - col("copies") + col("copy"))


def _row_sort_key() -> Column:
    """Build a compact sort key that is equal only for exact duplicate rows."""
    prefixes = (substring(name, 1, _SORT_PREFIX_CHARS) for name in ("role", "text"))
    return sort_key(
        *prefixes, sha2(to_json(struct("conv_id", "turn", "role", "text")), 256)
    )


def _render_conversation_parts(
    parts: DataFrame, template: ChatTemplate, loss_role: str
) -> DataFrame:
    def render_parts(records: Iterable[dict]) -> Iterator[tuple]:
        for (conv_id, part), group in groupby(records, itemgetter("conv_id", "part")):
            history, new_turns = [], []
            for row in group:
                (new_turns if row["is_new"] else history).append(
                    template.escape(Turn(row["role"], row["text"]))
                )
            if new_turns:
                text, spans, rewrites_history = render_incrementally(
                    template.render, new_turns, history
                )
                turn_spans = [
                    (turn.role, *span, turn.role == loss_role)
                    for turn, span in zip(new_turns, spans)
                ]
                yield conv_id, part, text, rewrites_history, turn_spans

    keys = ["conv_id", "part"]
    sorted_df = parts.repartition(*keys).sortWithinPartitions(
        *keys, *nulls_last("turn"), _row_sort_key()
    )
    return map_records(
        sorted_df.select(*keys, "is_new", "role", "text"),
        render_parts,
        _FORMATTED_SCHEMA,
    )


def _digest_conversations(records: Iterable[dict]) -> Iterator[tuple]:
    for conv_id, parts in groupby(records, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        rewrites_history = False
        for part in parts:
            text, turns = part["text"], parse_chatml(part["text"])
            loss_text = "".join(
                unescape_chatml(text[t["start"] : t["end"]])
                for t in part["turns"]
                if t["in_loss"]
            )
            turns_hash.update(
                "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(turns)
            loss_chars += len(loss_text)
            formatted_chars += len(text)
            rewrites_history |= part["rewrites_history"]
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars, rewrites_history

"""Turn chosen and rejected conversations into preference examples, with built-in functions only."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_position,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    greatest,
    length,
    lit,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallymill.arguments import require_positive
from tallymill.llm.arrays import prefix_scan
from tallymill.llm.rows import quoted_col, clean_text_col

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as ``start``, role, ``after_role``, text, ``end`` and ``separator``.

    The loss covers the text and the end marker of the turns of ``trained_roles``.
    """

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    missing_role: str = "unknown"


def format_preferences(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    key: str = "conv_id",
    is_chosen: str = "is_chosen",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    turns_per_row: int = 1024,
) -> DataFrame:
    """Render each key's chosen and rejected conversation, and what they share only once.

    The result has ``pair_id``, ``part``, the ``prompt`` of ``n_prompt_turns`` turns (the longest
    prefix with equal roles and texts), and the completions ``chosen`` and ``rejected``. For each,
    ``chosen_mask`` or ``rejected_mask`` lists the ``start`` and ``end``, in code points, of what to
    train on. ``usable`` says that both have something to train on.

    A pair is one row, part 0, unless its turn numbers reach ``turns_per_row``. It then runs on in
    further parts, to be joined in order, so that no task gathers an endless conversation. Such a
    pair must number its shared turns alike on both sides.

    Repeated rows count once. Turns of one number are ordered by role and text, and a null number
    comes first. A null text is empty, a null role is the template's ``missing_role``, a turn with a
    null ``is_chosen`` is in both conversations, and null keys form one pair. Equal conversations
    are all prompt, and one without a partner is all completion. Markers inside a role or text are
    broken by a zero-width space. Other columns are ignored.
    """
    require_positive(turns_per_row=turns_per_row)
    number = quoted_col(turn).cast("bigint")
    message = struct(
        number.alias("turn"),
        coalesce(quoted_col(role).cast("string"), lit(template.missing_role)).alias(
            "role"
        ),
        clean_text_col(text).alias("text"),
    )
    rows = turns.select(
        quoted_col(key).alias("pair_id"),
        call_function("div", greatest(number, lit(0)), lit(turns_per_row)).alias(
            "part"
        ),
        message.alias("message"),
        coalesce(quoted_col(is_chosen), lit(True)).alias("chosen"),
        coalesce(~quoted_col(is_chosen), lit(True)).alias("rejected"),
    )
    first = _build_conversations(rows.filter(col("part") == 0))
    parts = first.union(
        _reset_shared_after_divergence(
            _build_conversations(rows.filter(col("part") > 0)), rows
        )
    )

    shared = col("shared")
    rests = {side: F.slice(side, shared + 1, size(side)) for side in _SIDES}
    rendered = parts.select(
        "pair_id",
        "part",
        shared.cast("bigint").alias("n_prompt_turns"),
        _render_messages(F.slice("chosen", 1, shared), template).alias("prompt"),
        *(_render_messages(rest, template).alias(side) for side, rest in rests.items()),
        *(_mask(rest, template).alias(f"{side}_mask") for side, rest in rests.items()),
    )
    usable = (size("chosen_mask") > 0) & (size("rejected_mask") > 0)
    return rendered.withColumn("usable", usable)


def _build_conversations(rows: DataFrame) -> DataFrame:
    """Each part's two lists of messages, and the length of their ``shared`` prefix.

    The sides hold only hashes until after the shuffle, so a text that both have travels once.
    """
    own_hashes = [
        collect_set(when(col(s), xxhash64("message"))).alias(s) for s in _SIDES
    ]
    in_order = sort_array(collect_set("message")).alias("messages")
    gathered = rows.groupBy("pair_id", "part").agg(in_order, *own_hashes)

    def messages_of(side: str) -> Column:
        return F.filter("messages", lambda m: array_contains(side, xxhash64(m))).alias(
            side
        )

    same = zip_with(
        *_SIDES, lambda a, b: a.dropFields("turn").eqNullSafe(b.dropFields("turn"))
    )
    shared = (array_position(array_append(same, False), False) - 1).cast("int")
    sides = gathered.select("pair_id", "part", *map(messages_of, _SIDES))
    return sides.withColumn("shared", shared)


def _reset_shared_after_divergence(
    later_parts: DataFrame, rows: DataFrame
) -> DataFrame:
    """Parts after the first one in which a side has a message of its own share nothing."""
    in_both = (bool_or("chosen") & bool_or("rejected")).alias("in_both")
    messages = rows.groupBy("pair_id", "part", xxhash64("message")).agg(in_both)
    forks = messages.filter(~col("in_both")).groupBy(col("pair_id").alias("forked_id"))
    forks = forks.agg(F.min("part").alias("fork"))
    joined = later_parts.join(
        forks, col("pair_id").eqNullSafe(col("forked_id")), "left"
    )
    shared = when(col("part") > col("fork"), 0).otherwise(col("shared"))
    return joined.withColumn("shared", shared).select(*later_parts.columns)


def _render_messages(messages: Column, template: ChatTemplate) -> Column:
    return array_join(transform(messages, lambda m: concat(*_pieces(m, template))), "")


def _mask(messages: Column, template: ChatTemplate) -> Column:
    def trained_span(message: Column, turn_end: Column) -> Column:
        _, body, separator = _pieces(message, template)
        end = turn_end - length(separator)
        span = struct((end - length(body)).alias("start"), end.alias("end"))
        return when(message["role"].isin(list(template.trained_roles)), span)

    lengths = transform(messages, lambda m: length(concat(*_pieces(m, template))))
    return array_compact(
        zip_with(messages, prefix_scan(lengths, lambda a, b: a + b), trained_span)
    )


def _pieces(message: Column, template: ChatTemplate) -> tuple[Column, Column, Column]:
    """A turn's header, its body with the end marker, and what follows it."""
    role, text = (
        _escape_markers(message[field], template) for field in ("role", "text")
    )
    return (
        concat(lit(template.start), role, lit(template.after_role)),
        concat(text, lit(template.end)),
        lit(template.separator),
    )


def _escape_markers(content: Column, template: ChatTemplate) -> Column:
    """Break up markers, so that no content can pass for the start or end of a turn."""
    for marker in (template.start.strip(), template.end.strip()):
        if len(marker) > 1:
            content = replace(
                content, lit(marker), lit(f"{marker[0]}\u200b{marker[1:]}")
            )
    return content

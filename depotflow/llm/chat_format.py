"""Render conversations as training text that a parser can read back exactly.

A turn is rendered as ``<turn role>text</turn>`` and a line break.  Each rendered turn
is parsed again at once; where the parser would not return the same role and text, or
where they hold the beginning of a mark, the turn is rendered with its control
characters escaped, which always reads back and holds no mark.  Turns without such
content stay as they are.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, OPEN_END, CLOSE = "<turn ", ">", "</turn>\n"
MARK = r"</?turn"

# character and the escape that stands for it; no escape holds a character of this list
# but its own leading backslash, so they can be undone one after the other
ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))


def escape(text: Column) -> Column:
    for plain, escaped in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(OPEN_END), text, F.lit(CLOSE))


def parse(rendered: Column) -> Column:
    """The turns of a rendered text: an array of (role, text)."""
    parts = F.split(rendered, f"\\Q{CLOSE}\\E", -1)

    def turn(part: Column) -> Column:
        head = F.substring_index(part, OPEN_END, 1)
        return F.struct(
            unescape(F.substr(head, F.lit(len(OPEN) + 1))).alias("role"),
            unescape(F.substr(part, F.char_length(head) + len(OPEN_END) + 1)).alias("text"),
        )

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id``, ``formatted`` (the rendered text), ``turns`` (what the parser
    reads back from it) and ``loss_spans``, the loss mask: start and length in
    ``formatted``, in characters, of each rendered text by the role ``learn_from``.

    Turns are ordered by ``turn``, then role and text.  A NULL role or text is empty, a
    NULL turn comes first, a NULL conv_id is a conversation of its own, a repeated row is
    a repeated turn, and other columns are ignored."""
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", role, text)
    role, text = F.col("role"), F.col("text")
    same = F.array(F.struct(role.alias("role"), text.alias("text")))
    plain, escaped = render(role, text), render(escape(role), escape(text))
    clean = (parse(plain) == same) & ~F.concat_ws(" ", role, text).rlike(MARK)
    rows = rows.select("*", F.when(clean, plain).otherwise(escaped).alias("piece"))

    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    head = F.char_length(F.substring_index("piece", OPEN_END, 1)) + len(OPEN_END)
    length = F.char_length("piece")
    rows = rows.select(
        "conv_id",
        F.row_number().over(in_order).alias("place"),
        "piece",
        F.when(
            role == learn_from,
            F.struct(
                (F.sum(length).over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - length + head).alias("start"),
                (length - head - len(CLOSE)).cast("long").alias("length"),
            ),
        ).alias("span"),
    )
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "piece", "span"))).alias("rows"))
    formatted = F.array_join(F.col("rows.piece"), "")
    return whole.select(
        "conv_id",
        formatted.alias("formatted"),
        parse(formatted).alias("turns"),
        F.filter(F.col("rows.span"), lambda span: span.isNotNull()).alias("loss_spans"),
    )


def masked_texts(formatted: Column, spans: Column) -> Column:
    """The texts that the loss mask covers, as they were before they were escaped.

    With four bytes for each character, a span is cut out without a search for its start."""
    wide = F.encode(formatted, "UTF-32")

    def cut(span: Column) -> Column:
        return unescape(F.decode(F.substr(wide, (4 * span["start"] + 1).cast("int"), (4 * span["length"]).cast("int")), "UTF-32"))

    return F.transform(spans, cut)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, from the text that reads back and the text under
    the loss mask."""
    turns = F.col("turns")
    every = F.array_join(F.transform(turns, lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    formatted = formatted.withColumn("learned", F.array_join(masked_texts(F.col("formatted"), F.col("loss_spans")), ""))
    return formatted.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(every, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )

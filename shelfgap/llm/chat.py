"""Format conversations as training text with a loss mask and parse them back, using only Spark expressions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfgap.llm.corpus import materialize

TURNS_PER_PART = 512


@dataclass(frozen=True)
class ChatTemplate:
    """Markers that format a message as ``opening role heading text closing``. ``joint`` separates merged turns.

    In roles and texts, these markers and the ``reserved`` control strings of other templates are escaped by
    replacing their first character with a numeric reference, as in ``&#60;/s>``. That character must not occur
    elsewhere in a marker, so that concatenating adjacent strings can't produce a marker.
    """

    opening: str = "<|im_start|>"
    heading: str = "<|im_sep|>"
    joint: str = "<|im_more|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|startoftext|>",
        "<|endoftext|>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        forbidden = {control[0] for control in self.controls} | set("&#;")
        if any(
            control[0] in "&#;0123456789" or forbidden & set(control[1:])
            for control in self.controls
        ):
            raise ValueError("these control strings can't be escaped reversibly")

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings, which never appear in escaped text."""
        return (self.opening, self.heading, self.joint, self.closing, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape control strings and ``&#`` in ``text``, leaving everything else unchanged."""
        for control in ("&#", *self.controls):
            text = F.replace(
                text, F.lit(control), F.lit(f"&#{ord(control[0])};{control[1:]}")
            )
        return text

    def header(self, role: Column) -> Column:
        """Build the role header that precedes the first text of a message."""
        return F.concat(F.lit(self.opening), self.escape(role), F.lit(self.heading))

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        for character in [*dict.fromkeys(control[0] for control in self.controls), "&"]:
            text = F.replace(text, F.lit(f"&#{ord(character)};"), F.lit(character))
        return text


def _merge_turn(messages: Column, turn: Column) -> Column:
    """Merge a turn into the last message if their roles match; otherwise append it as a new message."""
    last = F.try_element_at(messages, F.lit(-1))
    extended = last.withField("texts", F.array_append(last["texts"], turn["text"]))
    new_message = F.struct(
        turn["role"].alias("role"), F.array(turn["text"]).alias("texts")
    )
    merged = F.array_append(F.slice(messages, 1, F.size(messages) - 1), extended)
    return F.when(last["role"] == turn["role"], merged).otherwise(
        F.array_append(messages, new_message)
    )


def _render_segments(
    message: Column, template: ChatTemplate, add_header: Column, add_closing: Column
) -> Column:
    """Return each escaped text of a message with its markers. The message may start or end in another part."""
    header = template.header(message["role"])
    last_index = F.size(message["texts"]) - 1
    return F.transform(
        message["texts"],
        lambda text, index: F.struct(
            F.when(add_header & (index == 0), header)
            .otherwise(template.joint)
            .alias("before"),
            template.escape(text).alias("body"),
            F.when(add_closing & (index == last_index), template.closing)
            .otherwise("")
            .alias("after"),
            message["role"].isin(*template.trained_roles).alias("trained"),
        ),
    )


def _accumulate_loss_spans(mask: Column, piece: Column) -> Column:
    """Advance the offset past a segment, recording the span of its body if it contributes to the loss."""
    start = mask["at"] + F.length(piece["before"])
    end = start + F.length(piece["body"])
    appended_spans = F.array_append(
        mask["spans"], F.struct(start.alias("start"), end.alias("end"))
    )
    spans = F.when(piece["trained"], appended_spans).otherwise(mask["spans"])
    return F.struct((end + F.length(piece["after"])).alias("at"), spans.alias("spans"))


def _collect_sorted_turns(rows: DataFrame, *keys: str) -> DataFrame:
    return (
        rows.repartition(*keys)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("row")).alias("turns"))
    )


def _split_long_conversations(rows: DataFrame, turns_per_part: int) -> DataFrame:
    """Sort long conversations globally and split them into parts by row position, regardless of turn numbering.

    A part that starts mid-message has ``resumed_role`` set; one that ends mid-message is marked ``unfinished``.
    """
    # Include the source partition ID so that duplicates of a single turn don't all land in one task.
    ranged = rows.withColumn("origin", F.spark_partition_id()).repartitionByRange(
        "conv_id", "row", "origin"
    )
    run = F.expr(f"monotonically_increasing_id() div {turns_per_part:d}")
    runs = _collect_sorted_turns(
        ranged.sortWithinPartitions("conv_id", "row").withColumn("run", run),
        "conv_id",
        "run",
    )
    roles = {
        "first": F.element_at("turns", 1)["role"],
        "last": F.element_at("turns", -1)["role"],
    }
    runs = materialize(
        runs.select(F.struct("conv_id", "run").alias("key"), "turns").withColumns(
            roles
        ),
        "chat-parts",
    )
    window = Window.partitionBy("key.conv_id").orderBy("key.run")
    boundaries = runs.select(
        "key",
        (F.row_number().over(window) - 1).alias("part"),
        F.when(F.lag("last").over(window) == F.col("first"), F.col("first")).alias(
            "resumed_role"
        ),
        F.lead("first").over(window).eqNullSafe(F.col("last")).alias("unfinished"),
    )
    return runs.join(boundaries, "key").select(
        "key.conv_id", "turns", "part", "resumed_role", "unfinished"
    )


def _collect_conversation_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Collect each conversation into sorted arrays of at most ``turns_per_part`` turns."""
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    rows = turns.select(
        "conv_id",
        F.struct(F.isnull("turn").alias("unnumbered"), "turn", role, text).alias("row"),
    )
    counts = rows.groupBy(F.col("conv_id").alias("long_id")).count()
    long_ids = materialize(
        counts.filter(F.col("count") > turns_per_part).select("long_id"),
        "long-conversations",
    )
    is_long = F.col("conv_id").eqNullSafe(F.col("long_id"))
    unsplit = _collect_sorted_turns(
        rows.join(long_ids, is_long, "left_anti"), "conv_id"
    ).selectExpr(
        "*",
        "0 AS part",
        "CAST(NULL AS string) AS resumed_role",
        "false AS unfinished",
        "false AS in_parts",
    )
    if long_ids.isEmpty():
        return unsplit
    parts = _split_long_conversations(
        rows.join(long_ids, is_long, "left_semi"), turns_per_part
    )
    return unsplit.unionByName(parts.withColumn("in_parts", F.lit(True)))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows as ``conv_id, part, text, loss_spans, in_parts, resumed_role``.

    ``loss_spans`` are the code point ranges (zero-based, end exclusive) of the trained roles' texts. A conversation
    with more than ``turns_per_part`` rows is marked ``in_parts`` and split into parts numbered from 0, so that no
    task holds all of it. Concatenating the parts in order gives the same text regardless of the split points. If a
    part starts inside a merged message, ``resumed_role`` holds that message's role.

    Null roles and texts become empty strings, and null turn numbers sort last. Ties on the turn number are
    broken by role and text, and duplicate rows are kept. Rows with a null ID form one conversation. Other
    columns are ignored.
    """

    def render_message(message: Column, index: Column) -> Column:
        add_header = (index > 0) | F.col("resumed_role").isNull()
        add_closing = (index < F.size("messages") - 1) | ~F.col("unfinished")
        return _render_segments(message, template, add_header, add_closing)

    empty_messages = F.array().cast("array<struct<role: string, texts: array<string>>>")
    empty_mask = F.struct(F.lit(0), F.array()).cast(
        "struct<at: int, spans: array<struct<start: int, end: int>>>"
    )
    rendered = F.transform(
        "pieces", lambda piece: F.concat(piece["before"], piece["body"], piece["after"])
    )
    return (
        _collect_conversation_parts(turns, turns_per_part)
        .withColumn("messages", F.aggregate("turns", empty_messages, _merge_turn))
        .withColumn("pieces", F.flatten(F.transform("messages", render_message)))
        .select(
            "conv_id",
            "part",
            F.array_join(rendered, "").alias("text"),
            F.aggregate(
                "pieces", empty_mask, _accumulate_loss_spans, lambda mask: mask["spans"]
            ).alias("loss_spans"),
            "in_parts",
            "resumed_role",
        )
    )


def _split_on_literal(text: Column, delimiter: str) -> Column:
    return F.split(text, rf"\Q{delimiter}\E")


def parse_turns(
    text: Column,
    template: ChatTemplate = ChatTemplate(),
    resumed_role: Column | None = None,
) -> Column:
    """Parse formatted ``text`` into its original turns as ``role, text`` structs, splitting merged messages.

    If the text starts mid-message, that message's turns get ``resumed_role``, which defaults to null.
    """

    def parse_message(fields: Column) -> Column:
        has_header = F.size(fields) > 1
        header_role = template.unescape(
            F.substr(fields[0], F.lit(len(template.opening) + 1))
        )
        role = F.when(has_header, header_role).otherwise(resumed_role).alias("role")
        content = F.when(has_header, F.get(fields, 1)).otherwise(
            F.substr(fields[0], F.lit(len(template.joint) + 1))
        )
        bodies = _split_on_literal(content, template.joint)
        return F.transform(
            bodies, lambda body: F.struct(role, template.unescape(body).alias("text"))
        )

    messages = F.array_remove(_split_on_literal(text, template.closing), "")
    return F.flatten(
        F.transform(
            F.transform(messages, lambda msg: _split_on_literal(msg, template.heading)),
            parse_message,
        )
    )


def extract_loss_text(
    text: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Unescape and concatenate the substrings of formatted ``text`` covered by ``loss_spans``."""
    bodies = F.transform(
        loss_spans,
        lambda span: F.substr(text, span["start"] + 1, span["end"] - span["start"]),
    )
    return F.array_join(F.transform(bodies, template.unescape), "")


def round_trip_digests(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format ``turns``, parse the result, and return checksums for validation against the source.

    Each conversation gets ``conv_id, n_turns, turns_sha256`` (over every role and text, each newline-terminated),
    ``loss_chars, loss_sha256`` (over the text in the loss spans) and ``formatted_chars``. A checksum needs the full
    text in one row, so the few multi-part conversations are reassembled; the rest skip that aggregation.
    """

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    def concat_parts(name: str) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct("part", name)))[name], ""
        ).alias(name)

    formatted = format_conversations(turns, template, turns_per_part)
    parsed = formatted.withColumn(
        "turns", parse_turns(F.col("text"), template, F.col("resumed_role"))
    ).select(
        "conv_id",
        "part",
        "in_parts",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.array_join(F.transform("turns", serialize_turn), "").alias("transcript"),
        extract_loss_text(F.col("text"), F.col("loss_spans"), template).alias("loss"),
        F.length("text").cast("bigint").alias("formatted_chars"),
    )
    sums = [F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")]
    unsplit = parsed.filter("NOT in_parts").drop("part", "in_parts")
    grouped_parts = parsed.filter("in_parts").groupBy("conv_id")
    return unsplit.unionByName(
        grouped_parts.agg(concat_parts("transcript"), concat_parts("loss"), *sums)
    ).select(
        "conv_id",
        "n_turns",
        F.sha2("transcript", 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )

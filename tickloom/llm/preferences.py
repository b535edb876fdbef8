"""Convert conversation pairs into preference examples: one shared prompt and two completions with loss masks."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.skew import plan_text_salts
from tickloom.workspace import materialize, store

SIDES = ("chosen", "rejected")
# Metadata tables for long pairs are broadcast up to this row count; larger ones use a salted join.
MAX_BROADCAST_ROWS = 500_000

_RANKS = 2**40


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as ``turn_start``, role, line feed, text, ``turn_end`` and line feed."""

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)
    unknown_role: str = "unknown"

    def header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.turn_start), self._defused(turn.role), F.lit("\n"))

    def body(self, turn: Column) -> Column:
        return F.concat(self._defused(turn.text), F.lit(self.turn_end))

    def render(self, turns: Column) -> Column:
        rendered = F.transform(
            turns,
            lambda turn: F.concat(self.header(turn), self.body(turn), F.lit("\n")),
        )
        return F.concat_ws("", rendered)

    def mask(self, turns: Column) -> Column:
        """Return the loss mask as spans of the :meth:`render` output: the text and end marker of each trained turn."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc.at + F.length(self.header(turn))
            end = start + F.length(self.body(turn))
            extended = F.array_append(
                acc.spans, F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(turn.role.isin(*self.trained_roles), extended).otherwise(
                acc.spans
            )
            return F.struct((end + 1).alias("at"), spans.alias("spans"))

        initial = F.struct(F.lit(0), F.array()).cast(
            "struct<at:bigint,spans:array<struct<start:bigint,end:bigint>>>"
        )
        return F.aggregate(turns, initial, accumulate_spans, lambda acc: acc.spans)

    def _defused(self, text: Column) -> Column:
        """Escape turn markers by inserting a space, so that message content cannot inject a turn."""
        for marker in (self.turn_start, self.turn_end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return text


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Render each pair's longest common turn prefix as the prompt, and the rest of each side as a masked completion.

    Both inputs have ``conv_id``, ``turn``, ``role`` and ``text``; a pair shares its ``conv_id`` and turn numbering.
    The result has ``conv_id``, ``part``, ``n_prompt_turns``, ``prompt``, the completions ``chosen`` and ``rejected``,
    and ``chosen_mask`` and ``rejected_mask``. A loss mask lists the spans of its completion to train on, as
    end-exclusive code point offsets. ``usable`` is true when both sides have at least one such span.

    Each row holds at most roughly ``turns_per_row`` turns. Longer pairs are split across rows whose texts concatenate
    in ``part`` order, so no conversation has to fit in one task. Only long pairs incur this extra processing.

    Identical sides produce empty completions, and a missing side is treated as having no turns; neither is usable.
    Input rows are deduplicated. Turns with the same number are ordered by hash, and null numbers sort first. A null
    role becomes ``unknown_role``, null text is treated as empty, and rows with a null ``conv_id`` are dropped. Empty
    inputs produce no rows, texts are never truncated, and other columns are ignored.
    """
    turns = _prepare_turns(chosen, "chosen", template).unionByName(
        _prepare_turns(rejected, "rejected", template)
    )
    is_long = F.col("count") > len(SIDES) * turns_per_row
    long_pair_ids = materialize(
        turns.groupBy("conv_id").count().filter(is_long).drop("count")
    )
    if long_pair_ids.isEmpty():
        pairs = _pair_turns(turns.withColumn("part", F.lit(0)))
    else:
        short_turns, long_turns = (
            _join_turn_metadata(turns, long_pair_ids, ["conv_id"], how)
            for how in ("left_anti", "left_semi")
        )
        split_pairs = _link_parts(
            store(
                _pair_turns(_split_into_parts(long_turns, turns_per_row)),
                "preference-pairs",
            )
        )
        pairs = _pair_turns(short_turns.withColumn("part", F.lit(0))).unionByName(
            split_pairs
        )

    prefix_length = F.col("shared")
    completions = {
        side: F.slice(side, prefix_length + 1, F.size(side)) for side in SIDES
    }
    return pairs.select(
        "conv_id",
        "part",
        prefix_length.alias("n_prompt_turns"),
        template.render(F.slice("chosen", 1, prefix_length)).alias("prompt"),
        *(
            template.render(completion).alias(side)
            for side, completion in completions.items()
        ),
        *(
            template.mask(completion).alias(f"{side}_mask")
            for side, completion in completions.items()
        ),
    ).withColumn("usable", (F.size("chosen_mask") > 0) & (F.size("rejected_mask") > 0))


def _prepare_turns(
    conversations: DataFrame, side: str, template: ChatTemplate
) -> DataFrame:
    role = F.coalesce("role", F.lit(template.unknown_role))
    text = F.coalesce("text", F.lit(""))
    turn_number = F.col("turn").cast("long")
    rank = F.pmod(F.xxhash64(role, text), F.lit(_RANKS))
    turn = F.struct(
        turn_number.alias("number"),
        rank.alias("rank"),
        role.alias("role"),
        text.alias("text"),
    )
    return conversations.filter("conv_id IS NOT NULL").select(
        "conv_id", F.lit(side).alias("side"), turn.alias("turn")
    )


def _pair_turns(turns: DataFrame) -> DataFrame:
    """Collect both sides' sorted turns for each part, with the length of their common prefix in ``shared``."""

    def turns_match(left: Column, right: Column) -> Column:
        return left.role.eqNullSafe(right.role) & left.text.eqNullSafe(right.text)

    sides = (
        F.sort_array(F.collect_set(F.when(F.col("side") == side, F.col("turn")))).alias(
            side
        )
        for side in SIDES
    )
    first_difference = F.array_position(
        F.array_append(F.zip_with(*SIDES, turns_match), False), False
    )
    return (
        turns.groupBy("conv_id", "part")
        .agg(*sides)
        .withColumn("shared", first_difference.cast("int") - 1)
    )


def _join_turn_metadata(
    turns: DataFrame, metadata: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join turns with narrow, materialized ``metadata``, using a broadcast or salted join to avoid key skew."""
    if metadata.count() <= MAX_BROADCAST_ROWS:
        return turns.join(F.broadcast(metadata), keys, how)
    return plan_text_salts(turns, *keys).join(turns, metadata, how=how)


def _split_into_parts(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Split long pairs into turn-number ranges, subdividing ranges with many turns per number by number and rank."""
    turn_number = F.col("turn.number")
    num_splits = F.col("shares")
    keys = ["conv_id", "stretch"]
    turns = turns.withColumn("stretch", F.struct(F.floor(turn_number / turns_per_row)))
    split_counts = turns.groupBy(*keys).agg(
        F.ceil(F.count("*") / len(SIDES) / turns_per_row).alias("shares")
    )
    split_key = F.when(
        num_splits.isNotNull(),
        F.struct(turn_number, F.floor(F.col("turn.rank") / _RANKS * num_splits)),
    )
    skewed_ranges = materialize(split_counts.filter(num_splits > 2))
    return _join_turn_metadata(turns, skewed_ranges, keys, "left").withColumn(
        "part", F.struct("stretch", split_key)
    )


def _link_parts(pairs: DataFrame) -> DataFrame:
    """Number each pair's parts. Turns that match again after the first difference belong to the completions."""
    part_window = Window.partitionBy("conv_id").orderBy("part")
    sides_differ = F.col("shared") < F.greatest(*map(F.size, SIDES))
    parts = pairs.select(
        "conv_id",
        "part",
        (F.row_number().over(part_window) - 1).alias("number"),
        F.bool_or(sides_differ)
        .over(part_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("has_forked"),
    )
    prefix_length = F.when(F.col("has_forked"), 0).otherwise(F.col("shared"))
    numbered = pairs.join(parts, ["conv_id", "part"])
    return numbered.select(
        "conv_id", F.col("number").alias("part"), *SIDES, prefix_length.alias("shared")
    )

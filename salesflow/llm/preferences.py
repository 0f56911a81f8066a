"""Formats pairs of conversations, a chosen and a rejected one, for preference training.

Both usually begin with the same turns. These are rendered once as the prompt; what follows
is rendered for each side, in segments that say whether the model learns from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    """Breaks up markers within a text, so that it can't begin or end a turn."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<| $1 |>")


def _said(turn: Column) -> Column:
    return _plain(F.coalesce(turn["text"], F.lit("")))


def _header(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), _plain(F.coalesce(turn["role"], F.lit("unknown"))), F.lit("\n"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), _said(t), F.lit(TURN_END + "\n"))), "")


def _segments(turns: Column) -> Column:
    """Each turn as its header, which is never learnt, and its text with the end marker, which
    is learnt where the assistant speaks."""
    def both(turn: Column) -> Column:
        learnt = F.coalesce(turn["role"] == "assistant", F.lit(False))
        return F.array(F.struct(_header(turn).alias("text"), F.lit(False).alias("learnt")),
                       F.struct(F.concat(_said(turn), F.lit(TURN_END + "\n")).alias("text"), learnt.alias("learnt")))
    return F.flatten(F.transform(turns, both))


def format_pairs(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """Replaces the two conversations, arrays of struct<role, text>, by segments of their
    completions, struct<text, learnt>, and adds:

    - `n_common`: how many first turns they share (equal in role and text, NULLs included);
    - `prompt`: those turns as text;
    - `usable`: whether both sides have something to learn from.

    Equal conversations, and one that begins the other, leave a side empty and are not usable.
    A NULL conversation has no turns. Other columns pass through, but for any with the names of
    the added ones."""
    def turns(name: str) -> Column:
        return F.coalesce(F.transform(F.col(name), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))),
                          F.array().cast("array<struct<role: string, text: string>>"))

    sides = pairs.drop("n_common", "prompt", "usable").withColumns({chosen: turns(chosen), rejected: turns(rejected)})
    shorter = F.least(F.size(chosen), F.size(rejected))
    same = F.zip_with(F.slice(chosen, 1, shorter), F.slice(rejected, 1, shorter), lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(same, False)
    split = sides.withColumn("n_common", F.when(differs > 0, differs - 1).otherwise(shorter).cast("int"))

    def rest(name: str) -> Column:
        return F.slice(name, F.col("n_common") + 1, F.size(name))

    out = split.withColumns({"prompt": _rendered(F.slice(chosen, 1, F.col("n_common"))),
                             chosen: _segments(rest(chosen)), rejected: _segments(rest(rejected))})
    return out.withColumn("usable", F.exists(chosen, lambda s: s["learnt"]) & F.exists(rejected, lambda s: s["learnt"]))

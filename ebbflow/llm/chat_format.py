"""Chat training texts from conversation rows, with DataFrame expressions only.

A conversation becomes one string of blocks; adjacent turns of one role share a block::

    <s>[INST]system[TEXT]Be brief.[/INST][INST]user[TEXT]Hi[TURN]Are you there?[/INST]Yes.</s>

An assistant's block holds its texts and ends with ``</s>``; any other role's block
names the role.  Where a turn's own text holds one of the control strings, a
backslash is put after its first character, and one more if backslashes are there
already; :func:`parse_chats` takes it away again.  The loss mask lists the stretches
of the string that a model is trained on: the assistant's texts, nothing between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CONTROL = r"(s>|/s>|INST\]|/INST\]|TEXT\]|TURN\])"
_TURNS = "array<struct<role:string,texts:array<string>>>"
_SPANS = "array<struct<start:int,length:int>>"


def escape(text: Column) -> Column:
    """The text without control strings."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL}", "$1$2$3")


def _merge(blocks: Column, turn: Column) -> Column:
    """Blocks with one more turn: added to the last block if the role is the same."""
    last = F.element_at(blocks, -1)
    joined = F.struct(last["role"].alias("role"), F.concat(last["texts"], F.array(turn["text"])).alias("texts"))
    fresh = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
    same = (F.size(blocks) > 0) & (F.try_element_at(blocks, F.lit(-1))["role"] == turn["role"])
    return F.when(same, F.concat(F.slice(blocks, 1, F.size(blocks) - 1), F.array(joined))).otherwise(
        F.concat(blocks, F.array(fresh)))


def format_chats(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``conversations`` needs ``conv_id, turn, role, text``; other columns are ignored.
    Turns are ordered by ``turn``, then role and text, so repeated rows stay and ties
    have one order; a null turn comes first.  A null role or text counts as empty.
    Rows with a null ``conv_id`` form one conversation.  ``loss_spans`` holds start
    (from 1) and length, in characters, of every assistant text in ``formatted``.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    blocks = F.aggregate("turns", F.array().cast(_TURNS), _merge)

    def part(text: Column, loss: Column | None = None) -> Column:
        """A string to write, and whether it is under the loss mask."""
        return F.struct(text.alias("text"), (F.lit(False) if loss is None else loss).alias("loss"))

    def parts(block: Column) -> Column:
        own = block["role"] == "assistant"
        texts = F.transform(block["texts"], lambda t, i: F.array(
            part(F.when(i > 0, "[TURN]").otherwise("")), part(escape(t), own)))
        head = F.when(own, "").otherwise(F.concat(F.lit("[INST]"), escape(block["role"]), F.lit("[TEXT]")))
        return F.concat(F.array(part(head)), F.flatten(texts), F.array(part(F.when(own, "</s>").otherwise("[/INST]"))))

    chats = chats.select("conv_id", F.flatten(F.transform(blocks, parts)).alias("parts"))

    def place(state: Column, p: Column) -> Column:
        span = F.struct(state["at"].alias("start"), F.length(p["text"]).alias("length"))
        return F.struct((state["at"] + F.length(p["text"])).alias("at"),
                        F.when(p["loss"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(4).alias("at"), F.array().cast(_SPANS).alias("spans"))  # after <s>
    return chats.select("conv_id", F.concat(F.lit("<s>"), F.array_join(F.col("parts.text"), "")).alias("formatted"),
                        F.aggregate("parts", start, place)["spans"].alias("loss_spans"))


def parse_chats(formatted: DataFrame) -> DataFrame:
    """The turns (role and text, in order) and the texts under the loss mask, read back from the strings.

    Takes what :func:`format_chats` returns and adds ``turns`` and ``loss_texts``.
    """
    blocks = F.filter(F.split(F.substr("formatted", F.lit(4)), r"(?<=\[/INST\]|</s>)"), lambda b: b != "")

    def turns(block: Column) -> Column:
        own = block.endswith("</s>")
        body = F.regexp_replace(block, r"(\[/INST\]|</s>)$", "")
        role = F.when(own, "assistant").otherwise(F.substring_index(F.substr(body, F.lit(7)), "[TEXT]", 1))
        texts = F.when(own, body).otherwise(F.substr(body, F.length(role) + 13))
        return F.transform(F.split(texts, r"\[TURN\]"), lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))

    masked = F.transform("loss_spans", lambda s: unescape(F.substr("formatted", s["start"], s["length"])))
    return formatted.withColumns({"turns": F.flatten(F.transform(blocks, turns)), "loss_texts": masked})

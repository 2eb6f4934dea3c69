"""Deduplicate chat logs and render them as training text using only DataFrame operations.

Chat services log the full conversation with every reply, so most logged conversations are a prefix
of a longer one. Each prefix gets a rolling hash, and conversations whose hash matches a proper
prefix of another are dropped. Only the remaining conversations are rendered.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerfline.llm.common.documents import DIGEST_COLUMNS, digest
from kerfline.llm.common.spans import span
from kerfline.llm.common.staging import staged_job
from kerfline.operators.joins import lookup
from kerfline.operators.ordering import with_running_aggregates, number_rows
from kerfline.workspace import stage

TURNS_PER_PART = 1024

_PREFIX_HASH_COLUMNS = ["prefix_high", "prefix_low"]
_TURN_ORDER = ["turn", *DIGEST_COLUMNS]
_DEFAULT_ROLE = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: opening, role, separator, text and closing. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def header(self, turn: Column) -> Column:
        """Render the role header that precedes a turn's text."""
        return F.concat(F.lit(self.opening), turn["role"], F.lit(self.separator))

    def body(self, turn: Column) -> Column:
        """Render the speaker's output: the turn's text and the closing delimiter."""
        return F.concat(turn["text"], F.lit(self.closing))


CHATML = ChatTemplate()


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows as conversations, dropping prefixes of others.

    Returns ``conv_id``, ``part``, ``n_turns``, ``text`` and ``trained_spans``, the character spans
    produced by the trained role. Conversations of any length are split into parts of at most
    ``turns_per_part`` turns, which concatenate in order of the zero-based ``part``.

    Duplicate conversations keep the smallest id. Turn numbers are used only for sorting: nulls come
    first and ties are broken by content hash. Duplicate rows count once. Roles are trimmed and
    lowercased; a null role becomes "unknown" and null text becomes empty. Rows with a null
    ``conv_id`` are dropped. Other columns are ignored, and empty input returns no rows.
    """
    turns = turns.filter("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        F.coalesce(F.lower(F.trim("role")), F.lit(_DEFAULT_ROLE)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turns = turns.select("*", *digest("role", "text"))
    assignments = _placed_turns(turns, turns_per_part)
    turns_with_part = lookup(
        turns,
        assignments.filter("part > 0").drop("kept"),
        ["conv_id", *_TURN_ORDER],
        "left",
    )
    sorted_turns = F.sort_array(F.collect_set(F.struct(*_TURN_ORDER, "role", "text")))
    parts = (
        turns_with_part.fillna({"part": 0})
        .groupBy("conv_id", "part")
        .agg(sorted_turns.alias("turns"))
    )
    retained_keys = assignments.filter("kept").select("conv_id", "part").distinct()
    rendered_turns = F.transform(
        "turns", lambda turn: F.concat(template.header(turn), template.body(turn))
    )
    return parts.join(retained_keys, ["conv_id", "part"]).select(
        "conv_id",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(rendered_turns, "").alias("text"),
        _training_spans(F.col("turns"), template).alias("trained_spans"),
    )


@staged_job
def _placed_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return each turn's ``part`` and its conversation's ``kept`` flag, omitting the text."""
    prefixes = stage(_hash_prefixes(turns), "prefixes")
    is_last_turn = F.col("place") == F.col("length") - 1
    maximal_chats = (
        prefixes.filter(is_last_turn)
        .groupBy(*_PREFIX_HASH_COLUMNS)
        .agg(F.min("conv_id").alias("conv_id"))
        .join(
            prefixes.filter(~is_last_turn).select(*_PREFIX_HASH_COLUMNS).distinct(),
            _PREFIX_HASH_COLUMNS,
            "left_anti",
        )
    )
    maximal_chats = stage(
        maximal_chats.selectExpr("conv_id", "true AS kept"), "maximal"
    )
    return lookup(prefixes, maximal_chats, ["conv_id"], "left").selectExpr(
        "conv_id", *_TURN_ORDER, f"place DIV {turns_per_part:d} AS part", "kept"
    )


def _hash_prefixes(turns: DataFrame) -> DataFrame:
    """Hash each conversation prefix as the running XOR of its (position, turn) hashes."""
    distinct_turns = turns.select("conv_id", *_TURN_ORDER).distinct()
    numbered = number_rows(
        distinct_turns, _TURN_ORDER, "place", ["conv_id"], size="length"
    )
    turn_hash_columns = [f"{prefix}_step" for prefix in _PREFIX_HASH_COLUMNS]
    hashed = numbered.withColumns(
        dict(zip(turn_hash_columns, digest("place", *DIGEST_COLUMNS)))
    )
    aggregates = {
        prefix: (F.bit_xor, column)
        for prefix, column in zip(_PREFIX_HASH_COLUMNS, turn_hash_columns)
    }
    return with_running_aggregates(hashed, ["conv_id"], ["place"], **aggregates).drop(
        *turn_hash_columns
    )


def _training_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["end"] + F.length(template.header(turn))
        end = start + F.length(template.body(turn))
        appended = F.array_append(acc["spans"], span(start, end))
        spans = F.when(turn["role"] == template.trained_role, appended).otherwise(
            acc["spans"]
        )
        return F.struct(end.alias("end"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial = F.struct(F.lit(0).alias("end"), empty_spans.alias("spans"))
    return F.aggregate(turns, initial, accumulate_spans, lambda acc: acc["spans"])

"""Render conversations for training after a minimum-cost repair of their role sequences.

Short conversations are repaired and rendered in a single task. Longer ones are split into parts.
Each part is reduced to a cost matrix, and the matrices determine every part's entry and exit
states. The parts are then repaired independently, and the result is still globally optimal.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    create_map,
    expr,
    lit,
    lower,
    nvl,
    posexplode,
    sort_array,
    struct,
    trim,
    try_element_at,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cardrisk.llm import role_repair as roles
from cardrisk.llm.columns import text_or_empty
from cardrisk.llm.role_repair import RepairCosts
from cardrisk.operators.joins import lookup_join
from cardrisk.operators.positions import with_group_row_number
from cardrisk.sources.workspace import ScratchSpace, materialize

TURNS_PER_PART = 256

# Common role aliases in source data.
ROLE_ALIASES = {
    "developer": roles.SYSTEM,
    "human": roles.USER,
    "bot": roles.ASSISTANT,
    "model": roles.ASSISTANT,
    "function": roles.TOOL,
}

_COUNT_COLUMNS = ("n_turns", "n_merged", "n_relabelled", "n_inserted", "cost")
_RENDERED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "roles": pa.list_(pa.string()),
        "assistant_spans": pa.list_(
            pa.struct({"start": pa.int64(), "end": pa.int64()})
        ),
        **dict.fromkeys(_COUNT_COLUMNS, pa.int64()),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters and the separator between merged turns. Defaults to ChatML.

    Any ``markers`` in a turn's text are escaped with a space after their first character, so that
    content cannot be mistaken for a message boundary.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    separator: str = "\n\n"
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def defused(self, text: str) -> str:
        """Escape any template markers in the text."""
        for marker in self.markers:
            text = text.replace(marker, f"{marker[0]} {marker[1:]}")
        return text


DEFAULT_COSTS = RepairCosts()
DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns_df: DataFrame,
    costs: RepairCosts = DEFAULT_COSTS,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows, with one output row per ``part_turns`` turns.

    Concatenating ``text`` in ``part`` order gives the full rendered conversation. ``roles`` lists
    the role of each message started in a part, and ``assistant_spans`` holds the code point offsets
    of its assistant content, for loss masking. The other columns count turns, repairs and cost.

    Rows are deduplicated. Ties on turn number are broken by role and text, and null turn numbers
    sort last. Null or unknown roles are inferred, and null text is treated as empty. Rows with a
    null ``conv_id`` form a single conversation.
    """
    if part_turns < 2:
        raise ValueError("a part must hold at least two turns")
    turn = struct(
        col("turn").isNull().alias("is_last"),
        "turn",
        _encode_role().alias("role"),
        text_or_empty().alias("text"),
    )
    turns_df = turns_df.select(col("conv_id").cast("long"), turn.alias("turn"))
    counts_df = turns_df.groupBy(col("conv_id").alias("long_id")).count()
    long_ids_df = materialize(
        counts_df.where(col("count") > part_turns), "long-conversations"
    )
    joined_df = lookup_join(
        turns_df, long_ids_df, {"conv_id": "long_id"}, match_nulls=True
    )

    short_convs = joined_df.where("count IS NULL").groupBy("conv_id")
    parts_df = _mark_whole_conversations(
        short_convs.agg(sort_array(collect_set("turn")).alias("turns"))
    )
    if max_turns := long_ids_df.agg(F.max("count")).first()[0]:
        long_df = joined_df.where("count IS NOT NULL").select(turns_df.columns)
        parts_df = parts_df.unionByName(
            _split_into_parts(long_df, max_turns, part_turns, costs)
        )

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=10_000)
        def repair(
            input_roles: tuple[int, ...], entry: int, exit_state: int | None
        ) -> list[int]:
            exit_costs = roles.exit_costs(exit_state, costs)
            return roles.find_min_cost_path(
                costs.matrices[list(input_roles)], entry, exit_costs
            )

        for batch in batches:
            rendered = [
                _render_part(part, repair, costs, template)
                for part in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rendered, _RENDERED_SCHEMA)

    return parts_df.mapInArrow(render, from_arrow_schema(_RENDERED_SCHEMA))


def _encode_role() -> Column:
    codes = {name: code for code, name in roles.ROLE_NAMES.items()} | ROLE_ALIASES
    role_map = create_map(*[lit(item) for pair in codes.items() for item in pair])
    return nvl(try_element_at(role_map, lower(trim("role"))), lit(roles.UNKNOWN))


def _mark_whole_conversations(df: DataFrame) -> DataFrame:
    """Mark rows as single-part conversations that enter at START and exit in any valid state."""
    states = {"entry": lit(roles.START), "exit": lit(None).cast("int")}
    return df.withColumns({"part": lit(0).cast("long"), **states})


def _split_into_parts(
    df: DataFrame, max_turns: int, size: int, costs: RepairCosts
) -> DataFrame:
    """Split turns into ``(conv_id, part, turns)`` rows with optimal ``entry``/``exit`` states."""
    with ScratchSpace() as scratch:
        indexed_df = with_group_row_number(
            df.distinct(), ["conv_id"], ["turn"], "place", scratch
        )
        matrices = lit([matrix.ravel().tolist() for matrix in costs.matrices])
        steps_df = indexed_df.select(
            "conv_id", "place", matrices[col("turn.role")].alias("matrix")
        )
        states_df = _compute_boundary_states(
            steps_df, max_turns, size, costs, scratch
        ).drop("matrices")
        parts = indexed_df.groupBy("conv_id", _chunk_index("place", size).alias("part"))
        parts = parts.agg(sort_array(collect_list("turn")).alias("turns"))
        return materialize(_join_parts(parts, states_df), "conversation-parts")


def _compute_boundary_states(
    steps_df: DataFrame,
    max_steps: int,
    size: int,
    costs: RepairCosts,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find boundary states for chunks of ``size`` steps, recursing with each chunk as one step."""
    shape = (-1, len(roles.STATES), len(roles.STATES))

    @arrow_udf("array<double>")
    def multiply_matrices(chunks: pa.Array) -> pa.Array:
        return pa.array(
            [
                roles.min_plus_product(np.reshape(chunk, shape)).ravel()
                for chunk in chunks.to_pylist()
            ]
        )

    @arrow_udf("array<struct<entry: int, exit: int>>")
    def resolve_states(chunks: pa.Array) -> pa.Array:
        boundaries = []
        for chunk in chunks.to_pylist():
            exit_costs = roles.exit_costs(chunk["exit"], costs)
            states = roles.find_min_cost_path(
                np.reshape(chunk["matrices"], shape), chunk["entry"], exit_costs
            )
            boundaries.append(list(pairwise([*states[:-1], chunk["exit"]])))
        return pa.array(
            boundaries, pa.list_(pa.struct({"entry": pa.int32(), "exit": pa.int32()}))
        )

    ordered_matrices = sort_array(collect_list(struct("place", "matrix")))["matrix"]
    chunks = steps_df.groupBy("conv_id", _chunk_index("place", size).alias("part"))
    chunks = scratch.materialize(
        chunks.agg(ordered_matrices.alias("matrices")), "turn-costs"
    )
    if max_steps <= size:
        return _mark_whole_conversations(chunks)
    reduced_df = chunks.select("conv_id", "part", multiply_matrices("matrices")).toDF(
        *steps_df.columns
    )
    parent_df = _compute_boundary_states(
        reduced_df, -(-max_steps // size), size, costs, scratch
    )
    states_df = parent_df.select(
        "*", posexplode(resolve_states(struct("matrices", "entry", "exit")))
    )
    part = (col("part") * size + col("pos")).alias("part")
    return _join_parts(chunks, states_df.select("conv_id", part, "col.*"))


def _chunk_index(position_col: str, size: int) -> Column:
    return expr(f"{position_col} div {size}")


def _join_parts(df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Join parts to their boundary states, using a struct join key so that null IDs match."""
    key = struct("conv_id", "part").alias("key")
    return (
        df.select("*", key)
        .join(states_df.select(key, "entry", "exit"), "key")
        .drop("key")
    )


def _render_part(
    part: dict,
    repair: Callable[..., Sequence[int]],
    costs: RepairCosts,
    template: ChatTemplate,
) -> dict:
    states = repair(
        tuple(turn["role"] for turn in part["turns"]), part["entry"], part["exit"]
    )
    builder = _TranscriptBuilder(template, part["entry"])
    counts = Counter(dict.fromkeys(_COUNT_COLUMNS, 0))
    for turn, (state, role) in zip(part["turns"], pairwise(states), strict=True):
        if costs.merges(state, role):
            builder.write(template.separator)
            counts["n_merged"] += 1
        else:
            builder.open(*roles.FILLER_TURNS[state, role], role)
            counts["n_inserted"] += len(roles.FILLER_TURNS[state, role])
        builder.say(turn["text"])
        counts["n_turns"] += 1
        counts["n_relabelled"] += role != turn["role"]
        counts["cost"] += int(costs.matrices[turn["role"], state, role])
    if part["exit"] is None:
        closing_turns = roles.get_closing_turns(states[-1])
        builder.open(*closing_turns)
        builder.write(template.closing)
        counts.update(
            n_inserted=len(closing_turns), cost=costs.insert * len(closing_turns)
        )
    content = {
        "text": "".join(builder.pieces),
        "roles": builder.roles,
        "assistant_spans": builder.spans,
    }
    return {"conv_id": part["conv_id"], "part": part["part"], **content, **counts}


class _TranscriptBuilder:
    """Incremental builder for rendered text. A message stays open until the next one begins."""

    def __init__(self, template: ChatTemplate, state: int):
        self.pieces, self.roles, self.spans = [], [], []
        self._template = template
        self._state = state
        self._length = 0

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self._length += len(text)

    def open(self, *new_roles: int) -> None:
        for role in new_roles:
            if self._state != roles.START:
                self.write(self._template.closing)
            self._state = role
            self.roles.append(roles.ROLE_NAMES[role])
            self.write(self._template.opening.format(role=self.roles[-1]))

    def say(self, text: str) -> None:
        start = self._length
        self.write(self._template.defused(text))
        if self._state == roles.ASSISTANT and text:
            self.spans.append((start, self._length))

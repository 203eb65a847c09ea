"""Chat formatting: repair each conversation's role sequence at minimum cost, then render it.

A valid conversation has an optional system message followed by alternating user and assistant
messages, ending with an assistant message. Dynamic programming over that state machine decides
whether each turn is kept, merged into the previous message, relabelled, or preceded by empty
messages. No text is ever dropped. The algorithm runs on the roles only, once per distinct sequence
in a batch, and Spark concatenates the resulting markup with the texts.

No task holds more than ``part_turns`` turns of a conversation. Longer conversations are split into
parts, each of which yields a matrix of minimum state-to-state costs. A tree reduction of these
matrices (min-plus product, bounded fan-in) determines the state at every part boundary, so the
repair is still globally optimal.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import accumulate, pairwise
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    exists,
    floor,
    get,
    instr,
    length,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    struct,
    trim,
    udf,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from epilake.functions.columns import alias_columns
from epilake.functions.measures import or_zero
from epilake.llm.common.documents import sanitize_text
from epilake.llm.common.lookups import join_lookup
from epilake.llm.common.numbering import with_global_position
from epilake.llm.common.workers import prepare_workers
from epilake.sources.scratch import materialize, materialize_and_measure

ROLES = {"s": "system", "u": "user", "a": "assistant"}
# Names that chat datasets use for each role.
ROLE_ALIASES = {
    "s": ("system", "developer"),
    "u": ("user", "human", "prompter"),
    "a": ("assistant", "bot", "gpt", "model"),
}

# A state is the role of the open message, or "^" before the first message. In a role sequence, "?"
# marks an unknown role and "$" marks the end of the conversation.
_ALLOWED_TRANSITIONS = {"^": "su", "s": "u", "u": "a", "a": "u"}
_STATES = "".join(_ALLOWED_TRANSITIONS)
_CONVERSATION_BOUNDARY_STATES = "^a"
# Breaks ties against relabelling, which attributes text to a different speaker.
_TIE_BREAK_PENALTY = 2.0**-30
_REPAIR_COUNT_COLUMNS = ("n_merged", "n_relabelled", "n_inserted")
_PLAN_SCHEMA = (
    "struct<markup array<string>, speakers array<string>, roles array<string>, repair_cost double, "
    "n_merged long, n_relabelled long, n_inserted long>"
)
_SPANS_SCHEMA = "array<struct<role string, start long, end long>>"


@dataclass(frozen=True)
class RepairCosts:
    """Cost of each repair operation. Merging into a message of another role also incurs a relabel."""

    merge: float = 1.0
    insert: float = 2.0
    relabel: float = 3.0


@dataclass(frozen=True)
class ChatTemplate:
    """Markup emitted before a message, between merged turns, and after a message."""

    opening: str = "<|im_start|>{role}\n"
    separator: str = "\n\n"
    closing: str = "<|im_end|>\n"

    def is_imitated_by(self, text: Column) -> Column:
        """Return whether the text contains an opening or closing marker that could spoof a message."""
        openings = [self.opening.replace("{role}", name) for name in ROLES.values()]
        markers = filter(None, map(str.strip, [*openings, self.closing]))
        return reduce(or_, map(text.contains, markers), lit(False))


class _Transition(NamedTuple):
    cost: float
    source: str
    target: str
    inserted: str = ""
    merged: bool = False
    relabelled: bool = False


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: RepairCosts = RepairCosts(),
    part_turns: int = 1024,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as valid conversations.

    Returns ``conv_id``, ``part``, ``n_turns``, ``rendered``, the ``roles`` of the messages,
    ``repair_cost``, ``n_merged``, ``n_relabelled`` and ``n_inserted``. A conversation has one row
    per ``part_turns`` turns; concatenating its parts in order from 0 gives the full rendering.

    For loss masks, ``spans`` gives each turn's repaired ``role`` and the ``start`` and ``end`` of
    its text in ``rendered`` (code points, end exclusive). ``imitates_markup`` flags rows where a
    text contains the template's own markers and could therefore spoof a message.

    Turns are ordered by ``turn`` (nulls first), then by role (system, user, assistant), then by a
    hash of the text. Duplicate rows are kept. Rows with a null ``conv_id`` form one conversation.
    Null and unknown roles are relabelled, and null text is treated as empty. Texts are neither
    truncated nor escaped. Among equal-cost repairs, one with the fewest relabels is chosen. Other
    columns are ignored, and empty input produces empty output.
    """
    if part_turns < 2:
        raise ValueError("part_turns must be at least 2")
    prepare_workers(turns.sparkSession)
    entries_df = turns.select(struct("conv_id").alias("key"), _sortable_turn_struct())
    lengths_df = (
        entries_df.groupBy("key")
        .agg(count("*").alias("turns"))
        .where(f"turns > {part_turns}")
    )
    lengths_df, max_turns = materialize_and_measure(
        lengths_df, "long-conversations", F.max("turns")
    )
    single_part_cols = {"part": lit(0).cast("long"), "is_last": lit(True)}
    if not max_turns:
        return _render_parts(
            _collect_turns(entries_df.withColumns(single_part_cols)),
            lit(_CONVERSATION_BOUNDARY_STATES),
            template,
            costs,
        )

    sized_df = join_lookup(entries_df, lengths_df, ["key"], "entry")
    short_df = _collect_turns(
        sized_df.where(col("turns").isNull()).withColumns(single_part_cols)
    )
    long_df = materialize(
        _collect_turns(_split_into_parts(sized_df.dropna(subset="turns"), part_turns)),
        "chat-parts",
    )
    cost_matrix = _apply_cached_udf(
        partial(_build_cost_matrix, costs), "array<double>", col("turn_roles")
    )
    matrices_df = long_df.select("key", "part", cost_matrix.alias("matrix"))
    boundaries_df = _compute_boundary_states(
        matrices_df, -(-max_turns // part_turns), part_turns
    )
    parts_df = long_df.join(boundaries_df, ["key", "part"]).unionByName(
        short_df.withColumn("ends", lit(_CONVERSATION_BOUNDARY_STATES))
    )
    return _render_parts(parts_df, col("ends"), template, costs)


def _sortable_turn_struct() -> Column:
    """Build a struct for each turn that sorts in conversation order."""
    role_name = lower(trim(col("role").cast("string")))
    text = sanitize_text("text")
    alias_matches = (
        when(role_name.isin(*aliases), code) for code, aliases in ROLE_ALIASES.items()
    )
    role = coalesce(*alias_matches, lit("?"))
    sort_key = struct(
        "turn", *alias_columns(rank=instr(lit("sua?"), role), hash=xxhash64(text))
    )
    return struct(*alias_columns(order=sort_key, role=role, text=text)).alias("entry")


def _split_into_parts(df: DataFrame, part_turns: int) -> DataFrame:
    ranked_df = with_global_position(df, ["key", "entry.order"])
    first_positions_df = ranked_df.groupBy("key").agg(F.min("position").alias("first"))
    turn_index = col("position") - col("first")
    part_cols = {
        "part": floor(turn_index / part_turns),
        "is_last": turn_index == col("turns") - 1,
    }
    return join_lookup(ranked_df, first_positions_df, ["key"], "position").withColumns(
        part_cols
    )


def _collect_turns(df: DataFrame) -> DataFrame:
    """Collect each part's ordered ``texts`` and its ``turn_roles``, one character per turn."""
    agg_exprs = alias_columns(
        entries=sort_array(collect_list("entry")), is_last=bool_or("is_last")
    )
    roles = concat(
        array_join("entries.role", ""), when(col("is_last"), "$").otherwise("")
    )
    parts_df = df.groupBy("key", "part").agg(*agg_exprs)
    return parts_df.select(
        "key", "part", *alias_columns(texts="entries.text", turn_roles=roles)
    )


def _render_parts(
    parts_df: DataFrame, ends: Column, template: ChatTemplate, costs: RepairCosts
) -> DataFrame:
    plan = _apply_cached_udf(
        partial(_build_repair_plan, template, costs),
        _PLAN_SCHEMA,
        concat(ends, "turn_roles"),
    )
    rendered_turns = zip_with(
        "plan.markup", "texts", lambda markup, text: concat_ws("", markup, text)
    )
    return parts_df.withColumn("plan", plan).select(
        "key.conv_id",
        "part",
        *alias_columns(
            n_turns=size("texts").cast("long"), rendered=array_join(rendered_turns, "")
        ),
        *(f"plan.{name}" for name in ("roles", "repair_cost", *_REPAIR_COUNT_COLUMNS)),
        *alias_columns(
            spans=_build_spans(),
            imitates_markup=exists("texts", template.is_imitated_by),
        ),
    )


def _build_spans() -> Column:
    def append_span(spans: Column, text: Column) -> Column:
        turn_index = size(spans)
        start = or_zero(get(spans, turn_index - 1)["end"]) + length(
            col("plan.markup")[turn_index]
        )
        span = alias_columns(
            role=col("plan.speakers")[turn_index], start=start, end=start + length(text)
        )
        return concat(spans, array(struct(*span)))

    return aggregate("texts", array().cast(_SPANS_SCHEMA), append_span)


def _apply_cached_udf(
    func: Callable[[str], object], result_type: str, value: Column
) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def repair(values: pa.Array) -> pa.Array:
        dict_encoded = values.dictionary_encode()
        results = [
            func(distinct_value)
            for distinct_value in dict_encoded.dictionary.to_pylist()
        ]
        return pa.array(results, arrow_type).take(dict_encoded.indices)

    return repair(value)


def _compute_boundary_states(
    matrices: DataFrame, max_parts: int, fan_in: int
) -> DataFrame:
    """Return ``ends``: each part's start and end state on its conversation's minimum-cost path."""
    if max_parts == 1:
        return matrices.select(
            "key", "part", lit(_CONVERSATION_BOUNDARY_STATES).alias("ends")
        )
    children = sort_array(collect_list(struct("part", "matrix")))["matrix"].alias(
        "children"
    )
    groups_df = matrices.groupBy("key", floor(col("part") / fan_in).alias("group")).agg(
        children
    )
    groups_df = materialize(groups_df.withColumnRenamed("group", "part"), "chat-costs")
    product = udf(_reduce_cost_matrices, "array<double>", useArrow=True)(
        "children"
    ).alias("matrix")
    parent_states_df = _compute_boundary_states(
        groups_df.select("key", "part", product), -(-max_parts // fan_in), fan_in
    )
    path = udf(_find_min_cost_path, "array<string>", useArrow=True)("children", "ends")
    steps_df = groups_df.join(parent_states_df, ["key", "part"]).select(
        "key", "part", posexplode(path)
    )
    return steps_df.select(
        "key", *alias_columns(part=col("part") * fan_in + col("pos"), ends="col")
    )


def _to_square_matrices(matrices: list[list[float]]) -> np.ndarray:
    return np.array(list(matrices)).reshape(-1, len(_STATES), len(_STATES))


def _min_plus_product(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first[:, :, None] + second[None, :, :]).min(axis=1)


def _reduce_cost_matrices(matrices: list[list[float]]) -> list[float]:
    return reduce(_min_plus_product, _to_square_matrices(matrices)).ravel().tolist()


def _find_min_cost_path(matrices: list[list[float]], ends: str) -> list[str]:
    cost_matrices, (source, target) = _to_square_matrices(matrices), map(
        _STATES.index, ends
    )
    reverse_path = [target]
    for prefix_costs, step_costs in reversed(
        list(zip(accumulate(cost_matrices, _min_plus_product), cost_matrices[1:]))
    ):
        reverse_path.append(
            (prefix_costs[source] + step_costs[:, reverse_path[-1]]).argmin()
        )
    return [
        _STATES[a] + _STATES[b] for a, b in pairwise([source, *reversed(reverse_path)])
    ]


@cache
def _get_transitions(costs: RepairCosts, state: str, role: str) -> list[_Transition]:
    """Return the transitions from ``state`` for a turn of ``role``, each with minimal insertions."""
    insertions_by_target, queue = {}, [state]
    for path in queue:
        for target in _ALLOWED_TRANSITIONS[path[-1]]:
            if target not in insertions_by_target:
                insertions_by_target[target] = path[1:]
                queue.append(path + target)
    if role == "$":
        missing_roles = "" if state == "a" else insertions_by_target["a"] + "a"
        return [
            _Transition(costs.insert * len(missing_roles), state, "a", missing_roles)
        ]
    transitions = [
        _Transition(costs.insert * len(inserted), state, next_state, inserted)
        for next_state, inserted in insertions_by_target.items()
    ]
    if state in ROLES:
        transitions.append(_Transition(costs.merge, state, state, merged=True))
    relabelled = [
        transition._replace(cost=transition.cost + costs.relabel, relabelled=True)
        for transition in transitions
    ]
    return [
        transition if transition.target == role else fallback
        for transition, fallback in zip(transitions, relabelled)
    ]


def _viterbi_forward(
    costs: RepairCosts, source: str, roles: str
) -> list[dict[str, tuple[float, _Transition]]]:
    """Return, per turn, each reachable state's minimum cost and the transition that achieves it."""
    trellis = [{source: (0.0, None)}]
    for role in roles:
        best_by_state = {}
        for state, (path_cost, _) in trellis[-1].items():
            for transition in _get_transitions(costs, state, role):
                candidate = (
                    path_cost
                    + transition.cost
                    + _TIE_BREAK_PENALTY * transition.relabelled,
                    transition,
                )
                best_by_state[transition.target] = min(
                    best_by_state.get(transition.target, candidate), candidate
                )
        trellis.append(best_by_state)
    return trellis[1:]


def _build_cost_matrix(costs: RepairCosts, roles: str) -> list[float]:
    final_layers = [_viterbi_forward(costs, source, roles)[-1] for source in _STATES]
    return [
        layer[target][0] if target in layer else np.inf
        for layer in final_layers
        for target in _STATES
    ]


def _build_repair_plan(
    template: ChatTemplate, costs: RepairCosts, ends_and_roles: str
) -> dict:
    """Return the markup before each turn and after the last, along with the repair metrics."""
    source = ends_and_roles[0]
    state = ends_and_roles[1]
    roles = ends_and_roles[2:]
    transitions = []
    for best_by_state in reversed(_viterbi_forward(costs, source, roles)):
        transitions.append(best_by_state[state][1])
        state = transitions[-1].source
    markup, message_roles = [], []
    for transition, role in zip(reversed(transitions), roles):
        if transition.merged:
            markup.append(template.separator)
            continue
        opened_roles = [
            ROLES[code]
            for code in transition.inserted + (transition.target if role != "$" else "")
        ]
        openings = [template.opening.replace("{role}", name) for name in opened_roles]
        pending_close = [""] if transition.source in ROLES else []
        markup.append(
            template.closing.join(
                pending_close + openings + ([""] if role == "$" else [])
            )
        )
        message_roles += opened_roles
    return {
        "markup": markup,
        "speakers": [ROLES[transition.target] for transition in reversed(transitions)],
        "roles": message_roles,
        "repair_cost": sum(transition.cost for transition in transitions),
        "n_merged": sum(transition.merged for transition in transitions),
        "n_relabelled": sum(transition.relabelled for transition in transitions),
        "n_inserted": sum(len(transition.inserted) for transition in transitions),
    }

"""Repair chat logs with missing, blank, duplicate, truncated or misattributed turns.

Turns are deduplicated by hash, numbered with a range sort and split into chunks, so no repair step
needs a whole conversation in one task. A parallel Viterbi pass (see ``speculation`` and ``trellis``)
propagates costs backward across chunks. A forward pass then picks an edit on a minimum-cost path at
each turn, breaking ties alphabetically by edit name.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    first,
    lit,
    octet_length,
    posexplode,
    rtrim,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doorstep.llm.batches import slice_by_bytes
from doorstep.llm.speculation import compute_state_paths
from doorstep.llm.staging import stage
from doorstep.llm.trellis import (
    CLOSING_ROLES,
    EMPTY,
    ROLE_INITIALS,
    NUM_KINDS,
    STATES,
    INVALID_KIND,
    EditCosts,
    Trellis,
)
from doorstep.operators.keyed import skew_aware_lookup
from doorstep.operators.sampling import number_rows

FAULTS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_VALID_ROLE_TRANSITIONS = {"su", "ua", "au"}
_WHITE_SPACE = " \t\n\v\f\r"
_TURN_KEY = ["conv_id", "turn", "role"]
_EDIT_FIELDS = (
    "step",
    "turn",
    "role",
    "fault",
    "edit",
    "times",
    "cost",
    "new_role",
    "text",
)
_SUMMARIES_PER_BATCH = 1024

# Step offsets reserved per turn: an insertion, the turn itself, its duplicates and two closing insertions.
_INSERTION = 0
_TURN = 1
_COPIES = 2
_CLOSING = 3
_STEPS = 5


def _with_dedup_key(turns: DataFrame) -> DataFrame:
    """Normalise the input columns and add a ``key`` that only exact duplicates share."""
    normalized = turns.selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    )
    content_hash = unhex(
        sha2(concat_ws(":", octet_length("role"), "role", "text"), 256)
    )
    return normalized.withColumn(
        "key", struct("conv_id", "turn", content_hash.alias("content"))
    )


def _detect_faults(keyed_turns: DataFrame) -> DataFrame:
    """Return the distinct rows, without text, labelled with the first matching ``fault`` or null."""
    last_char = substring(rtrim("text", lit(_WHITE_SPACE)), -1, 1)
    distinct_turns = stage(
        keyed_turns.select(
            "key", "key.content", *_TURN_KEY, last_char.alias("ending")
        ).distinct()
    )
    content_counts = distinct_turns.groupBy("conv_id", "content").agg(
        F.min("key").alias("first"), count("*").alias("turns")
    )
    fault_sql = """
        CASE WHEN ending = '' THEN 'blank'
             WHEN key != first THEN 'duplicate'
             WHEN ending NOT IN ('.', '!', '?') THEN 'truncated' END AS fault
    """
    duplicates = stage(content_counts.where("turns > 1"))
    return skew_aware_lookup(
        distinct_turns, duplicates, ["conv_id", "content"]
    ).selectExpr("key", *_TURN_KEY, fault_sql)


def _with_position(faults: DataFrame, keyed_turns: DataFrame) -> DataFrame:
    """Add each turn's global ``position``. Text is joined in only to break ties on turn and role."""
    ties = stage(faults.groupBy(*_TURN_KEY).count().where("count > 1"))
    tied_texts = (
        skew_aware_lookup(keyed_turns, ties, _TURN_KEY, "left_semi")
        .select("key", "text")
        .distinct()
    )
    sortable = faults.join(tied_texts, "key", "left").withColumn(
        "has_turn", col("turn").isNotNull()
    )
    return number_rows(sortable, ["conv_id", "has_turn", "turn", "role", "text"])


def _chunk_conversations(numbered_turns: DataFrame, chunk_turns: int) -> DataFrame:
    """Collect each chunk's turn kinds into ``symbols``, with both turns and chunks in reverse order."""
    role_index_sql = f"array_position(split('{ROLE_INITIALS}', ''), left(role, 1))"
    kind = expr(
        f"int(IF(fault IN ('blank', 'duplicate'), {INVALID_KIND}, 2 * {role_index_sql} + int(fault IS NOT NULL)))"
    )
    reversed_turns = sort_array(
        collect_list(struct("position", kind.alias("kind"))), asc=False
    )
    return numbered_turns.groupBy(
        col("conv_id").alias("sequence"),
        expr(f"-(position div {chunk_turns}) AS chunk"),
    ).agg(
        F.min("position").alias("first_position"),
        reversed_turns["kind"].alias("symbols"),
    )


def _trace_state_paths(chunks: DataFrame, trellis: Trellis) -> DataFrame:
    """Run both passes, returning forward-ordered chunks with (cost state, kind) codes in ``symbols`` and states in ``path``."""
    backward_paths = compute_state_paths(chunks, trellis.backward, start=0)
    symbols_sql = f"reverse(transform(symbols, (kind, place) -> path[place] * {NUM_KINDS} + kind)) AS symbols"
    return compute_state_paths(
        backward_paths.selectExpr(
            "sequence", "-chunk AS chunk", "first_position", symbols_sql
        ),
        trellis.forward,
        EMPTY,
    )


def _decode_moves(state_paths: DataFrame, trellis: Trellis) -> DataFrame:
    move_rows = [
        {"state": state, "situation": situation, **move._asdict()}
        for state, moves in enumerate(trellis.moves)
        for situation, move in enumerate(moves)
    ]
    moves = broadcast(
        state_paths.sparkSession.createDataFrame(pa.Table.from_pylist(move_rows))
    )
    turns_sql = "transform(symbols, (situation, at) -> struct(first_position + at, situation, path[at]))"
    return state_paths.selectExpr(
        f"inline({turns_sql}) AS (position, situation, state)"
    ).join(moves, ["state", "situation"])


def _edit_sql(**fields: object) -> str:
    """Build the SQL struct expression for one edit row."""
    field_values = {**dict.fromkeys(_EDIT_FIELDS, "NULL"), "times": "1L", **fields}
    return f"struct({', '.join(f'{value} AS {name}' for name, value in field_values.items())})"


def _insertion_sql(step: str, role: str, costs: EditCosts) -> str:
    return _edit_sql(
        step=step, edit="'I'", cost=f"{costs.insert}L", new_role=role, text="''"
    )


def _build_turn_edits(
    keyed_turns: DataFrame, turn_moves: DataFrame, costs: EditCosts
) -> DataFrame:
    turn_fields = {
        name: name for name in ("turn", "role", "fault", "edit", "cost", "text")
    }
    new_role = "IF(edit = 'K', role, given_role)"
    duplicate_fields = {
        "fault": "IF(fault = 'blank', fault, 'duplicate')",
        "edit": "'D'",
        "cost": f"{costs.delete} * copies",
    }
    edit_exprs = (
        f"IF(inserted IS NULL, NULL, {_insertion_sql(f'steps + {_INSERTION}', 'inserted', costs)})",
        _edit_sql(**turn_fields, step=f"steps + {_TURN}", new_role=new_role),
        f"IF(copies = 0, NULL, {_edit_sql(**turn_fields | duplicate_fields, step=f'steps + {_COPIES}', times='copies')})",
    )
    distinct_turns = keyed_turns.groupBy("key").agg(
        first("text").alias("text"), (count("*") - 1).alias("copies")
    )
    joined = distinct_turns.join(turn_moves, "key").withColumn(
        "steps", col("position") * _STEPS
    )
    return joined.selectExpr(
        "conv_id", f"inline(array_compact(array({', '.join(edit_exprs)})))"
    )


def _build_closing_edits(state_paths: DataFrame, costs: EditCosts) -> DataFrame:
    final_states = state_paths.groupBy(col("sequence").alias("conv_id")).agg(
        expr("max_by(element_at(path, -1), chunk) AS state"),
        expr(f"max(first_position + size(symbols) - 1) * {_STEPS} AS steps"),
    )
    closing_roles = array(
        *(lit(list(CLOSING_ROLES[state])).cast("array<string>") for state in STATES)
    )[col("state")]
    insertion_expr = _insertion_sql(f"steps + {_CLOSING} + pos", "col", costs)
    return final_states.select(
        "conv_id", "steps", posexplode(closing_roles)
    ).selectExpr("conv_id", f"inline(array({insertion_expr}))")


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), chunk_turns: int = 256
) -> DataFrame:
    """Return the minimum-cost edits that make each conversation in (``conv_id``, ``turn``, ``role``, ``text``) well formed.

    Roles are matched by their first letter. The result is materialised, with one row per ``edit``
    and ``step`` defining their order: Keep, Rerole, Delete, or Insert an empty turn. ``new_role`` is
    the role after the edit. A turn's ``fault`` is the first that applies of ``blank`` (whitespace
    only), ``duplicate`` (same role and text as an earlier turn) and ``truncated`` (does not end in
    ``.``, ``!`` or ``?``). Blank and duplicate turns are always deleted. Ties between equal-cost
    repairs are broken lexicographically by their edit codes.

    Null turn numbers sort first, and rows with the same turn number sort by role, then text. Extra
    copies of a row collapse into one deletion, with their count in ``times`` and their total in
    ``cost``. Null roles and texts are treated as empty, and null ids form a single conversation. Texts
    and conversations are never truncated, other columns are ignored, and empty input returns no rows.
    """
    if chunk_turns < 1:
        raise ValueError("chunk_turns must be at least 1")
    keyed_turns = _with_dedup_key(turns)
    trellis = Trellis(costs)
    numbered_turns = _with_position(_detect_faults(keyed_turns), keyed_turns).drop(
        "text"
    )
    state_paths = _trace_state_paths(
        _chunk_conversations(numbered_turns, chunk_turns), trellis
    )
    turn_moves = numbered_turns.join(_decode_moves(state_paths, trellis), "position")
    return stage(
        _build_turn_edits(keyed_turns, turn_moves, costs).unionByName(
            _build_closing_edits(state_paths, costs)
        )
    )


def repaired_turns(edits: DataFrame) -> DataFrame:
    """Apply the edits and return the repaired turns as ``conv_id``, ``step``, ``role`` and ``text``."""
    return edits.where("edit != 'D'").selectExpr(
        "conv_id", "step", "new_role AS role", "text"
    )


def _summarize_conversation(edits: Iterable[tuple]) -> tuple:
    counts = Counter()
    audit = bytearray()
    digest = sha256()
    prev_turn = None
    prev_initial = None
    separator = b""
    for _, turn, initial, fault, edit, times, cost, line in edits:
        audit += edit.encode() * times
        counts["cost"] += cost
        if edit != "D":
            digest.update(separator + line)
            separator = b"\n"
        if edit != "I":
            counts[fault] += times
            counts["gaps"] += 0 if prev_turn is None else max(0, turn - prev_turn - 1)
            is_invalid_transition = (
                prev_initial is not None
                and prev_initial + initial not in _VALID_ROLE_TRANSITIONS
            )
            counts["illegal"] += is_invalid_transition + times - 1
            prev_turn, prev_initial = turn, initial
    return *(counts[name] for name in COUNT_COLUMNS), audit.decode(), digest.hexdigest()


def _summarize_batches(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    parts = (batch[part] for batch in batches for part in slice_by_bytes(batch["line"]))
    edits = (edit for part in parts for edit in zip(*part.to_pydict().values()))
    summaries = (
        (conv_id, *_summarize_conversation(conv_edits))
        for conv_id, conv_edits in groupby(edits, itemgetter(0))
    )
    while rows := list(islice(summaries, _SUMMARIES_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """Return one row per conversation summarising its faults and repairs.

    ``gaps`` counts missing turn numbers, each fault column counts the affected rows, and ``illegal``
    counts invalid role transitions between adjacent turns. ``audit`` concatenates the edit codes, and
    ``repaired_sha256`` hashes the repaired turns as ``role:text`` lines. Hashing is sequential, so a
    conversation's edits stream through a single task, which buffers only the audit string.
    """
    line_sql = "binary(IF(edit = 'D', '', concat(new_role, ':', text))) AS line"
    projected = edits.selectExpr(
        "conv_id",
        "step",
        "turn",
        "left(role, 1)",
        "fault",
        "edit",
        "times",
        "cost",
        line_sql,
    )
    summary_fields = StructType.fromDDL(
        f"{' long, '.join(COUNT_COLUMNS)} long, audit string, repaired_sha256 string"
    )
    schema = StructType([edits.schema["conv_id"], *summary_fields])
    sorted_edits = (
        projected.repartition("conv_id")
        .sortWithinPartitions("conv_id", "step")
        .drop("step")
    )
    return sorted_edits.mapInArrow(
        partial(_summarize_batches, schema=to_arrow_schema(schema)), schema
    )

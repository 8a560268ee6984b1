"""Minimum-cost repair of conversation structure.

The input has one row per turn: ``conv_id``, an integer ``turn``, ``role`` and ``text``. Other columns are ignored,
regardless of name. Turns are ordered by number, then role, then text, with nulls first. Rows with a null ``conv_id``
form one conversation. Roles are identified by their first letter, and a null role matches no known role.

Each turn is assigned only the first defect that applies: *blank* if its text is null or all ASCII whitespace,
*duplicate* if an earlier turn has the same role and text (which includes repeated rows), and *truncated* if its last
non-whitespace character is not one of ``.!?``. Blank and duplicate turns are always deleted.

Text stays in the JVM, and only two characters per turn are sent to Python. No task holds more than ``PART_TURNS`` full
turns at once: longer conversations are split into parts, whose boundary states are resolved by applying the auction
algorithm hierarchically.
"""

from __future__ import annotations

import math
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    left,
    lit,
    posexplode,
    right,
    row_number,
    rtrim,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from statloom.llm.auction import Arc
from statloom.llm.turn_lattice import (
    ASSISTANT,
    BLANK,
    DUPLICATE,
    EMPTY,
    END_MARKER,
    FIRST_CHOICE,
    OTHER,
    SOUND,
    SYSTEM,
    TRUNCATED,
    USER,
    EditCosts,
    TurnLattice,
    join_crossings,
)
from statloom.llm.words import WHITESPACE
from statloom.plans.joins import LookupTable, lookup_join
from statloom.plans.lineage import materialize
from statloom.plans.ordering import with_group_position

PART_TURNS = 1_024
JOINED_PARTS = 1_024
COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_VALID_ROLE_PAIRS = (SYSTEM + USER, USER + ASSISTANT, ASSISTANT + USER)
_ARCS_TYPE = pa.list_(
    pa.struct(
        {
            "entry": pa.int32(),
            "label": pa.string(),
            "exit": pa.int32(),
            "cost": pa.int64(),
        }
    )
)
_NEW_TURN_TYPE = pa.struct({"edit": pa.string(), "at": pa.int32(), "role": pa.string()})
_REPAIR_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "turns": pa.list_(_NEW_TURN_TYPE)}
)


def repair_conversations(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Repair conversations, returning one row per ``conv_id`` and ``part`` (0 to ``n_parts - 1``).

    ``audit`` is the minimum-cost edit sequence, with ties broken alphabetically. ``turns`` holds the repaired turns,
    each with its original number, role, text and ``edit``. Inserted turns have a null number and empty text.

    The ``COUNT_COLUMNS`` are additive across parts: skipped turn numbers (null on 64-bit overflow), turns with each
    defect, invalid role transitions, and the edit cost. Empty input produces an empty DataFrame.
    """
    lattice = TurnLattice(costs)
    # Wrap the id in a struct to make the join key null-safe.
    keyed_turns = turns.selectExpr(
        "struct(conv_id) AS key", "bigint(turn) AS turn", "string(role)", "string(text)"
    )
    turn_counts = keyed_turns.groupBy("key").agg(count("*").alias("n_rows"))
    long_keys = LookupTable.of(turn_counts.where(col("n_rows") > PART_TURNS), ["key"])
    if long_keys.is_empty:
        return _repair_parts(_group_short_conversations(keyed_turns), lattice)
    max_parts = math.ceil(long_keys.table.agg(F.max("n_rows")).first()[0] / PART_TURNS)
    long_parts = _with_boundary_states(
        _split_long_conversations(long_keys.join(keyed_turns, "left_semi")),
        max_parts,
        lattice,
    )
    return _repair_parts(
        _group_short_conversations(long_keys.join(keyed_turns, "left_anti")), lattice
    ).union(_repair_parts(long_parts, lattice))


def explode_repaired_turns(repaired: DataFrame) -> DataFrame:
    """Explode :func:`repair_conversations` output to one row per turn. ``part`` and ``position`` give the order."""
    exploded = repaired.select(
        "conv_id", "part", posexplode("turns").alias("position", "turn")
    )
    return exploded.select("conv_id", "part", "position", "turn.*")


def _group_short_conversations(turns: DataFrame) -> DataFrame:
    """Group each short conversation into one part, using a single shuffle."""
    is_duplicate = (
        row_number().over(Window.partitionBy("key", "role", "text").orderBy("turn")) > 1
    )
    grouped = _collect_turns(
        turns.repartition("key").withColumn("seen", is_duplicate), ["key"]
    )
    single_part_exprs = (
        "0L AS part",
        "1L AS n_parts",
        f"{EMPTY} AS entry",
        f"{EMPTY} AS exit",
    )
    return grouped.selectExpr(
        "*",
        *single_part_exprs,
        "bigint(NULL) AS turn_before",
        "string(NULL) AS initial_before",
    )


def _split_long_conversations(turns: DataFrame) -> DataFrame:
    """Split long conversations into parts of up to ``PART_TURNS`` turns and materialize the result."""
    # Break ties by source partition id so that any number of identical rows can be spread across tasks.
    with_origin = turns.withColumn("origin", spark_partition_id())
    ranked = with_group_position(
        with_origin, ["turn", "role", "text", "origin"], ["key"]
    )
    ranked = ranked.withColumn(
        "saying", struct("key", "role", sha2("text", 256).alias("digest"))
    )
    duplicates = (
        ranked.groupBy("saying")
        .agg(F.min("position").alias("first"), count("*").alias("n"))
        .where("n > 1")
    )
    flagged = lookup_join(ranked, duplicates, ["saying"], "left").selectExpr(
        *turns.columns,
        "coalesce(position > first, false) AS seen",
        f"(position - 1) div {PART_TURNS} AS part",
        f"(n_rows - 1) div {PART_TURNS} + 1 AS n_parts",
    )
    return materialize(_collect_turns(flagged, ["key", "part", "n_parts"]))


def _collect_turns(turns: DataFrame, group_cols: list[str]) -> DataFrame:
    """Collect each group into a sorted ``turns`` array, adding one-letter role and defect codes."""
    last_char = right(rtrim("text", lit(WHITESPACE.decode())), lit(1))
    role_code = left("role", lit(1))
    defect_code = (
        when(coalesce(last_char, lit("")) == "", BLANK)
        .when(col("seen"), DUPLICATE)
        .when(last_char.isin(*".!?"), SOUND)
        .otherwise(TRUNCATED)
    )
    role_code = when(role_code.isin(SYSTEM, USER, ASSISTANT), role_code).otherwise(
        OTHER
    )
    turn = struct(
        "turn",
        "role",
        "text",
        "seen",
        role_code.alias("initial"),
        defect_code.alias("fault"),
    )
    return (
        turns.select(*group_cols, turn.alias("one"))
        .groupBy(group_cols)
        .agg(sort_array(collect_list("one")).alias("turns"))
    )


def _turn_pattern() -> Column:
    codes_expr = "array_join(transform(turns, one -> one.initial || one.fault), '')"
    return expr(f"{codes_expr} || if(part = n_parts - 1, '{END_MARKER}', '')")


def _with_boundary_states(
    parts: DataFrame, max_parts: int, lattice: TurnLattice
) -> DataFrame:
    """Add each part's entry and exit states on the minimum-cost path, and the preceding turn's number and role code."""

    @arrow_udf(from_arrow_type(_ARCS_TYPE))
    def compute_arcs(patterns: pa.Array) -> pa.Array:
        return pa.array(map(cache(lattice.crossings), patterns.to_pylist()), _ARCS_TYPE)

    best_arcs = _select_best_arcs(
        parts.select("key", "part", compute_arcs(_turn_pattern()).alias("arcs")),
        max_parts,
    )
    last_turn_exprs = (
        f"element_at(turns, -1).{name} AS {name}_before" for name in ("turn", "initial")
    )
    boundaries = best_arcs.join(
        parts.selectExpr("key", "part + 1 AS part", *last_turn_exprs),
        ["key", "part"],
        "left",
    )
    return parts.join(
        boundaries.select("*", "arc.entry", "arc.exit").drop("arc"), ["key", "part"]
    )


def _select_best_arcs(parts: DataFrame, max_parts: int) -> DataFrame:
    """Select from each part's ``arcs`` the ``arc`` on the minimum-cost path through the whole conversation."""
    if max_parts == 1:
        return parts.selectExpr(
            "key", "part", f"filter(arcs, arc -> arc.entry = {EMPTY})[0] AS arc"
        )

    @arrow_udf(from_arrow_type(_ARCS_TYPE))
    def merge_arcs(groups: pa.Array) -> pa.Array:
        merged = (
            join_crossings([[Arc(**arc) for arc in arcs] for arcs in group.as_py()])
            for group in groups
        )
        return pa.array(merged, _ARCS_TYPE)

    parts = materialize(parts).withColumn("group", expr(f"part div {JOINED_PARTS}"))
    unlabelled = transform("arcs", lambda arc: arc.withField("label", lit(""))).alias(
        "arcs"
    )
    groups = parts.groupBy("key", "group").agg(
        sort_array(collect_list(struct("part", unlabelled))).alias("all")
    )
    parent_parts = groups.select(
        "key", col("group").alias("part"), merge_arcs("all.arcs").alias("arcs")
    )
    parent_arcs = _select_best_arcs(parent_parts, math.ceil(max_parts / JOINED_PARTS))
    arc_index = (
        f"ascii(substr(choices, int(part % {JOINED_PARTS}) + 1, 1)) - {FIRST_CHOICE}"
    )
    with_choices = parts.join(
        parent_arcs.selectExpr("key", "part AS group", "arc.label AS choices"),
        ["key", "group"],
    )
    return with_choices.selectExpr("key", "part", f"arcs[{arc_index}] AS arc")


def _repair_parts(parts: DataFrame, lattice: TurnLattice) -> DataFrame:
    @arrow_udf(from_arrow_type(_REPAIR_TYPE))
    def repair(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(cache(lattice.repair), *(column.to_pylist() for column in columns)),
            _REPAIR_TYPE,
        )

    turn_numbers = (
        "array_distinct(array_compact(array_prepend(turns.turn, turn_before)))"
    )
    n_skipped = f"try_subtract(array_max({turn_numbers}) - (size({turn_numbers}) - 1), array_min({turn_numbers}))"
    role_pairs = "zip_with(array_prepend(turns.initial, initial_before), turns.initial, (one, next) -> one || next)"
    defects = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
    source_turn = "get(turns, new.at)"
    return parts.withColumn(
        "repair", repair(_turn_pattern(), "entry", "exit")
    ).selectExpr(
        "key.conv_id",
        "part",
        "n_parts",
        f"if(size({turn_numbers}) = 0, 0, {n_skipped}) AS gaps",
        *(
            f"bigint(size(filter(turns.fault, fault -> fault = '{code}'))) AS {name}"
            for name, code in defects.items()
        ),
        f"bigint(size(filter({role_pairs}, pair -> pair NOT IN {_VALID_ROLE_PAIRS}))) AS illegal",
        "repair.cost",
        "repair.audit",
        f"transform(repair.turns, new -> struct({source_turn}.turn AS turn, coalesce(new.role, {source_turn}.role) AS role,"
        f" coalesce({source_turn}.text, '') AS text, new.edit AS edit)) AS turns",
    )

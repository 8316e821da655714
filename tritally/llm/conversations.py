"""Repair chat transcripts so that user and assistant turns alternate.

The unit of work is a *segment*: a size-bounded run of consecutive turns stored in one row. Most
conversations fit in a single segment. Longer ones are split into segments that are solved in
parallel, with only a small amount of state propagated between them.
"""

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tritally.llm import edit_paths
from tritally.llm.batches import Batches, limit_arrow_batch_size
from tritally.llm.edit_paths import (
    FINAL_COSTS,
    INFINITE_COST,
    OPEN,
    PATH_TYPE,
    NUM_STATES,
)
from tritally.llm.frames import salted_join_groups
from tritally.operators.aggregation import union_by_name
from tritally.operators.joins import SkewAwareLookup
from tritally.settings import require_positive
from tritally.sources.scratch import materialize

SEGMENT_BYTES = 8 << 20

# Minimum estimated size of a turn, which also caps the number of turns per segment.
MIN_TURN_BYTES = 2048

# The sorted turns of long conversations are split into segments within blocks of 2^16 rows.
BLOCK_BITS = 16

RESULTS_PER_BATCH = 4096

SEGMENT_KEY = ["conversation", "segment"]
TURN_FIELDS = ["turn", "role", "text"]
VALID_ROLE_TRANSITIONS = ["su", "ua", "au"]
FAULT_CODES = {
    "blank": edit_paths.BLANK,
    "duplicate": edit_paths.DUPLICATE,
    "truncated": edit_paths.TRUNCATED,
}
COUNTS = ["gaps", *FAULT_CODES, "illegal", "cost"]

Rows = Iterator[dict]


class ConversationRepair:
    """Find minimum-cost edits that make each conversation's role initials match ``(s?(ua)+)?``.

    Each turn is assigned the first fault that applies: ``blank`` (only ASCII whitespace),
    ``duplicate`` (same role and text as an earlier turn), ``truncated`` (does not end in one of
    ``.!?``). Keeping a turn costs 0, reassigning it to the user or assistant 1, and deleting it 2.
    Blank and duplicate turns must be deleted. Inserting an empty turn costs 5, as does retaining a
    truncated one. Ties are broken by the ASCII order of the *audit* string, which lists a repair's
    edits as ``K``, ``R``, ``D`` and ``I``.

    Turns are ordered by number (nulls first), then role, then text. A null role or text is treated
    as a single space, so repeated rows are duplicates and null texts are blank. Rows with a null id
    form one conversation. Texts and conversations are processed in full at any length. Other
    columns are ignored, and empty input returns no rows.
    """

    def __init__(
        self,
        turns: DataFrame,
        *,
        expected: DataFrame | None = None,
        segment_bytes: int = SEGMENT_BYTES,
        id_column: str = "conv_id",
        turn_column: str = "turn",
        role_column: str = "role",
        text_column: str = "text",
    ):
        """``expected`` holds ids of conversations to report on even if they have no turns."""
        require_positive(segment_bytes=segment_bytes)
        limit_arrow_batch_size(turns.sparkSession)
        self._id = F.col("conversation.id").alias(id_column)
        # Wrap the id in a struct to make the join key null-safe.
        conversation = F.struct(F.col(id_column).alias("id")).alias("conversation")
        rows = turns.select(
            conversation,
            F.col(turn_column).cast("long").alias("turn"),
            F.make_valid_utf8(F.coalesce(role_column, F.lit(" "))).alias("role"),
            F.make_valid_utf8(F.coalesce(text_column, F.lit(" "))).alias("text"),
        )
        sizes = rows.groupBy("conversation").agg(
            F.sum(_estimate_turn_bytes()).alias("weight")
        )
        oversized_ids = sizes.where(F.col("weight") > segment_bytes).select(
            "conversation"
        )
        oversized = SkewAwareLookup(materialize(oversized_ids), "conversation")
        expected_dfs = (
            [] if expected is None else [expected.select(conversation).distinct()]
        )
        if oversized.size:
            unsplit_dfs = [
                oversized.join(df, "left_anti") for df in (rows, *expected_dfs)
            ]
            segments = _split_into_segments(
                oversized.join(rows, "left_semi"), segment_bytes
            )
            self._parts = [
                _build_single_segments(union_by_name(unsplit_dfs)),
                _linked(materialize(segments)),
            ]
        else:
            self._parts = [_build_single_segments(union_by_name([rows, *expected_dfs]))]

    def turns(self) -> DataFrame:
        """Return the repaired turns as ``(id, position, edit, turn, role, text)``.

        Positions start at 0. Inserted turns have a null ``turn``, and a conversation whose turns
        were all deleted has no rows.
        """
        turns = _solve_segments(union_by_name(self._parts)).select(
            "conversation",
            "position",
            F.posexplode(_repaired_turns()).alias("index", "repaired"),
        )
        return turns.select(
            self._id, F.expr("position + index AS position"), "repaired.*"
        )

    def report(self) -> DataFrame:
        """Return ``(id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256)``.

        ``gaps`` counts missing numbers between the first and last turn, and is null on 64-bit
        overflow. ``illegal`` counts adjacent turns whose role initials are not ``su``, ``ua`` or
        ``au``. The digest covers the repaired ``role:text`` lines. It cannot be computed in
        parallel, so the segments of a long conversation are hashed sequentially.
        """
        unsplit_summaries, *split_dfs = (
            _summarize_segments(_solve_segments(df)) for df in self._parts
        )
        sorted_dfs = [_partition_and_sort(df, F.asc("segment")) for df in split_dfs]
        counts_ddl = ", ".join(f"{name} long" for name in COUNTS)
        report_ddl = f"{counts_ddl}, audit string, repaired_sha256 string"
        reports = _map_conversations(
            union_by_name([unsplit_summaries, *sorted_dfs]), _build_report, report_ddl
        )
        return reports.select(self._id, *reports.columns[1:])


def _estimate_turn_bytes() -> Column:
    return F.greatest(
        F.octet_length("role") + F.octet_length("text"), F.lit(MIN_TURN_BYTES)
    )


def _collect_turns(is_duplicate: Column) -> Column:
    """Aggregate turns and their fault codes into a sorted array, skipping rows with null text."""
    stripped = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    fault = (
        F.when(stripped == "", edit_paths.BLANK)
        .when(is_duplicate, edit_paths.DUPLICATE)
        .when(F.right(stripped, F.lit(1)).isin(*".!?"), edit_paths.SOUND)
        .otherwise(edit_paths.TRUNCATED)
    )
    turn = F.struct(*TURN_FIELDS, is_duplicate.alias("is_repeat"), fault.alias("fault"))
    return F.sort_array(F.collect_list(F.when(F.isnotnull("text"), turn))).alias(
        "turns"
    )


def _build_single_segments(rows: DataFrame) -> DataFrame:
    """Build one segment per conversation in a single shuffle."""
    duplicate_window = Window.partitionBy("conversation", "role", "text").orderBy(
        "turn"
    )
    return (
        rows.repartition("conversation")
        .withColumn("copy", F.row_number().over(duplicate_window))
        .groupBy("conversation")
        .agg(_collect_turns(F.col("copy") > 1))
        .withColumn("exit_costs", F.lit(FINAL_COSTS))
        .selectExpr("*", "0L AS segment", f"{OPEN} AS entry", "0L AS position")
        .selectExpr(
            "*", "bigint(NULL) AS previous_turn", "string(NULL) AS previous_role"
        )
    )


def _split_into_segments(rows: DataFrame, segment_bytes: int) -> DataFrame:
    """Split long conversations into size-bounded segments with increasing, non-consecutive ids."""
    # Add the source partition id to the sort key so that identical rows can span range partitions.
    sorted_rows = rows.withColumn("task", F.spark_partition_id()).sort(
        "conversation", *TURN_FIELDS, "task"
    )
    indexed_rows = materialize(
        sorted_rows.withColumn("place", F.monotonically_increasing_id())
    )
    duplicate_key = ["conversation", "role", "text"]
    duplicate_stats = indexed_rows.groupBy(*duplicate_key).agg(
        F.min("place").alias("first"), F.count("*").alias("copies")
    )
    block_window = Window.partitionBy("conversation", "block").orderBy("place")
    return (
        salted_join_groups(
            indexed_rows,
            materialize(duplicate_stats.where("copies > 1")),
            duplicate_key,
            "copies",
            "left",
        )
        .withColumn("block", F.shiftright("place", BLOCK_BITS))
        .withColumn(
            "before",
            F.sum(_estimate_turn_bytes()).over(block_window) - _estimate_turn_bytes(),
        )
        .groupBy("conversation", "block", F.expr(f"before DIV {segment_bytes}"))
        .agg(
            F.min("place").alias("segment"),
            _collect_turns(F.expr("(place > first) IS TRUE")),
        )
        .select(*SEGMENT_KEY, "turns")
    )


def _linked(segments: DataFrame) -> DataFrame:
    """Add exit costs (backward pass) and entry states (forward pass) to materialized segments."""
    crossing_costs = F.arrow_udf(edit_paths.crossing_costs, "array<long>")(
        _turn_features()
    ).alias("crossing")
    reversed_segments = _partition_and_sort(
        segments.select(*SEGMENT_KEY, crossing_costs), F.desc("segment")
    )
    exit_costs = _map_conversations(
        reversed_segments, _propagate_exit_costs, "segment long, exit_costs array<long>"
    )
    exit_costs = materialize(exit_costs)

    last_turn = F.element_at("turns", -1)
    features = segments.select(
        *SEGMENT_KEY,
        _turn_features().alias("marks"),
        last_turn.dropFields("text").alias("last"),
    )
    paths = (
        _min_cost_path(F.col("marks"), F.lit(entry_state))
        for entry_state in range(OPEN + 1)
    )
    outcomes = features.join(exit_costs, SEGMENT_KEY).select(
        *SEGMENT_KEY,
        "last",
        F.transform(
            F.array(*paths),
            lambda path: F.array(
                path["exit"], F.size(_drop_deleted_steps(path["steps"]))
            ),
        ).alias("outcomes"),
    )
    entry_states = _map_conversations(
        _partition_and_sort(outcomes, F.asc("segment")),
        _propagate_entry_states,
        "segment long, entry int, position long, previous_turn long, previous_role string",
    )
    return segments.join(
        materialize(entry_states.join(exit_costs, SEGMENT_KEY)).hint("merge"),
        SEGMENT_KEY,
    )


def _propagate_exit_costs(backwards: Rows) -> Rows:
    costs = np.array(FINAL_COSTS)
    for segment in backwards:
        yield {"segment": segment["segment"], "exit_costs": costs}
        totals = (
            np.reshape(segment["crossing"], (NUM_STATES, NUM_STATES)) + costs[:, None]
        )
        costs = totals.min(axis=0, initial=INFINITE_COST)


def _propagate_entry_states(segments: Rows) -> Rows:
    state = {"entry": OPEN, "position": 0}
    for segment in segments:
        yield state | {"segment": segment["segment"]}
        next_entry, num_turns = segment["outcomes"][state["entry"]]
        previous = {
            f"previous_{name}": segment["last"][name] for name in ("turn", "role")
        }
        state = {
            "entry": next_entry,
            "position": state["position"] + num_turns,
        } | previous


def _build_report(segments: Rows) -> Rows:
    counts, audit_parts, digest = dict.fromkeys(COUNTS, 0), [], hashlib.sha256()
    for segment in segments:
        counts = {name: count + int(segment[name]) for name, count in counts.items()}
        audit_parts.append(segment["audit"])
        if segment["position"] and segment["lines"]:
            digest.update(b"\n")
        digest.update(segment["lines"])
    if counts["gaps"].bit_length() > 63:
        counts["gaps"] = None
    yield counts | {
        "audit": "".join(audit_parts),
        "repaired_sha256": digest.hexdigest(),
    }


def _partition_and_sort(segments: DataFrame, order: Column) -> DataFrame:
    return segments.repartition("conversation").sortWithinPartitions(
        "conversation", order
    )


def _map_conversations(
    segments: DataFrame, func: Callable[[Rows], Rows], result_ddl: str
) -> DataFrame:
    """Apply the generator ``func`` to each conversation's segments, which must be contiguous."""
    schema = StructType(
        [segments.schema["conversation"], *StructType.fromDDL(result_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in batch.to_pylist())
        results = (
            result | {"conversation": conversation}
            for conversation, group_rows in groupby(rows, itemgetter("conversation"))
            for result in func(group_rows)
        )
        while batch_rows := list(islice(results, RESULTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return segments.mapInArrow(process_partition, schema)


def _turn_features() -> Column:
    """Select each turn's role initial and fault code for the search, keeping text in the JVM."""
    return F.transform(
        "turns", lambda turn: F.struct(F.ascii(turn["role"]), turn["fault"])
    )


def _min_cost_path(features: Column, entry_state: Column) -> Column:
    return F.arrow_udf(edit_paths.least_paths, PATH_TYPE)(
        features, "exit_costs", entry_state
    )


def _solve_segments(segments: DataFrame) -> DataFrame:
    return segments.withColumn("path", _min_cost_path(_turn_features(), F.col("entry")))


def _drop_deleted_steps(steps: Column) -> Column:
    return F.filter(steps, lambda step: step["edit"] != "D")


def _repaired_turns() -> Column:
    """Apply a solved segment's edits, returning an array of ``(edit, turn, role, text)``."""

    def apply_edit(step: Column) -> Column:
        original_turn = F.when(step["edit"] != "I", F.get("turns", step["row"]))
        expected_role = F.when(
            step["state"] == edit_paths.ASSISTANT, "assistant"
        ).otherwise("user")
        return F.struct(
            step["edit"].alias("edit"),
            original_turn["turn"].alias("turn"),
            F.when(step["edit"] == "K", original_turn["role"])
            .otherwise(expected_role)
            .alias("role"),
            F.coalesce(original_turn["text"], F.lit("")).alias("text"),
        )

    return F.transform(_drop_deleted_steps(F.col("path.steps")), apply_edit)


def _summarize_segments(solved_segments: DataFrame) -> DataFrame:
    """Compute each segment's partial aggregates for the report."""

    def zip_with_previous(
        field: str, func: Callable[[Column, Column], Column]
    ) -> Column:
        values = F.col(f"turns.{field}")
        return F.zip_with(
            F.array_prepend(values, F.col(f"previous_{field}")), values, func
        )

    def count_equal(values: Column, target: object) -> Column:
        return F.size(F.filter(values, lambda value: value == target))

    def is_valid_transition(previous_role: Column, role: Column) -> Column:
        return F.concat(F.left(previous_role, F.lit(1)), F.left(role, F.lit(1))).isin(
            VALID_ROLE_TRANSITIONS
        )

    def to_decimal(number: Column) -> Column:
        return number.cast("decimal(21)")

    gap_sizes = zip_with_previous(
        "turn",
        lambda previous, turn: F.greatest(to_decimal(turn) - previous - 1, F.lit(0)),
    )
    lines = F.transform(
        _repaired_turns(), lambda turn: F.concat_ws(":", turn["role"], turn["text"])
    )
    return solved_segments.select(
        *SEGMENT_KEY,
        "position",
        F.aggregate(
            gap_sizes, to_decimal(F.lit(0)), lambda acc, x: to_decimal(acc + x)
        ).alias("gaps"),
        *(
            count_equal(F.col("turns.fault"), fault).alias(name)
            for name, fault in FAULT_CODES.items()
        ),
        count_equal(zip_with_previous("role", is_valid_transition), False).alias(
            "illegal"
        ),
        "path.cost",
        F.array_join("path.steps.edit", "").alias("audit"),
        F.array_join(lines, "\n").cast("binary").alias("lines"),
    )

"""Bin-pack document pieces into as few training sequences as possible, without splitting any piece.

Only the length histogram is collected to the driver. The resulting plan reserves slots for each length, and
each piece is assigned a slot by its rank among the pieces of that length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from settlebook.functions.columns import unique_column_name
from settlebook.llm.frames import stage, with_group_row_number
from settlebook.llm.packing_plan import SequenceLayout, find_best_plan
from settlebook.llm.tokens import SEQUENCE_LENGTH

SMALL_SHARES = (1 / 4, 1 / 16)

_PLACEMENT_FIELDS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "copies",
    "offset",
)


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    num_groups: int = 1024,
    small_thresholds: Sequence[float] = SMALL_SHARES,
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset``, both zero-based and without gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length`` columns. Large pieces are rounded up to ``num_groups``
    sizes, which wastes about ``1 / num_groups`` of the space. A piece is large if it exceeds a fraction of
    ``capacity``, using whichever of ``small_thresholds`` gives the best packing.

    Every row gets a unique slot and keeps its other columns, even if its IDs are duplicated or null. Ties are
    broken by a hash of the IDs. Empty input gives empty output. Raises ``ValueError`` if a length is null or
    outside 1 to ``capacity``; :func:`tokens.tokenize_documents` never produces such lengths.
    """
    pieces = stage(pieces)
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}."
        )

    rank_col = unique_column_name(pieces, "rank")
    placement_col = unique_column_name(pieces, "place")
    # Each length splits only a few layouts, so the capacity bounds the size of the plan.
    plan = _places(find_best_plan(histogram, capacity, num_groups, small_thresholds))
    placements = pieces.sparkSession.createDataFrame(plan).select(
        struct("*").alias(placement_col)
    )

    placement = col(placement_col)
    ranked = with_group_row_number(pieces, "length", ["doc_id", "piece"], rank_col)
    slot_index = col(rank_col) - placement["first_rank"]
    join_condition = (
        (col("length") == placement["length"])
        & (slot_index >= 0)
        & (col(rank_col) < placement["end_rank"])
    )
    position_columns = {
        "sequence_id": placement["first_sequence"]
        + call_function("div", slot_index, placement["copies"]),
        "offset": placement["offset"]
        + slot_index % placement["copies"] * placement["length"],
    }
    return (
        ranked.join(broadcast(placements), join_condition)
        .withColumns(position_columns)
        .drop(rank_col, placement_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with concatenated token ``ids`` and ``pieces`` positions for attention masking."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _places(layouts: list[SequenceLayout]) -> pa.Table:
    """Build the placement table, which assigns a range of piece ranks to each length in each layout."""
    placements = []
    next_rank = Counter()
    first_sequence = 0
    for layout in layouts:
        offset = 0
        for length, copies in layout.contents:
            end_rank = next_rank[length] + layout.sequences * copies
            placements.append(
                (length, next_rank[length], end_rank, first_sequence, copies, offset)
            )
            next_rank[length] = end_rank
            offset += length * copies
        first_sequence += layout.sequences
    return pa.table(
        list(np.array(placements, np.int64).reshape(-1, len(_PLACEMENT_FIELDS)).T),
        _PLACEMENT_FIELDS,
    )

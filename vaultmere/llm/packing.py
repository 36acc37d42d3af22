"""Pack document pieces into as few training sequences as possible.

Pieces are randomly partitioned into groups of a fixed size, so each group has a representative
length distribution and bounded memory use. Groups are packed in parallel using bin completion.
Partitioning costs about one extra sequence per group.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.types import LongType, StructType

from vaultmere.llm.arrays import lengths_to_offsets, offsets_to_segment_ids
from vaultmere.llm.bin_completion import pack_bins
from vaultmere.llm.corpus import unique_column_name
from vaultmere.llm.tokenizing import SEQUENCE_LENGTH
from vaultmere.llm.workers import ship_package
from vaultmere.sources.scratch import materialize_with_count


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    *,
    group_size: int = 16_384,
    steps_per_piece: float = 30,
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset`, filling sequences contiguously from 0.

    Rows need a `length` between 1 and `capacity`, as produced by `split_into_pieces`. Other columns
    are passed through, so select only the ones you need. Existing `sequence_id` and `offset`
    columns are replaced. Duplicate rows are packed separately. The search in each group stops at a
    provably optimal packing, or returns the best one found within `steps_per_piece` steps per piece.
    """
    ship_package(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    salt_col = unique_column_name(pieces, "lot")
    group_col = unique_column_name(pieces, "group")
    # Materialize the salts so that a retried task produces the same packing.
    salted = pieces.withColumn(salt_col, xxhash64(monotonically_increasing_id()))
    salted, piece_count = materialize_with_count(salted)
    num_groups = max(-(-piece_count // group_size), 1)
    schema = StructType(salted.drop(salt_col).schema.fields[:])
    schema.add("sequence_id", LongType()).add("offset", LongType())

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by(salt_col).drop_columns([salt_col, group_col])
        bin_ids, offsets = _assign_sequences(
            group["length"].to_numpy(), capacity, steps_per_piece
        )
        group = group.append_column(
            "sequence_id", pa.array(bin_ids * num_groups + key[0].as_py())
        )
        return group.append_column("offset", pa.array(offsets))

    partitioned = salted.withColumn(group_col, pmod(salt_col, lit(num_groups)))
    return partitioned.groupBy(group_col).applyInArrow(pack_group, schema)


def _assign_sequences(
    lengths: np.ndarray, capacity: int, steps_per_piece: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence index and its offset within that sequence."""
    bins = pack_bins(lengths.tolist(), capacity, steps_per_piece * len(lengths))
    packed_order = np.fromiter(chain.from_iterable(bins), np.int64)
    bin_starts = lengths_to_offsets(np.fromiter(map(len, bins), np.int64))
    bin_ids = offsets_to_segment_ids(bin_starts)
    offsets = lengths_to_offsets(lengths[packed_order])
    input_order = np.argsort(packed_order)
    return (
        bin_ids[input_order],
        (offsets[:-1] - offsets[bin_starts[bin_ids]])[input_order],
    )

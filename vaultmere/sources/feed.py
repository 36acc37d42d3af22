"""Record layout and parser for the source system's batch files.

Each file has a header `H|...`, one detail line `D|...` per transaction, and a trailer
`T|count|total`. Fields are neither quoted nor padded, and an empty field is null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    get,
    inline,
    lit,
    nullif,
    regexp_extract,
    split,
    struct,
    substring_index,
    when,
)

from vaultmere.functions.money import RAW_TOTAL_TYPE

_ID_PATTERN = r"\d{1,18}"
_TEXT_PATTERN = r"[^|]+"

# The fields after the `D` record type, in order, as name -> (data type, regex).
DETAIL_LAYOUT = {
    "transaction_id": ("bigint", _ID_PATTERN),
    "account_id": ("bigint", _ID_PATTERN),
    "txn_timestamp": ("timestamp", r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d"),
    "amount": ("decimal(15,2)", r"-?\d{1,13}\.\d\d"),
    "currency": ("string", _TEXT_PATTERN),
    "merchant": ("string", _TEXT_PATTERN),
    "txn_type": ("string", _TEXT_PATTERN),
    "channel": ("string", _TEXT_PATTERN),
    "country": ("string", _TEXT_PATTERN),
}

_DETAIL_PATTERN = (
    r"\AD" + "".join(rf"\|(?:{regex})?" for _, regex in DETAIL_LAYOUT.values()) + r"\z"
)
_TRAILER_PATTERN = r"\AT\|\d{1,18}\|-?\d{1,18}\.\d\d\z"


def is_control_line() -> Column:
    """Return whether `raw_line` is a header or trailer, even a malformed one."""
    return substring_index("raw_line", "|", 1).isin("H", "T")


def extract_account_id() -> Column:
    """Extract the account ID by position from a non-control `raw_line`, even a malformed one."""
    raw_id = regexp_extract("raw_line", rf"\A[^|]*\|[^|]*\|({_ID_PATTERN})(?:\||\z)", 1)
    return when(~is_control_line(), raw_id.try_cast("bigint"))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse `raw_line` and add its fields as typed columns.

    `well_formed` is null for headers and trailers, and otherwise indicates whether the line is a
    valid detail record. The `DETAIL_LAYOUT` columns are populated only for valid detail records.
    `trailer_count` and `trailer_total` are populated only for valid trailers.
    """
    line = col("raw_line")
    positions = {name: position for position, name in enumerate(DETAIL_LAYOUT, start=1)}
    raw_ts = _field(positions["txn_timestamp"])
    is_valid_ts = raw_ts.isNull() | _try_cast_field(raw_ts, "timestamp").isNotNull()
    validated_df = lines_df.withColumn("_fields", split(line, r"\|")).withColumn(
        "well_formed",
        when(~is_control_line(), line.rlike(_DETAIL_PATTERN) & is_valid_ts),
    )

    values = {
        name: when(
            col("well_formed"), _try_cast_field(_field(positions[name]), data_type)
        )
        for name, (data_type, _) in DETAIL_LAYOUT.items()
    }
    is_trailer = line.rlike(_TRAILER_PATTERN)
    values["trailer_count"] = when(is_trailer, _try_cast_field(_field(1), "bigint"))
    values["trailer_total"] = when(
        is_trailer, _try_cast_field(_field(2), RAW_TOTAL_TYPE)
    )
    # The `inline` generator blocks predicate pushdown. Without it, each downstream filter
    # condition would parse the line again.
    parsed = struct(
        "well_formed", *(value.alias(name) for name, value in values.items())
    )
    return validated_df.select(*lines_df.columns, inline(array(parsed)))


def _field(position: int) -> Column:
    return nullif(get("_fields", position), lit(""))


def _try_cast_field(raw_value: Column, data_type: str) -> Column:
    normalized = concat(raw_value, lit("Z")) if data_type == "timestamp" else raw_value
    return normalized.try_cast(data_type)

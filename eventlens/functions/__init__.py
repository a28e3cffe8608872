"""Column expressions used by the decoders and operators."""

from eventlens.functions.text import (
    CONTROL_AND_SPACE,
    fields_without_trailing_empties,
    long_or_null,
    int_or_null,
    split_keep_inner_empties,
    trim_control,
)
from eventlens.functions.time import (
    hour_of_day,
    millis_to_ts,
    seconds_ts_from_millis,
    ts_to_millis,
    utc_text,
)

__all__ = [
    "CONTROL_AND_SPACE",
    "fields_without_trailing_empties",
    "long_or_null",
    "int_or_null",
    "split_keep_inner_empties",
    "trim_control",
    "hour_of_day",
    "millis_to_ts",
    "seconds_ts_from_millis",
    "ts_to_millis",
    "utc_text",
]

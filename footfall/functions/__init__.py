"""``Column -> Column`` helpers shared by all operators."""

from footfall.functions.numbers import (
    coerce_numeric,
    compact_number,
    decimal_text,
    integer_text,
    nan_to_null,
    round_volume,
    total,
    volume_label,
)
from footfall.functions.phases import is_phase_choice, parse_phase, phase_label, phase_number
from footfall.functions.time import (
    date_label,
    day_end,
    day_start,
    epoch_millis,
    hour_start,
    month_name,
    ntz_literal,
    ntz_text,
    parse_day_text,
    time_bucket,
    utc_instant_literal,
    utc_wall_clock,
    week_end,
    weekday_name,
    year_end,
)

__all__ = [
    "coerce_numeric", "compact_number", "decimal_text", "integer_text", "nan_to_null",
    "round_volume", "total", "volume_label", "is_phase_choice", "parse_phase", "phase_label",
    "phase_number", "date_label", "day_end", "day_start", "epoch_millis", "hour_start",
    "month_name", "ntz_literal", "ntz_text", "parse_day_text", "time_bucket",
    "utc_instant_literal", "utc_wall_clock", "week_end", "weekday_name", "year_end",
]

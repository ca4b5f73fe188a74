"""Scalar column functions: calendar parts, byte limits, text normal forms, flags."""

from playmart.functions.flags import coalesce_default, presence_flag
from playmart.functions.text import agent_family, is_blank, normal_form, over_limit, utf8_bytes
from playmart.functions.time import (calendar_parts, from_epoch_ms, hour_floor_ms, hour_of_day, utc_date,
                                     utc_day_number, week_start, weekday_sunday0)

__all__ = [
    "agent_family", "calendar_parts", "coalesce_default", "from_epoch_ms", "hour_floor_ms", "hour_of_day",
    "is_blank", "normal_form", "over_limit", "presence_flag", "utc_date", "utc_day_number", "utf8_bytes",
    "week_start", "weekday_sunday0",
]

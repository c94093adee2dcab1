"""Column expressions shared by the operators."""

from sensorkit.functions.numbers import integer_text, is_usable, java_text
from sensorkit.functions.text import code_points, split_dropping_trailing, starts_with, trim_white
from sensorkit.functions.time import event_time, with_event_time, with_processing_time

__all__ = [
    "code_points", "event_time", "integer_text", "is_usable", "java_text",
     "split_dropping_trailing", "starts_with", "trim_white", "with_event_time",
    "with_processing_time",
]

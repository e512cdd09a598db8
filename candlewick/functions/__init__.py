"""Column-level helpers: time parsing, strict JSON reading and fixed-point text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the executors.
"""

from candlewick.functions.jsonread import (
    json_field,
    json_kind,
    json_number,
    json_object,
    json_string,
    json_integer,
    quoted_number,
)
from candlewick.functions.numfmt import fixed_text, half_even, shortest_text
from candlewick.functions.timeparse import event_time, iso_text

__all__ = [
    "event_time",
    "iso_text",
    "fixed_text",
    "half_even",
    "shortest_text",
    "json_object",
    "json_field",
    "json_kind",
    "json_number",
    "json_string",
    "json_integer",
    "quoted_number",
]

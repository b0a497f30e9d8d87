"""Writers for record files, shards, per-area outputs and ordered outputs, plus readers for them."""

from logtally.sinks.text import (
    read_by_area,
    read_positions,
    read_records,
    record_line,
    write_by_area,
    write_ordered,
    write_records,
    write_sharded,
)

__all__ = [
    "read_by_area",
    "read_positions",
    "read_records",
    "record_line",
    "write_by_area",
    "write_ordered",
    "write_records",
    "write_sharded",
]

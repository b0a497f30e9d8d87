"""Readers: named Parquet tables, text files, directory trees and file-store tables."""

from logtally.sources.files import (
    decoded_text,
    file_lines,
    is_hidden,
    manifest,
    read_files,
    visible_files,
)
from logtally.sources.lines import read_lines
from logtally.sources.tables import read_table

__all__ = [
    "decoded_text",
    "file_lines",
    "is_hidden",
    "manifest",
    "read_files",
    "read_lines",
    "read_table",
    "visible_files",
]

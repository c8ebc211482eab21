"""Operators that prepare a text corpus for training language models.

Row-wise operators follow these conventions:

- Each input row produces one output row, so duplicates are preserved and empty input produces
  empty output. IDs are passed through without inspection and may be null.
- Results are added as columns, overwriting input columns of the same name. All other columns are
  unchanged.
- Null text is treated as an empty string, and invalid UTF-8 bytes are treated as U+FFFD.
- Each text is loaded in full. Task memory scales with the longest text, not with the row count.
- Offsets are zero-based, and end offsets are exclusive.
"""

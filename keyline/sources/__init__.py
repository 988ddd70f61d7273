"""Sources and sinks: Parquet line and keyed tables, text folders, local lists."""

from keyline.sources.tables import read_ints, read_lines, read_pairs, read_table, table_path
from keyline.sources.text import (
    num_partitions,
    read_text,
    read_text_lines,
    records_as_text,
    rows_in_order,
    select_files,
    with_min_splits,
    write_records,
    write_text,
)
from keyline.sources.values import from_pairs, from_values, slice_of

__all__ = [
    "from_pairs",
    "from_values",
    "num_partitions",
    "read_ints",
    "read_lines",
    "read_pairs",
    "read_table",
    "read_text",
    "read_text_lines",
    "records_as_text",
    "rows_in_order",
    "select_files",
    "slice_of",
    "table_path",
    "with_min_splits",
    "write_records",
    "write_text",
]

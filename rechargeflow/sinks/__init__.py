"""Writing report rows to tables: append, replace by partition, merge by key."""

from rechargeflow.sinks.tables import (
    append_rows,
    merge_by_key,
    read_batches,
    read_table,
    replace_partitions,
    table_exists,
    write_batch,
)

__all__ = [
    "append_rows",
    "merge_by_key",
    "read_batches",
    "read_table",
    "replace_partitions",
    "table_exists",
    "write_batch",
]

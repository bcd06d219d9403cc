"""Names for helper columns that a table does not have yet."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """The given names, each lengthened by underscores until no column of ``df`` has it in any letter case."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out

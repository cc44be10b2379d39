"""Category crosses: concatenation of several columns into one categorical value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cross(*operands: Column | str, separator: str = "") -> Column:
    """Concatenate the operands as text, numbers in plain decimal.

    With the default empty separator, ``('A1', 11)`` and ``('A11', 1)`` both give ``A111``;
    pass a separator to keep such values apart.  Any NULL operand gives NULL.
    """
    parts: list[Column] = []
    for i, op in enumerate(operands):
        if i and separator:
            parts.append(F.lit(separator))
        parts.append((F.col(op) if isinstance(op, str) else op).cast("string"))
    return F.concat(*parts)

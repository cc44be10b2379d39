"""Counts and digests of the spans that a text scanner finds."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

Span = tuple[str, int, int]


def join_spans(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def span_digests(
    docs: DataFrame,
    find: Callable[[str], tuple[list[Span], list[Span]]],
    kinds: tuple[str, ...],
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per row: the number of basic spans of each kind, their SHA-256, and all spans as text.

    ``find`` returns the basic spans and all spans of a text, each in output order.
    """
    names = [f"n_{kind}" for kind in kinds]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, joined = [], [], []
            for text in batch.column(1):
                basic, spans = find(text.as_py() or "")
                counts.append([sum(span[0] == kind for span in basic) for kind in kinds])
                digests.append(hashlib.sha256(join_spans(basic).encode()).hexdigest())
                joined.append(join_spans(spans))
            columns = [pa.array([row[k] for row in counts], pa.int64()) for k in range(len(kinds))]
            texts = pa.array(digests, pa.string()), pa.array(joined, pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, *texts], [id_col, *names, "base_sha256", "spans"])

    id_type = docs.schema[id_col].dataType.simpleString()
    counts = "".join(f"{name} long, " for name in names)
    return docs.select(id_col, text_col).mapInArrow(run, f"{id_col} {id_type}, {counts}base_sha256 string, spans string")

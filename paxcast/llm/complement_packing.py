"""Packing of token sequences by exact complements, then best fit.

Only the number of pieces of each length decides how sequences are filled, and there are at most
``max_tokens`` lengths.  So Spark counts the lengths, ``plan_sequences`` works on those counts
alone, and every piece finds its place from its length and its number among pieces of that
length.  The plan stays as small for a billion texts as for a thousand.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paxcast.llm.token_ids import token_ids
from paxcast.storage import new_run_dir, write_and_reload

MAX_TOKENS = 1024
TEXTS_AT_ONCE = 500


class LengthSums:
    """The lengths still available, looked up by the sum of one, two or three of them."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.copy()

    def single(self, total: int) -> tuple[int, ...] | None:
        return (total,) if self.left[total] else None

    def pair(self, total: int) -> tuple[int, ...] | None:
        """Two available lengths with this sum, the longest possible first."""
        longer = np.arange(total - 1, (total - 1) // 2, -1)
        free = (self.left[longer] > 0) & (self.left[total - longer] > (longer * 2 == total))
        return (int(longer[free.argmax()]), total - int(longer[free.argmax()])) if free.any() else None

    def triple(self, total: int) -> tuple[int, ...] | None:
        for first in np.flatnonzero(self.left[: max(total - 1, 0)])[::-1].tolist():
            if first * 3 < total:
                return None
            self.left[first] -= 1
            rest = self.pair(total - first)
            self.left[first] += 1
            if rest:
                return (first, *rest)
        return None

    def take(self, lengths: tuple[int, ...]) -> int:
        """Use up this combination as often as the counts allow; returns how often that is."""
        used = {length: lengths.count(length) for length in lengths}
        times = min(int(self.left[length]) // n for length, n in used.items())
        for length, n in used.items():
            self.left[length] -= times * n
        return times


def plan_sequences(counts: dict[int, int], max_tokens: int = MAX_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths in a sequence, number of such sequences)`` that use up ``counts``.

    From the longest length down, others that fill the gap exactly are used up together.  What has
    no exact complement goes to the open sequence with the smallest gap that is large enough, and
    to a new one where there is none.  Filling gaps with two or three short pieces can leave too few
    for the rest, so plans with up to three, two and one are made, and the shortest is returned.
    """
    plans = [_plan(counts, max_tokens, most) for most in (3, 2, 1)]
    return min(plans, key=lambda plan: sum(copies for _, copies in plan))


def _plan(counts: dict[int, int], max_tokens: int, most: int) -> list[tuple[tuple[int, ...], int]]:
    sizes = np.zeros(max_tokens + 1, np.int64)
    for length, n in counts.items():
        sizes[length] = n
    sums, plan, rest = LengthSums(sizes), [], []
    lookups = [sums.single, sums.pair, sums.triple][:most]
    for length in np.flatnonzero(sizes)[::-1].tolist():
        gap = max_tokens - length
        while sums.left[length]:
            sums.left[length] -= 1
            filling = next(filter(None, (find(gap) for find in lookups)), None) if gap else ()
            sums.left[length] += 1
            if filling is None:
                rest.append((length, int(sums.left[length])))
                sums.left[length] = 0
            else:
                plan.append(((length, *filling), sums.take((length, *filling))))
    return plan + _best_fit(rest, max_tokens)


def _best_fit(rest: list[tuple[int, int]], max_tokens: int) -> list[tuple[tuple[int, ...], int]]:
    open_by_gap: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length, n in rest:
        for gap in sorted(g for g in open_by_gap if g >= length):
            while n and open_by_gap[gap]:
                lengths, copies = open_by_gap[gap].pop()
                fit = gap // length
                used = min(copies, max(n // fit, 1))
                put = min(fit, n)
                n -= used * put
                open_by_gap.setdefault(gap - put * length, []).append(((*lengths, *[length] * put), used))
                if copies > used:
                    open_by_gap[gap].append((lengths, copies - used))
            if not n:
                break
        fit = max_tokens // length
        for put, copies in ((fit, n // fit), (n % fit, 1)):
            if put and copies:
                open_by_gap.setdefault(max_tokens - put * length, []).append(((length,) * put, copies))
    return [sequence for group in open_by_gap.values() for sequence in group]


def _places(plan: list[tuple[tuple[int, ...], int]], max_tokens: int) -> tuple[np.ndarray, ...]:
    """The plan by length: from which piece of that length on, the first sequence, and the offset there."""
    used, rows, sequence = np.zeros(max_tokens + 1, np.int64), [], 0
    for lengths, copies in plan:
        offset = 0
        for length in lengths:
            rows.append((length, int(used[length]), sequence, offset))
            used[length] += copies
            offset += length
        sequence += copies
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 4).T)


def _pieces(docs: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int) -> DataFrame:
    id_type = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = token_ids(tokenizer_path), TaskContext.get().partitionId()
        end, seen = end_id.to_bytes(4, "little"), [0] * (max_tokens + 1)
        names = ["piece", "start", "length", "ids_crc32", "part", "number"]
        for whole in batches:
            for k in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch, rows, source = whole.slice(k, TEXTS_AT_ONCE), [], []
                for row, ids in enumerate(encoder.encode(batch.column(1).to_pylist())):
                    ids += end
                    total = len(ids) // 4
                    cuts = [0, *range(total % max_tokens or max_tokens, total + 1, max_tokens)] if total > max_tokens else [0, total]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        rows.append((piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b]), part, seen[b - a]))
                        seen[b - a] += 1
                        source.append(row)
                columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(source)), *columns], ["id", *names])

    return docs.mapInArrow(
        run, f"id {id_type}, piece long, start long, length long, ids_crc32 long, part long, number long"
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_tokens: int = MAX_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The place of every text's ids in sequences of at most ``max_tokens``; one row per piece.

    Returns ``id_col``, ``piece`` (from 0), ``start`` (ids of the text before the piece),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``, which is gapless from 0 in each
    sequence.  ``end_id`` follows each text.  Only texts over ``max_tokens`` are cut, into full
    pieces behind a first one that may be shorter.

    A null or empty text is ``end_id`` alone.  Rows with a null or repeated id are packed like
    any other.  An empty table gives an empty result; further columns are ignored.
    """
    base = new_run_dir(docs.sparkSession, "packing")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pieces = write_and_reload(_pieces(rows, tokenizer_path, end_id, max_tokens), f"{base}/pieces")
    counts = write_and_reload(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")), f"{base}/counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    lengths, firsts, sequences, offsets = _places(plan_sequences(histogram, max_tokens), max_tokens)
    keys = lengths << 44 | firsts

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = np.asarray(batch.column("length")), np.asarray(batch.column("number"))
            k = np.searchsorted(keys, length << 44 | number, side="right") - 1
            places = pa.array(sequences[k] + number - firsts[k]), pa.array(offsets[k])
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *places], [id_col, *names])

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    numbered = pieces.join(earlier, ["part", "length"]).select(
        "id", "piece", "start", "length", "ids_crc32", (F.col("number") + F.col("earlier")).alias("number")
    )
    names = ["piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    id_type = rows.schema["id"].dataType.simpleString()
    return numbered.mapInArrow(place, f"{id_col} {id_type}, " + ", ".join(f"{n} long" for n in names)).withColumn(
        "piece", F.col("piece").cast("int")
    )

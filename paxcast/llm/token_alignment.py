"""Aligns the tokens that two tokenizers make of the same texts.

Tokenizer A is a byte-level BPE file of the tokenizers library, B a sentencepiece model.  Both encode a text after
one space, so their tokens cover the same bytes.  Tokens are intervals of bytes: sorted by start, a group ends where
the next token starts at or behind the furthest end so far.  Every token of A in a group is linked to every one of
B.  How many texts link a pair of ids tells which ids stand for each other in the whole corpus.

Texts are encoded once and written as ids.  Pairs are counted from these, then each text's links are looked up among
the counts.  The most frequent pairs are sent to all tasks; the other ones are joined by shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxcast.llm.byte_level import ByteLevelTokenizer
from paxcast.llm.record_files import TEXTS_AT_ONCE
from paxcast.storage import new_run_dir, write_and_reload

#: Links and tokens that one task holds at a time; a longer text is held alone.
LINKS_AT_ONCE = 200_000
TOKENS_AT_ONCE = 100_000
#: Pairs of ids that are sent to every task, 17 bytes each.
SENT_PAIRS = 2_000_000


class TokenizerPair:
    """Encodes texts with both tokenizers; knows the bytes of each id."""

    def __init__(self, byte_level_path: str, piece_path: str):
        import sentencepiece

        self._a = ByteLevelTokenizer(byte_level_path)
        self.a_bytes = self._a.id_bytes
        self._b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        pieces = [(k, self._b.id_to_piece(k)) for k in range(self._b.get_piece_size())]
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if self._b.is_byte(k) else p.replace("▁", " ").encode() for k, p in pieces]
        ids = range(max(len(self.a_bytes), len(self.b_bytes)))
        #: Each id in decimals before a comma, a bar and a semicolon.
        self.written = np.array([[f"{k}{sign}".encode() for k in ids] for sign in ",|;"])
        self.id_type = np.dtype("<u2" if max(len(self.a_bytes), len(self.b_bytes)) <= 1 << 16 else "<u4")

    def encode(self, texts: list[str | None]) -> Iterator[tuple[bytes, bytes]]:
        """Ids of A and B for each text, none where it is empty or its tokens do not add up to it."""
        for text, b in zip(texts, self._b.encode([text or "" for text in texts], num_threads=1), strict=True):
            whole = f" {text}".encode() if text else b""
            a = self._a.plain_ids(f" {text}") if text else []
            same = whole == b"".join([self.a_bytes[k] for k in a]) == b"".join([self.b_bytes[k] for k in b])
            yield (np.array(a, self.id_type).tobytes(), np.array(b, self.id_type).tobytes()) if same else (b"", b"")


@lru_cache(maxsize=1)
def tokenizer_pair(byte_level_path: str, piece_path: str) -> TokenizerPair:
    """One pair of encoders for each Python process."""
    return TokenizerPair(byte_level_path, piece_path)


def token_groups(a_lengths: np.ndarray, b_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group number of every token of A and of B, given their lengths over the same bytes."""
    ends = np.concatenate([np.cumsum(a_lengths), np.cumsum(b_lengths)])
    starts = ends - np.concatenate([a_lengths, b_lengths])
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    groups = np.empty(len(order), np.int64)
    groups[order[:1]] = 0
    groups[order[1:]] = np.cumsum(starts[order[1:]] >= reach[:-1])
    return groups[: len(a_lengths)], groups[len(a_lengths) :]


class AlignedTexts:
    """Tokens of several texts, one after another, with their groups and links."""

    def __init__(self, pair: TokenizerPair, a: list[bytes], b: list[bytes]):
        self.n_a, self.n_b = (np.array([len(ids) // pair.id_type.itemsize for ids in side], np.int64) for side in (a, b))
        self.a, self.b = (np.frombuffer(b"".join(side), pair.id_type).astype(np.int64) for side in (a, b))
        a_lengths, b_lengths = (np.array([len(token) for token in side], np.int64) for side in (pair.a_bytes, pair.b_bytes))
        self.group_a, self.group_b = token_groups(a_lengths[self.a], b_lengths[self.b])
        self.text_a = np.repeat(np.arange(len(a)), self.n_a)
        self._written = pair.written
        self.b_size, self.codes = len(pair.b_bytes), len(pair.a_bytes) * len(pair.b_bytes)

        firsts = np.flatnonzero(np.diff(self.group_a, prepend=-1))
        self.n_groups = np.bincount(self.text_a[firsts], minlength=len(a))
        in_group = np.bincount(self.group_b)
        self._partners = in_group[self.group_a]
        self._first_b = (np.cumsum(in_group) - in_group)[self.group_a]
        sums = np.concatenate([[0], np.cumsum(self._partners)])
        ends = np.cumsum(self.n_a)
        self.n_links = sums[ends] - sums[ends - self.n_a]

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The different pairs of each text: text, code of the ids, and number of links."""
        found, done = [], np.cumsum(self._partners)
        cuts = np.searchsorted(done, np.arange(LINKS_AT_ONCE, (done[-1] if len(done) else 0) + LINKS_AT_ONCE, LINKS_AT_ONCE), "right")
        for start, end in zip([0, *cuts], [*cuts, len(done)], strict=True):
            partners = self._partners[start:end]
            at = np.repeat(np.arange(start, end), partners)
            place = np.arange(len(at)) - np.repeat(np.cumsum(partners) - partners, partners)
            code = self.a[at] * self.b_size + self.b[self._first_b[at] + place]
            found.append(np.unique(self.text_a[at] * self.codes + code, return_counts=True))
        keys, times = (np.concatenate(part) for part in zip(*found, strict=True))
        if len(found) > 1:  # a text may go on in the next part
            keys, at = np.unique(keys, return_inverse=True)
            times = np.bincount(at, times, minlength=len(keys)).astype(np.int64)
        return keys // self.codes, keys % self.codes, times

    def groups_as_text(self) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``, with ids in decimals."""
        ids, side = np.concatenate([self.a, self.b]), np.repeat([0, 1], [len(self.a), len(self.b)])
        group = np.concatenate([self.group_a, self.group_b])
        order = np.lexsort((side, group))
        ids, side, group = ids[order], side[order], group[order]
        last = np.append((np.diff(side) != 0) | (np.diff(group) != 0), True)[: len(ids)]
        written = self._written[last * (1 + side), ids]
        ends = np.cumsum(self.n_a + self.n_b)
        return [written[end - n : end].tobytes().translate(None, b"\0")[:-1].decode() for end, n in zip(ends, self.n_a + self.n_b, strict=True)]


def _aligned(batches: Iterator[pa.RecordBatch], pair: TokenizerPair) -> Iterator[tuple[pa.RecordBatch, AlignedTexts]]:
    """Batches of encoded texts in slices of about ``TOKENS_AT_ONCE`` tokens of A, with their alignment."""
    for batch in batches:
        tokens = pc.binary_length(batch.column("a")).to_numpy() // pair.id_type.itemsize
        starts = np.flatnonzero(np.diff(np.cumsum(tokens, dtype=np.int64) // TOKENS_AT_ONCE, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(tokens)], strict=True):
            part = batch.slice(start, end - start)
            yield part, AlignedTexts(pair, part.column("a").to_pylist(), part.column("b").to_pylist())


def encode_twice(
    docs: DataFrame, byte_level_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(row, id_col, a, b)`` for each row of ``docs``, written once: its ids by both tokenizers, as binaries.

    A null or empty text has no ids, nor has one whose tokens do not add up to it byte by byte.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(byte_level_path, piece_path)
        for whole in batches:
            for k in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(k, TEXTS_AT_ONCE)
                a, b = zip(*pair.encode(batch.column("text").to_pylist()), strict=True)
                sides = pa.array(a, pa.binary()), pa.array(b, pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("id"), *sides], ["row", id_col, "a", "b"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    encoded = rows.mapInArrow(run, f"row long, {id_col} {docs.schema[id_col].dataType.simpleString()}, a binary, b binary")
    return write_and_reload(encoded, f"{new_run_dir(docs.sparkSession, 'two-tokenizers')}/texts")


def linked_ids(encoded: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """``(code, a, b, n_texts, best)``, written once: in how many texts each pair of ids is linked.

    ``best`` marks the pairs that are the most frequent of their id of A, ties included.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _aligned(batches, tokenizer_pair(byte_level_path, piece_path)):
            codes, n = np.unique(texts.pairs()[1], return_counts=True)
            a, b = np.divmod(codes, texts.b_size)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (codes, a, b, n)], ["code", "a", "b", "n"])

    counts = encoded.select("a", "b").mapInArrow(run, "code long, a long, b long, n long")
    counts = counts.groupBy("code", "a", "b").agg(F.sum("n").alias("n_texts"))
    folder = new_run_dir(encoded.sparkSession, "linked-ids")
    counts = write_and_reload(counts, f"{folder}/counts")
    most = counts.groupBy("a").agg(F.max("n_texts").alias("most"))
    marked = counts.join(most, "a").select("code", "a", "b", "n_texts", (F.col("n_texts") == F.col("most")).alias("best"))
    return write_and_reload(marked, f"{folder}/pairs")


def _frequent(pairs: DataFrame, most: int) -> tuple[DataFrame, bool]:
    """At most ``most`` of the most frequent pairs, and whether these are all."""
    level = F.floor(F.log2("n_texts")).alias("level")
    sizes = dict(pairs.groupBy(level).count().collect())
    least, kept = max(sizes, default=0) + 1, 0
    while least and kept + sizes.get(least - 1, 0) <= most:
        least, kept = least - 1, kept + sizes.get(least - 1, 0)
    return pairs.where(F.col("n_texts") >= 1 << least), not least


def align_tokens(
    docs: DataFrame,
    byte_level_path: str,
    piece_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    describe: Callable[[str], str] = lambda groups: groups,
    sent_pairs: int = SENT_PAIRS,
) -> DataFrame:
    """How the two tokenizations of each row of ``docs`` match.

    Returns ``(id_col, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)``: tokens of both, groups, links, and
    of these the links whose pair is the most frequent of its id of A in all texts; the sum of the links' text
    counts; and the groups as ``a1,a2|b1;a3|b2,b3``, passed through ``describe``.  Texts without tokens (null, empty,
    or not equal to their tokens) have zeros and ``""``.  Rows with a null or repeated id count as texts of their
    own.  An empty table gives no rows; further columns are ignored.
    """
    encoded = encode_twice(docs, byte_level_path, piece_path, id_col, text_col)
    pairs = linked_ids(encoded, byte_level_path, piece_path)
    frequent, complete = _frequent(pairs, sent_pairs)
    table = frequent.select("code", "n_texts", "best").toArrow().sort_by("code")
    sent = docs.sparkSession.sparkContext.broadcast([table[name].to_numpy() for name in ("code", "n_texts", "best")])
    counts = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n_texts, best = sent.value
        for batch, texts in _aligned(batches, tokenizer_pair(byte_level_path, piece_path)):
            text, code, times = texts.pairs()
            at = np.minimum(np.searchsorted(known, code), len(known) - 1)
            found = known[at] == code if len(known) else np.zeros(len(code), bool)
            n_best, count_sum = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(n_best, text[found], (times * best[at])[found] if len(known) else 0)
            np.add.at(count_sum, text[found], (times * n_texts[at])[found] if len(known) else 0)
            columns = [texts.n_a, texts.n_b, texts.n_groups, texts.n_links, n_best, count_sum]
            groups = [describe(written) if written else "" for written in texts.groups_as_text()]
            ends = np.searchsorted(text[~found], np.arange(batch.num_rows + 1)).astype(np.int32)
            rest = [pa.ListArray.from_arrays(pa.array(ends), pa.array(values[~found])) for values in (code, times)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column(id_col), *map(pa.array, columns), pa.array(groups, pa.string()), *rest],
                ["row", id_col, *counts, "groups", "codes", "times"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    longs = "".join(f"{name} long, " for name in counts)
    aligned = encoded.mapInArrow(run, f"row long, {id_col} {id_type}, {longs}groups string, codes array<long>, times array<long>")
    if complete:
        return aligned.drop("row", "codes", "times")

    aligned = write_and_reload(aligned, f"{new_run_dir(docs.sparkSession, 'aligned-texts')}/rows")
    rare = aligned.select("row", F.inline(F.arrays_zip("codes", "times"))).withColumnRenamed("codes", "code").join(pairs, "code")
    added = rare.groupBy("row").agg(
        F.sum(F.col("times") * F.col("best").cast("long")).alias("more_best"), F.sum(F.col("times") * F.col("n_texts")).alias("more_sum")
    )
    joined = aligned.join(added, "row", "left")
    totals = {"n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("more_sum", F.lit(0))}
    return joined.withColumns(totals).select(id_col, *counts, "groups")


def align_token_digests(docs: DataFrame, byte_level_path: str, piece_path: str, **options) -> DataFrame:
    """As ``align_tokens``, with the SHA-256 of the groups in hexadecimal as ``groups_sha256`` in their place."""

    def digest(groups: str) -> str:
        return hashlib.sha256(groups.encode()).hexdigest()

    return align_tokens(docs, byte_level_path, piece_path, describe=digest, **options).withColumnRenamed("groups", "groups_sha256")

"""SimHash near-duplicates through a binary trie that is joined with itself.

1. ``fingerprints``: one 64-bit SimHash per text over word shingles.
2. ``link_fingerprints``: the distinct fingerprints are the leaves of a binary trie.  Pairs of
   trie nodes are walked down together; a pair carries the number of bits in which its two
   prefixes differ and is dropped as soon as that exceeds the allowed distance.  To spread the
   walk over the cluster, the 64 bits are cut into blocks: two fingerprints that differ in at
   most d bits agree on at least ``BLOCKS - d`` blocks, so for each choice of that many blocks a
   trie starts with them and Spark deals its subtrees (equal leading blocks) to tasks.  No link
   is missed, whatever the number of texts.
3. Links become components (``connected_components``) and components reach every text.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxcast.llm.components import connected_components
from paxcast.llm.groups import map_whole_groups, split_large_groups
from paxcast.llm.merging import merge_links
from paxcast.storage import new_run_dir, write_and_reload

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
BLOCK_ROWS = 20_000
HASHES_AT_ONCE = 1 << 16
LEAF_PAIRS = 64
PAIRS_AT_ONCE = 1 << 20


def text_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text; ASCII letters are lower-cased, words end at ASCII white space."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    width = min(shingle_words, len(words))
    first, last = starts[: len(words) - width + 1].tolist(), (ends[width - 1 :] - 1).tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for k in range(0, len(first), HASHES_AT_ONCE):
        pairs = zip(first[k : k + HASHES_AT_ONCE], last[k : k + HASHES_AT_ONCE], strict=True)
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in pairs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(ones * 2 > len(first), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, fingerprint)`` for each row, the fingerprint as a signed long with the same 64 bits."""

    def run(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            values = np.fromiter((text_fingerprint(t.as_py() or b"", shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["id", "fingerprint"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {id_type}, fingerprint long"
    )


def link_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all ``fingerprint`` values within ``max_bits`` of each other.

    The links are a forest of each task's pairs: they have the same components as all pairs.
    """
    blocks = max_bits + 2
    bounds = [64 * k // blocks for k in range(blocks + 1)]
    tries = [
        F.struct(
            _leading_bits(lead, bounds).alias("prefix"),
            _reordered(lead, bounds).alias("leaf"),
            F.lit(number).cast("byte").alias("trie"),
            F.lit(sum(bounds[k + 1] - bounds[k] for k in lead)).cast("byte").alias("depth"),
        )
        for number, lead in enumerate(combinations(range(blocks), blocks - max_bits))
    ]
    subtree = ["trie", "prefix"]
    nodes = distinct.select("fingerprint", F.inline(F.array(*tries)))
    shared = split_large_groups(nodes, subtree, "fingerprint", BLOCK_ROWS).drop("block")

    def compute(rows: pa.Table, starts: np.ndarray) -> pa.Table:
        values = rows.column("fingerprint").to_numpy()
        leaves = rows.column("leaf").to_numpy().view(np.uint64) ^ np.uint64(1 << 63)
        roots = _join_subtrees(leaves, starts, rows.column("depth").to_numpy(), max_bits)
        linked = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table({"a": values[linked], "b": values[roots[linked]]})

    return map_whole_groups(shared, [*subtree, "block_a", "block_b"], compute, "a long, b long", order=["leaf"])


def _block(k: int, bounds: list[int]) -> Column:
    width = bounds[k + 1] - bounds[k]
    return F.shiftrightunsigned("fingerprint", bounds[k]).bitwiseAND(F.lit((1 << width) - 1).cast("long"))


def _leading_bits(lead: tuple[int, ...], bounds: list[int]) -> Column:
    mask = sum(((1 << (bounds[k + 1] - bounds[k])) - 1) << bounds[k] for k in lead)
    return F.col("fingerprint").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long"))


def _reordered(lead: tuple[int, ...], bounds: list[int]) -> Column:
    """The fingerprint with the leading blocks on top; the sign bit is flipped so that longs sort as bits do."""
    order = [*lead, *(k for k in range(len(bounds) - 1) if k not in lead)]
    parts, left = [], 64
    for k in order:
        left -= bounds[k + 1] - bounds[k]
        parts.append(F.shiftleft(_block(k, bounds), left))
    return reduce(lambda x, y: x.bitwiseOR(y), parts).bitwiseXOR(F.lit(-(1 << 63)).cast("long"))


def _join_subtrees(leaves: np.ndarray, starts: np.ndarray, depths: np.ndarray, max_bits: int) -> np.ndarray:
    """Smallest row linked to each row, where each subtree's leaves stand together in order.

    Walks pairs of trie nodes, each a range of leaves.  A pair of few leaves is compared at once.
    """
    roots = np.arange(len(leaves))
    ends = np.append(starts[1:], len(leaves))
    real = ends - starts > 1
    lo, hi = starts[real], ends[real]
    ones: dict[int, np.ndarray] = {}
    todo = [(np.stack([lo, hi, lo, hi, np.zeros_like(lo), depths[lo].astype(np.int64)]))] if len(lo) else []
    while todo:
        pairs = todo.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE // LEAF_PAIRS:
            half = pairs.shape[1] // 2
            todo += [pairs[:, :half], pairs[:, half:]]
            continue
        a_lo, a_hi, b_lo, b_hi, _, depth = pairs
        small = ((a_hi - a_lo) * (b_hi - b_lo) <= LEAF_PAIRS) | (depth >= 64)
        if small.any():
            i, j = _leaf_pairs(*pairs[:4, small])
            near = np.bitwise_count(leaves[i] ^ leaves[j]) <= max_bits
            roots = merge_links(roots, i[near], j[near])
        deeper = pairs[:, ~small]
        for level in np.unique(deeper[5]).tolist():
            if level not in ones:
                bit = (leaves >> np.uint64(63 - level)) & np.uint64(1)
                ones[level] = np.concatenate(([0], np.cumsum(bit, dtype=np.int64)))
            children = _children(deeper[:, deeper[5] == level], ones[level], max_bits)
            if children.shape[1]:
                todo.append(children)
    return roots


def _leaf_pairs(a_lo: np.ndarray, a_hi: np.ndarray, b_lo: np.ndarray, b_hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    across = b_hi - b_lo
    counts = (a_hi - a_lo) * across
    pair = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(pair)) - np.repeat(np.cumsum(counts) - counts, counts)
    i, j = a_lo[pair] + place // across[pair], b_lo[pair] + place % across[pair]
    once = i < j
    return i[once], j[once]


def _children(pairs: np.ndarray, ones: np.ndarray, max_bits: int) -> np.ndarray:
    """The node pairs one bit further down whose differing bits are still within ``max_bits``."""
    a_lo, a_hi, b_lo, b_hi, differ, depth = pairs
    a_mid, b_mid = a_hi - (ones[a_hi] - ones[a_lo]), b_hi - (ones[b_hi] - ones[b_lo])
    same = a_lo == b_lo
    found = [
        np.stack([a_lo, a_mid, b_lo, b_mid, differ, depth + 1]),
        np.stack([a_mid, a_hi, b_mid, b_hi, differ, depth + 1]),
        np.stack([a_lo, a_mid, b_mid, b_hi, differ + 1, depth + 1]),
        np.stack([a_mid, a_hi, b_lo, b_mid, differ + 1, depth + 1])[:, ~same],
    ]
    out = np.concatenate(found, axis=1)
    return out[:, (out[0] < out[1]) & (out[2] < out[3]) & (out[4] <= max_bits)]


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` for each row of ``docs``.

    ``fingerprint`` is 16 lowercase hex digits.  ``component_id`` is the smallest id that can be
    reached through texts whose fingerprints differ in at most ``max_bits`` bits, the row's own
    included; it is null only where no row of the group has an id.

    Null and empty texts have fingerprint zero and are linked like any other.  Texts shorter than
    a shingle use all their words as one.  Rows with a repeated or null id are kept, one output
    row each.  An empty table gives an empty result, and further columns of ``docs`` are ignored.
    """
    base = new_run_dir(docs.sparkSession, "simhash")
    prints = write_and_reload(fingerprints(docs, id_col, text_col, shingle_words), f"{base}/fingerprints")
    classes = write_and_reload(
        prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), f"{base}/classes"
    )
    nodes = connected_components(link_fingerprints(classes.select("fingerprint"), max_bits))
    rooted = classes.join(nodes, classes.fingerprint == nodes.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = write_and_reload(rooted.join(smallest, "root").select("fingerprint", "component_id"), f"{base}/components")
    return prints.join(components, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )

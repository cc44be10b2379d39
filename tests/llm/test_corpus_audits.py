"""Filter interactions, source mixing and token alignment against plain versions.  All texts are made up."""

import hashlib
import re
from collections import Counter, defaultdict
from fractions import Fraction

import duckdb
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paxcast.llm import filter_audit, jobs, source_mixing, token_alignment
from paxcast.llm.byte_level import byte_symbols
from tests.comparison import assert_same_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{k}" for k in range(120))


# -- filter interactions


@pytest.mark.parametrize("counters", [filter_audit.MOST_COUNTERS, 64])
def test_filter_figures_equal_those_of_running_the_filters(spark, counters):
    texts = [LONG, "", " \t ", "SHOUTING A LOT", "same same same same same", LONG.replace("w1 ", "$ "), "ÄÖ ßé x", f"{LONG} {LONG}", LONG + "!"]
    rows = [(k, texts[k * 7 % len(texts)], ["en", "de", "", None][k % 4], "x") for k in range(60)] + [(99, None, "en", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, part string")
    labels = spark.createDataFrame([(k, k % 2, (k // 2) % 2, 1) for k in range(0, 70, 3)], "doc_id long, quality int, toxic int, n int")
    con = duckdb.connect()
    for name, df in (("documents", docs), ("labels", labels)):
        con.register(name, df.toArrow())
    assert_same_rows(filter_audit.audit_filters(docs, labels, most_counters=counters), con, filter_audit.FILTER_AUDIT_SQL)


def test_filter_audit_of_a_data_folder(spark, odd_dir):
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{odd_dir}/{name}.parquet'")
    assert_same_rows(jobs.filter_interactions(spark, odd_dir), con, filter_audit.FILTER_AUDIT_SQL)


def test_repeats_with_null_and_repeated_ids(spark):
    rows = [(None, "a"), (None, "a"), (2, "b"), (2, "b"), (3, "b"), (None, "b")]
    docs = spark.createDataFrame([(i, text, "en") for i, text in rows], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(3, 1, None), (3, 1, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    counts = filter_audit.failure_counts(docs, labels).collect()
    later = {(r.n, r.good, r.toxic) for r in counts if r.failed & filter_audit.BIT["E"]}
    assert sum(r.n for r in counts) == len(rows) and later == {(2, 1, 1)}
    assert filter_audit.audit_filters(docs.where("false"), labels).count() == 0


# -- source mixing


def _targets(sizes):
    """Shares by weights 1, 2, 3, with the excess over three times a source's size shared again and again."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: (1, 2, 3)[k % 3] for k, name in enumerate(names)}
    left, free, targets = Fraction(sum(sizes.values())), set(names), {}
    while free:
        unit = left / sum(weight[name] for name in free)
        full = [name for name in free if unit * weight[name] > 3 * sizes[name]]
        if not full:
            return targets | {name: unit * weight[name] for name in free}
        for name in full:
            targets[name] = Fraction(3 * sizes[name])
            left -= targets[name]
            free.remove(name)
    return targets


@pytest.mark.parametrize("in_a_range", [source_mixing.TEXTS_IN_A_RANGE, 10])
def test_each_source_gives_its_target(spark, odd_dir, monkeypatch, in_a_range):
    monkeypatch.setattr(source_mixing, "TEXTS_IN_A_RANGE", in_a_range)
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").withColumn("size", F.lit("x"))
    taken, texts = source_mixing.mix_sources(docs)
    source, sizes, given = {}, defaultdict(int), defaultdict(int)
    for r in docs.collect():
        source[r.doc_id] = r.source
        sizes[r.source] += len(WORD.findall(r.text or ""))
    rows, targets = taken.collect(), _targets(sizes)
    for r in rows:
        name = source[r.doc_id]
        assert 0 <= r.taken <= 3 * r.size and r.source_size == sizes[name]
        assert r.target == pytest.approx(float(targets[name]))
        given[name] += r.taken
    assert len(rows) == len(source)
    assert all(abs(given[name] - target) <= 0.5 for name, target in targets.items())
    assert sorted(rows) == sorted(source_mixing.mix_sources(docs.repartition(5))[0].collect())
    words = texts.groupBy("doc_id").agg(F.sum(F.regexp_count("text", F.lit(source_mixing.WORD))).alias("n"))
    assert {r.doc_id: r.n for r in words.collect()} == {r.doc_id: r.taken for r in rows if r.taken}


def test_equal_rows_share_the_cut(spark):
    rows = [(None, "a b c d e", None)] * 7 + [(1, None, "x"), (2, "", "y"), (3, " one two ", "z"), (3, " one two ", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = source_mixing.mix_sources(docs)[0]
    found = Counter((r.doc_id, r.source_size, r.target, r.taken) for r in taken.collect())
    assert found == {(None, 35, 27.0, 3): 7, (1, 0, 0.0, 0): 1, (2, 0, 0.0, 0): 1, (3, 4, 12.0, 6): 2}
    assert source_mixing.mix_sources(docs.where("false"))[0].count() == 0


# -- token alignment


@pytest.fixture(scope="module")
def tokenizers():
    a = Tokenizer.from_file(jobs.tokenizer_path(jobs.BYTE_TOKENIZER))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=jobs.tokenizer_path(jobs.PIECE_TOKENIZER))


def _groups(text, tokenizers):
    """Groups of ids by the byte offsets at which tokens of both tokenizers end."""
    a, b = tokenizers
    symbols = byte_symbols()

    def piece_bytes(k):
        hexadecimal = re.fullmatch("<0x(..)>", b.id_to_piece(k))
        return bytes([int(hexadecimal[1], 16)]) if hexadecimal else b.id_to_piece(k).replace("▁", " ").encode()

    sides = []
    for ids, as_bytes in (
        (a.encode(f" {text}", add_special_tokens=False).ids, lambda k: bytes(symbols[c] for c in a.id_to_token(k))),
        (b.encode(text or ""), piece_bytes),
    ):
        whole, ends = b"", []
        for k in ids:
            whole += as_bytes(k)
            ends.append(len(whole))
        if not text or whole != f" {text}".encode():
            return []
        sides.append(list(zip(ends, ids, strict=True)))
    cuts = [0, *sorted({end for end, _ in sides[0]} & {end for end, _ in sides[1]})]
    return [[[k for end, k in side if start < end <= stop] for side in sides] for start, stop in zip(cuts, cuts[1:])]


def _alignments(rows, tokenizers):
    links, counts, most, found = [], Counter(), defaultdict(int), []
    for _, text in rows:
        groups = _groups(text, tokenizers)
        links.append((groups, [(x, y) for a, b in groups for x in a for y in b]))
        counts.update(set(links[-1][1]))
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    for (key, _), (groups, pairs) in zip(rows, links, strict=True):
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        sizes = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        figures = [len(groups), len(pairs), sum(counts[pair] == most[pair[0]] for pair in pairs), sum(counts[pair] for pair in pairs)]
        found.append((key, *sizes, *figures, hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    return sorted(found, key=repr)


@pytest.mark.parametrize("sent_pairs", [token_alignment.SENT_PAIRS, 100, 0])
def test_alignment_equals_a_plain_one(spark, tokenizers, monkeypatch, sent_pairs):
    texts = [None, "", " ", "a▁b", "<|endoftext|> x <s>", "日本語 emoji 😀 naïve\t\n  x", "hello hello", "a" * 3000, "\0 nul", "-" * 900, LONG, LONG]
    rows = [(None if k == 6 else k // 2, text) for k, text in enumerate(texts)]
    monkeypatch.setattr(token_alignment, "LINKS_AT_ONCE", 50)
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, row string")
    paths = [jobs.tokenizer_path(name) for name in (jobs.BYTE_TOKENIZER, jobs.PIECE_TOKENIZER)]
    found = token_alignment.align_token_digests(docs, *paths, sent_pairs=sent_pairs)
    assert sorted(map(tuple, found.collect()), key=repr) == _alignments(rows, tokenizers)


def test_alignment_of_a_data_folder(spark, small_dir, tokenizers):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    rows = [row for row in rows if len(row[1] or "") < 5000]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = token_alignment.align_token_digests(docs, jobs.tokenizer_path(jobs.BYTE_TOKENIZER), jobs.tokenizer_path(jobs.PIECE_TOKENIZER))
    assert sorted(map(tuple, found.collect()), key=repr) == _alignments(rows, tokenizers)
    assert jobs.aligned_tokens(spark, small_dir).where("n_groups > 0").count() > 0

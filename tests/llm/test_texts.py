"""Text operators against plain definitions and round trips.  Texts, secrets, addresses and chats are made up."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paxcast.llm import complement_packing, deobfuscation, guess_cost, jobs, kneser_ney_toxicity, link_trust
from paxcast.llm import record_files, tool_calls
from paxcast.llm.token_ids import TokenIds, token_ids
from paxcast.storage import new_run_dir

ODD_TEXTS = ["", " ", "  a", "a  b c", "a\n b", "a b\n", "x y z", "<|endoftext|> hi", "don't 12 345's \t\tz", " lead", "日本 語", "a b " * 3000, None]
ODD = [(k, text, "x") for k, text in enumerate(ODD_TEXTS)] + [(None, "no id", "x"), (1, "again", None)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string, piece string")


@pytest.mark.parametrize("name", [jobs.WORD_TOKENIZER, jobs.BYTE_TOKENIZER])
def test_ids_equal_those_of_the_whole_text(name):
    plain = Tokenizer.from_file(jobs.tokenizer_path(name))
    letters = "ΟΔΟΣ Σ İstanbul e\u0301 \u0301 ½²Ⅷ x\x1cy\x85z a_b Å\u0378b \u0558 \U00016ea0x"
    texts = [*ODD_TEXTS, letters, "see <|endoftext|> here", "a<|endoftext|>b <|startoftext|>", "it's 1234\n\n\tnaïve 😀  --- x" * 50]
    for text, ids, same in zip(texts, token_ids(jobs.tokenizer_path(name)).encode(texts), TokenIds(jobs.tokenizer_path(name)).encode(texts), strict=True):
        assert ids == same
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_records_come_back_in_order(spark, odd):
    path, name = new_run_dir(spark, "records"), jobs.tokenizer_path(jobs.WORD_TOKENIZER)
    record_files.write_token_records(odd, path, name, 1)
    rows = sorted(record_files.read_token_records(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r[0] for r in ODD), key=lambda x: -1 if x is None else x)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows[:-1])]).tolist()
    assert all(len(r.ids) == r.n_tokens and r.ids[-1] == 1 for r in rows)
    sums = {r.start: r.ids_crc32 for r in record_files.record_checksums(spark, path).collect()}
    assert sums == {r.start: zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in rows}


def test_damaged_records_are_refused(tmp_path):
    whole = record_files.frame(b"abc")
    for bad in (whole[:-1], whole[:12] + b"x" + whole[13:], b"\x01" + whole[1:]):
        (tmp_path / "r").write_bytes(bad)
        with (tmp_path / "r").open("rb") as stream, pytest.raises(ValueError):
            record_files.read_frame(stream)


def test_packing_uses_every_piece_once_without_gaps(odd):
    found = complement_packing.pack_documents(odd, jobs.tokenizer_path(jobs.BYTE_TOKENIZER), 2, 64).collect()
    assert Counter(r.doc_id for r in found if r.piece == 0) == Counter(r[0] for r in ODD)
    sequences = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64
    assert len(sequences) <= sum(sequences.values()) / 64 + 2


def test_plans_keep_all_lengths_and_fill_exact_complements():
    rng = np.random.default_rng(2)
    counts = Counter(rng.integers(1, 101, 5000).tolist())
    plan = complement_packing.plan_sequences(counts, 100)
    used = Counter()
    for lengths, copies in plan:
        assert sum(lengths) <= 100 and copies > 0
        for length in lengths:
            used[length] += copies
    assert used == counts
    assert sum(c for _, c in plan) <= sum(k * n for k, n in counts.items()) / 100 * 1.02 + 1
    assert complement_packing.plan_sequences({50: 1, 30: 1, 20: 1}, 100) == [((50, 30, 20), 1)]
    assert complement_packing.plan_sequences({}, 100) == []


def test_addresses_with_very_many_zeros():
    text = "0" * 5000 + ".1.2.3 and " + "9" * 5000 + ".1.2.3"
    assert deobfuscation.plain_spans(text) == [("ip", 0, 5006)]


def test_plain_personal_data_follows_the_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    text = "a@b@c.com, x@y q.r+1@mail-1.example.com. @z.com 1.2.3.4 1.2.3.400, 4111 1111 1111 1111 +1 (456) 555-2186 +12"
    spans = deobfuscation.plain_spans(text)
    assert [s[1:] for s in spans if s[0] == "email"] == [m.span() for m in email.finditer(text)]
    assert [text[a:b] for kind, a, b in spans if kind != "email"] == ["1.2.3.4", "4111 1111 1111 1111", "+1 (456) 555-2186"]


@pytest.mark.parametrize(
    ("text", "hidden"),
    [
        ("é write bob [at] mail dot example (dot) com now", "bob [at] mail dot example (dot) com"),
        ("call plus one four five six five five five two one eight six now", "plus one four five six five five five two one eight six"),
        ("to bоb@mаil.com", "bоb@mаil.com"),
        ("host one nine two dot one six eight dot one dot one is up", "one nine two dot one six eight dot one dot one"),
        ("host 192 dot one six eight dot 1 dot one is up", "192 dot one six eight dot 1 dot one"),
        ("call plus one (four five six) 555 two one eight six now", "plus one (four five six) 555 two one eight six"),
        ("call +1 four five six 555-2186 now", "+1 four five six 555-2186"),
        ("card 4111 one one one one 1111 1111 ok", "4111 one one one one 1111 1111"),
        ("look at example.com", None),
        ("meet at one or two", None),
    ],
)
def test_disguised_data_maps_back_to_the_source(text, hidden):
    assert [text[a:b] for _, a, b in deobfuscation.find_personal_data(text)[1]] == ([hidden] if hidden else [])


def test_secrets_and_their_cost():
    assert guess_cost.find_secrets("password=token=abcdefgh12")[0] == [("assign", 0, 25)]
    assert guess_cost.find_secrets("password=secret: abcdefghi")[0] == []
    assert guess_cost.find_secrets("toKen=abcdefgh12")[0] == []
    assert guess_cost.mask_text("x pwd: Xk9$pQ2!mZ7vLL y password='b7db7aa4a5fc'") == "x pwd: [SECRET] y password='[SECRET]'"
    cheap = [guess_cost.guess_bits(v) for v in ("password123", "qwertyuiop", "aaaaaaaaaaaaaaaa", "20240131", "")]
    assert max(cheap) < 20 < 45 < guess_cost.guess_bits("b7Qz7aa4a5fcc78305")


def test_a_word_beside_a_number_is_no_part_of_it():
    text = "call +1 (456) 555-2186 one day, or 1.2.3.4 two"
    assert [text[a:b] for _, a, b in deobfuscation.find_personal_data(text)[1]] == ["1.2.3.4", "+1 (456) 555-2186"]


@pytest.mark.parametrize("value", ["Tr$ubador&Zebra", "kXqPzL#mTrWvB", "%&$!#@^~+&$#@"])
def test_passwords_without_digits_are_masked(value):
    """The passwords are made up for the test."""
    assert guess_cost.mask_text(f"password: {value} end") == "password: [SECRET] end"


@pytest.mark.parametrize(
    "text",
    ["the token authentication fails", "a secret state-of-the-art place", "password (required): none", "Das Passwort, token Geschwindigkeitsbegrenzung", "password は日本語の文章です。長い文。"],
)
def test_prose_behind_credential_names_stays(text):
    assert guess_cost.mask_text(text) == text


def test_digests_of_odd_rows(spark, odd):
    for digests in (deobfuscation.personal_data_digests, guess_cost.secret_digests):
        rows = digests(odd).collect()
        assert len(rows) == len(ODD) and {r.spans for r in rows} == {""}
        assert digests(odd.limit(0)).count() == 0
    assert [r.text for r in guess_cost.mask_secrets(odd).collect()] == [r[1] for r in ODD]


def test_toxic_texts_are_told_apart_on_held_out_rows(spark):
    rng = np.random.default_rng(6)
    words, bad = [f"word{k}" for k in range(400)], ["vilething", "vileperson", "nastyfool"]
    rows = []
    for k in range(600):
        text = rng.choice(words, 60).tolist()
        if k % 4 == 0:
            text[5], text[30] = rng.choice(bad, 2)
        rows.append((k, " ".join(text), int(k % 4 == 0)))
    docs = spark.createDataFrame([(k, t, 0.5) for k, t, _ in rows] + [(None, None, None)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(k, y) for k, _, y in rows if k < 400], "doc_id long, toxic int")
    model = kneser_ney_toxicity.fit_toxicity(docs, labels)
    found = {r.doc_id: r for r in kneser_ney_toxicity.score_toxicity(docs, model).collect()}
    assert len(found) == 601 and 0 <= found[None].score < 0.5
    assert np.mean([found[k].predicted == y for k, _, y in rows if k >= 400]) > 0.95
    assert kneser_ney_toxicity.fit_toxicity(docs, labels.limit(0)).scores([b"x"]).shape == (1,)


@pytest.mark.parametrize("held", [1 << 21, 8, 0])
def test_toxicity_weighs_all_words_however_many_tasks_hold(spark, monkeypatch, held):
    monkeypatch.setattr(kneser_ney_toxicity, "COMMON_WORDS", held)
    rows = [(k, f"plain{k % 7} word{k % 5} and" + (f" vile{k % 50:02}x" if k % 2 else f" kind{k % 50:02}x"), k % 2) for k in range(600)]
    docs = spark.createDataFrame([*rows, rows[1], rows[1]], "text_key long, text string, toxic int")
    model = kneser_ney_toxicity.fit_toxicity(docs.limit(600), docs.select("text_key", "toxic").limit(600), "text_key")
    kept = {r.word: r for r in model.weights.collect()}
    assert len(model.common[0]) <= held and len(kept) == 7 + 5 + 1 + 50

    used = [r for r in rows if r[0] in _learned(docs)]
    before = [{(v, w) for _, text, toxic in used if toxic == c for v, w in zip(["", *text.split()], text.split(), strict=False)} for c in (0, 1)]
    follows = [Counter(w for _, w in pairs) for pairs in before]
    totals = [sum(c.values()) for c in follows]

    def likelihood(c, word):
        shared = (follows[0][word] + follows[1][word] + 0.5) / (sum(totals) + 0.5)
        return max(follows[c][word] - 0.75, 0) / totals[c] + 0.75 * len(follows[c]) / totals[c] * shared

    for word in follows[0] | follows[1]:
        expected = np.log(0.997 + 0.003 * likelihood(1, word) / likelihood(0, word))
        assert kept[kneser_ney_toxicity.word_key(word.encode())].weight == pytest.approx(expected)
    found = kneser_ney_toxicity.score_toxicity(docs, model).collect()
    assert len(found) == 602 and all(r.predicted == r.toxic for r in found)
    ratios = kneser_ney_toxicity._with_ratios(docs, model, "text").collect()
    for r in ratios[:50]:
        weights = [kept[kneser_ney_toxicity.word_key(w.encode())].weight for w in r.text.split()]
        assert r._ratio == pytest.approx(sum(weights) / (len(weights) + 30))


def _learned(docs):
    """Keys of the texts that the word models learn from; the others set the curve."""
    held = F.pmod(F.xxhash64("text"), F.lit(kneser_ney_toxicity.CALIBRATION_PARTS)) == 0
    return {r.text_key for r in docs.where(~held).collect()}


def test_toxicity_is_learned_from_a_table_ordered_by_class(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney_toxicity, "CALIBRATION_ROWS", 20)
    rows = [(k, f"plain{k} some{k % 9} text" + " vilething" * (k >= 600), int(k >= 600)) for k in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").coalesce(1)
    model = kneser_ney_toxicity.fit_toxicity(docs, docs.select("doc_id", "toxic"))
    assert model.slope > 0
    assert all(r.predicted == r.toxic for r in kneser_ney_toxicity.score_toxicity(docs, model).collect())


def test_tool_calls_are_linked_ordered_and_checked(spark):
    calls = [
        (1, 0, "a", "find", '{"q": "x", "n": 2}', []),
        (1, 1, "b", "find", '{"n": 1, "q": {"z": 1, "y": [1, "2"]}}', ["a", "gone"]),
        (1, 2, "c", "find", '{"q": "x"}', ["a", "b"]),
        (1, 3, "a", "find", "{}", []),
        (1, 4, "d", "none", "{}", ["e"]),
        (1, 5, "e", "find", "no json", ["d"]),
        (2, 0, "a", "find", None, None),
        (2, 1, None, "find", "{}", []),
    ]
    calls = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments string, depends_on array<string>")
    results = spark.createDataFrame([(1, 1, "a", "r1"), (1, 2, "a", "r2")], "conv_id long, turn long, call_id string, content string")
    parameters = spark.createDataFrame([("find", "q", "string", True), ("find", "n", "integer", None)], "tool string, name string, type string, required boolean")
    found = {(r.conv_id, r.call_id): r for r in tool_calls.link_tool_calls(calls, results, parameters).collect()}
    assert {k: (r.level, r.problem) for k, r in found.items()} == {
        (1, "a"): (0, None),
        (1, "b"): (1, "wrong type"),
        (1, "c"): (2, None),
        (1, "d"): (None, "unknown tool"),
        (1, "e"): (None, "arguments are no JSON object"),
        (2, "a"): (0, "arguments are no JSON object"),
    }
    assert found[1, "a"].json == '{"arguments":{"n":2,"q":"x"},"id":"a","name":"find","result":"r1"}'
    assert '{"n":1,"q":{"y":[1,"2"],"z":1}}' in found[1, "b"].json


def test_urls_by_rule_and_by_links(spark):
    urls = ["http://A.net/x", "http://b.example.net/en/1?q", "http://s.org/fr/", "http://s.org/de", "http://good.com/a", "http://bad.com/a#x", "http://x.net", None, "nothing"]
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, host string")
    links = spark.createDataFrame([("s.org", "good.com"), ("bad.com", "a.net"), ("", "a.net"), (None, "q")], "source string, target string")
    rules = spark.createDataFrame(jobs.URL_RULES, "host string, path string, verdict string")
    found = link_trust.judge_urls(pages, rules, links).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == [
        ("a.net", "/x", "net/", "block"),
        ("b.example.net", "/en/1", "example.net/en/", "allow"),
        ("s.org", "/fr/", "org/fr/", "allow"),
        ("s.org", "/de", None, "allow"),
        ("good.com", "/a", None, "allow"),
        ("bad.com", "/a", None, "block"),
        ("x.net", "", None, "block"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
    ]
    total = link_trust.propagate(links, spark.createDataFrame([("s.org", "trust")], "host string, kind string"))
    assert 0 < total.agg(F.sum("trust")).first()[0] <= 1
    assert os.environ["TOKENIZER_DIR"]

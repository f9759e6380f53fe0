"""Nearest neighbours, token files, fingerprints and pseudonyms against plain computations and round trips."""

from __future__ import annotations

import hashlib
import os
import random
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from taxilake.llm import token_files
from taxilake.llm.fingerprints import combined, edit_fingerprints, fingerprint_text, vectors
from taxilake.llm.neighbours import nearest
from taxilake.llm.pseudonyms import hide_personal_data, is_card, permuted, pseudonymized
from taxilake.llm.tokens import Encoder

KEY = b"test key"


def test_nearest_equals_all_pairs(spark):
    draw = np.random.default_rng(4)
    table = {i: draw.normal(size=12).round(2).tolist() for i in range(300)}
    table |= {i: table[7] for i in range(400, 460)}  # many copies of one vector
    rows = [(i, v, "x") for i, v in table.items()] + [(900, None, "x"), (901, [0.0] * 12, "x"), (902, [float("nan")] * 12, "x"), (903, [None] * 12, "x"), (904, [], "x"), (905, [1.0, 2.0], "x")]
    df = spark.createDataFrame(rows, "vec_id long, v array<double>, rank string").select("vec_id", "v")
    got = nearest(df.where("vec_id % 20 = 0 or vec_id > 900"), df, k=20, block_rows=64).collect()
    ids, matrix = np.array(list(table)), np.array(list(table.values()))
    for q in [i for i in table if i % 20 == 0]:
        scores = (matrix * np.array(table[q])).sum(1)
        want = [(i, s) for s, i in sorted(((-s, i) for i, s in zip(ids, scores, strict=True) if i != q))[:20]]
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert [r for r, _, _ in mine] == list(range(1, 21))
        assert [i for _, i, _ in mine] == [i for i, _ in want]
        assert np.allclose([s for _, _, s in mine], [-s for _, s in want])
    assert {r.query_id for r in got} == {i for i in table if i % 20 == 0}
    assert nearest(df.limit(0), df).collect() == nearest(df, df.limit(0)).collect() == []


ODD = ["", None, "don't 'll we'll \n\n x", "été élevé    naïve…", "<|endoftext|> 123 4²", "a <|endoftext|><|startoftext|>B <|ENDOFTEXT|>", "<|endof", "text|>", "word " * 3000, "\x00\x1c\t "]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(name, prose):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name)) as f:
        spec = f.read()
    whole = Tokenizer.from_str(spec)
    texts = [*ODD, *(prose(i, 60) for i in range(30)), "A.b,C! 'x' \"Y\"\n Z"]
    for row, ids, ends in Encoder(spec).encode(pa.array(texts)):
        for k in range(len(ends) - 1):
            assert ids[ends[k] : ends[k + 1]].tolist() == whole.encode(texts[row + k] or "", add_special_tokens=False).ids


def test_token_files_round_trip(spark, prose, tmp_path, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = {7 * i: t for i, t in enumerate([*ODD, *(prose(i, 200) for i in range(40))])}
    df = spark.createDataFrame([(i, t, 3) for i, t in texts.items()], "doc_id long, text string, start int").repartition(3)
    token_files.write_tokens(df, str(tmp_path / "a"), path)
    got = {r.doc_id: r for r in token_files.read_tokens(spark, str(tmp_path / "a")).collect()}
    start = 0
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids
        assert (got[i].start, got[i].n_tokens) == (start, len(ids))
        start += len(ids)
    token_files.write_tokens(df.limit(0), str(tmp_path / "b"), path)
    assert token_files.read_tokens(spark, str(tmp_path / "b")).collect() == []


@pytest.mark.parametrize("count", [1, 1023, 1024, 1025, 300_000, 1 << 20])
def test_blocks_decode_and_detect_damage(count):
    ids = (np.random.default_rng(1).pareto(1, count) * 9).astype(np.uint32) % 50_000
    batch = token_files._segment(0, 0, [1], [count], ids)
    row = batch.to_pylist()[0]
    symbols, frequencies = (np.frombuffer(row[k], "<u4") for k in ("symbols", "frequencies"))
    assert (token_files.decode_block(row["blocks"][0], symbols, frequencies) == ids).all()
    if count > 1:
        damaged = {**row["blocks"][0], "crc32": 1}
        with pytest.raises(ValueError):
            token_files.decode_block(damaged, symbols, frequencies)


def test_fingerprints_ignore_order_and_add_up():
    whole, turned, part, rest = (fingerprint_text(*(v[0] for v in vectors(pa.array([t])))) for t in ("one two three four\nb\n", "\nb\none two three four", "one two three four\nb", ""))
    assert whole == turned != part
    assert combined(part, rest) == whole and combined(whole, rest, -1) == part


@pytest.mark.parametrize("per_range", [4000, 7])
def test_edited_texts_follow_the_order_of_ids(spark, prose, per_range):
    texts = {3 * i: prose(i, 30 + i) for i in range(60)} | {500: None, 501: "", 502: "é", 503: "x\n" * 5000, 504: "x\n" * 5000}
    df = spark.createDataFrame([(i, t, 1.0) for i, t in texts.items()], "doc_id long, text string, near_next double").repartition(4)
    got = {r.doc_id: r for r in edit_fingerprints(df, per_range).collect()}
    ids = sorted(texts)
    assert sorted(got) == ids
    for i, n in zip(ids, ids[1:] + ids[:1], strict=True):
        a, b = texts[i] or "", texts[n] or ""
        edited = a[: len(a) - len(a) // 2] + b[: len(a) // 2]
        assert got[i].n_chars == len(a) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[503].fingerprint == got[504].fingerprint and got[503].near_next == 1
    assert np.mean([got[3 * i].near_edited for i in range(59)]) > 0.35 > 0.15 > np.mean([got[3 * i].near_next for i in range(59)])
    assert edit_fingerprints(df.limit(0)).collect() == []
    assert edit_fingerprints(df.where("doc_id = 3")).first().near_next == 1


#: Made-up personal data.
PERSONAL = "mail joe.b7@mail.example.com or +1 (017) 555-7713, card 4111 1111 1111 1111, 10.0.0.300 and 10.0.0.30, born 1990-02-28 not 1990-02-31."


def test_pseudonyms_keep_format_and_links(spark):
    text, counts = pseudonymized(PERSONAL, KEY)
    assert counts == {"mail": 1, "address": 1, "day": 1, "number": 2}
    assert len(text.split()) == len(PERSONAL.split()) and "10.0.0.300" in text and "1990-02-31" in text
    assert not any(v in text for v in ("joe.b7", "555-7713", "4111 1111", "10.0.0.30 ", "1990-02-28"))
    card = text.split("card ")[1][:19]
    assert is_card(card.replace(" ", "")) and card.count(" ") == 3
    assert pseudonymized("x 4111111111111111", KEY)[0] == "x " + card.replace(" ", "")
    assert sorted(permuted(i, 100, KEY, "day") for i in range(100)) == list(range(100))
    df = spark.createDataFrame([(1, PERSONAL, 9), (2, None, 9), (3, "", 9), (4, "plain 12", 9)], "doc_id long, text string, n_day int")
    rows = {r.doc_id: r for r in hide_personal_data(df, KEY).collect()}
    assert rows[1].text == text and rows[2].text is None and rows[4].text == "plain 12" and rows[1].n_day == 1
    assert hide_personal_data(df.limit(0), KEY).agg(F.count("*")).first()[0] == 0


def test_only_cards_and_phone_numbers_are_replaced():
    # Made-up numbers; the card is a well-known test value.
    for text in ("1999-2003", "2010 2011 2012", "3.14159265", "3.1415926535897931", "4111 1111 1111 1112", "order 1234567890123456", "1000000 of 2500000"):
        assert pseudonymized(text, KEY) == (text, {"mail": 0, "address": 0, "day": 0, "number": 0})
    card = pseudonymized("4111 1111 1111 1111", KEY)[0]
    for text in ("{} 12 items", "2010 {}", "{} {}", "{}, 123", "7 {} 4000"):
        assert pseudonymized(text.replace("{}", "4111 1111 1111 1111"), KEY)[0] == text.replace("{}", card)
    for phone in ("+1 (017) 555-7713", "(017) 555-7713", "017-555-7713", "+44 20 7946 0958", "+33 1 99 00 12 34", "01 99 00 12 34", "+49 30 23125000", "030 23125000", "+34912345678"):
        new, counts = pseudonymized(phone, KEY)
        assert new != phone and counts["number"] == 1
        assert pseudonymized(f"call {phone}, now", KEY)[0] == f"call {new}, now"
    assert pseudonymized("+1 (017) 555-7713 12 items", KEY)[0] == pseudonymized("+1 (017) 555-7713", KEY)[0] + " 12 items"


def test_one_phone_number_keeps_one_pseudonym_in_all_its_forms():
    # Made-up numbers.
    for forms in (["+33 1 99 00 12 34", "01 99 00 12 34"], ["+44 20 7946 0958", "+44 (0)20 7946 0958", "020 7946 0958"], ["+1 217 555 7713", "217-555-7713", "1 (217) 555-7713"]):
        new = [pseudonymized(f, KEY)[0] for f in forms]
        for old, changed in zip(forms, new, strict=True):
            head = old.split()[0] if old[0] == "+" else old[: old[0] in "01"]
            assert changed != old and changed.startswith(head) and [c.isdigit() for c in old] == [c.isdigit() for c in changed]
        assert len({re.sub(r"\D", "", n)[-9:] for n in new}) == 1


def test_no_mail_name_stays_and_none_meet():
    # Made-up names of one letter, one digit, and with accents that alone tell them apart.
    for names in (string.ascii_lowercase, string.digits, [f"ren{c}" for c in "éèêëe"], [f"x{a}{b}" for a in "абв" for b in "éz7"]):
        new = [pseudonymized(f"{n}@mail.example", KEY)[0] for n in names]
        assert len(set(new)) == len(names) and not any(n == f"{old}@mail.example" for old, n in zip(names, new, strict=True))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_are_encoded_like_whole_texts(name):
    draw = random.Random(4)
    parts = ["a", "The", "é", "ñ", " ", "  ", "\n", "\t", "\u00a0", "\u2003", "\u0301", "'", "'s", "É", "×", "12", "٣", "中", "!", "ſ", "\u0085", "İ", "ɏ"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(20_000)]
    spec = (Path(os.environ["TOKENIZER_DIR"]) / name).read_text()
    want = [e.ids for e in Tokenizer.from_str(spec).encode_batch(texts, add_special_tokens=False)]
    got = [ids[a:b].tolist() for _, ids, ends in Encoder(spec).encode(pa.array(texts)) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    assert got == want

"""Operators on single texts: pieces, licences, personal data, quality and severity."""

import random
import re

import sentencepiece
from pyspark.sql import functions as F

from stressline.llm.licenses import licence_statements, rules, scan
from stressline.llm.personal_data import disguised_spans, personal_spans, plain_spans
from stressline.llm.piece_counts import PieceCounter, count_pieces
from stressline.llm.quality import judge_quality
from stressline.llm.sentence_pieces import decode_ids, encode_text, load, read_model
from stressline.llm.severity import fit_severity, severity


def test_pieces_equal_the_library(spark, piece_model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model_path)
    model = load(read_model(piece_model_path))
    rng = random.Random(1)
    parts = ["▁", " ", "   ", "the", "\n", "\t", "a", "é", "ﬁ", "中", "http", "://", "==", "<s>", "<0x41>", "\x00", "🙂", "ing", "1", "​", "'s"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(15))) for _ in range(3000)] + ["etaoin" * 3000]
    for text in texts:
        ids = library.encode(text)
        assert model.encode(text) == ids
        assert model.decode(ids) == library.decode(ids)
    for _ in range(500):
        ids = [rng.randrange(3, rng.choice([259, 32000])) for _ in range(8)]
        assert model.decode(ids) == library.decode(ids)
    data = read_model(piece_model_path)
    frame = spark.createDataFrame([("a b",), ("",), (None,)], "text string").select(encode_text(F.col("text"), data).alias("ids"), count_pieces(F.col("text"), data).alias("n"))
    rows = frame.select("ids", "n", decode_ids(F.col("ids"), data).alias("text")).collect()
    assert [(r.ids, r.n, r.text) for r in rows] == [([*library.encode("a b"), 2], 2, "a b"), ([2], 0, ""), ([2], 0, "")]


def test_greedy_counts_equal_longest_match(spark, piece_model_path):
    data = read_model(piece_model_path)
    pieces = load(data).ids
    rng = random.Random(6)
    texts = ["".join(rng.choices("etaoin shrdlu é中\n🙂", k=rng.randrange(60))) for _ in range(200)]
    for text, n in zip(texts, (r.n for r in spark.createDataFrame([(t,) for t in texts], "t string").select(count_pieces(F.col("t"), data).alias("n")).collect())):
        rest, count = "▁" + text.replace(" ", "▁") if text else "", 0
        while rest:
            size = next((k for k in range(16, 0, -1) if rest[:k] in pieces), 0)
            count += 1 if size else len(rest[0].encode())
            rest = rest[size or 1 :]
        assert n == count


def test_licence_statements(spark):
    assert len(rules()) > 200
    text = "CC-BY, see below.\nLicensed under the GNU General Public License, version 3. All rights  reserved; all rights reserved"
    assert scan(text.encode())[:6] == (19, 4, 0, 16, "cc-by,gpl,reserved", "cc-by,gpl,gpl-3,reserved")
    # A longer name of higher rank hides the shorter one inside it, but not a plain phrase.
    assert scan(b"GNU Lesser General Public License v2.1")[4:6] == ("gpl", "gpl,lgpl,lgpl-2.1")
    rows = spark.createDataFrame([(None,), ("",), ("plain words",)], "text string").select(licence_statements(F.col("text")).alias("s")).select("s.*").collect()
    assert [tuple(r) for r in rows] == [(0, 0, None, None, "", "", 0.0)] * 2 + [(2, 0, None, None, "", "", 0.0)]


def test_short_licence_names_alone_are_found():
    names = "gpl lgpl agpl gfdl cddl eupl odbl pddl wtfpl cc0".split()
    for text, label in [(n, n) for n in names] + [("cc zero", "cc0"), ("odc by", "odc-by"), ("cc by nc", "cc-by-nc"), ("the unlicence", "unlicense")]:
        assert label in scan(text.encode())[5].split(","), text
    shown = "mit license|no rights reserved|is in the public domain|proprietary and confidential|unauthorised copying|no part of this|may not be reproduced"
    assert all(scan(text.encode())[5] for text in shown.split("|"))


def test_identifiers_count_beside_a_licence_word():
    labels = lambda text: scan(text.encode())[5]
    shown = {"SPDX-License-Identifier: MIT": "mit", "license: Apache-2.0": "apache", "BSD-3-Clause": "bsd-3-clause", "Apache-2.0": "apache", "the MPL 2.0 license": "mpl", "GPL-2.0-only": "gpl,gpl-2"}
    assert {text: labels(text) for text in shown} == shown
    for name in ("mpl", "epl", "osl", "afl"):
        assert labels(f"license: {name}") == labels(f"{name} licence") == name
    for text in ("The AFL season", "EPL match report", "OSL airport", "import matplotlib as mpl", "MIT opened a lab"):
        assert labels(text) == ""


def test_plain_phrases_equal_a_search_for_their_words():
    rng = random.Random(9)
    parts = ["CC", "by", "cc by", "General", "general public license", "public", "license", "all rights", "reserved", "é", "-", "\n", ".", "mit", "gpl 3"]
    phrases = {"cc-by": ["cc", "by"], "gpl": ["general", "public", "license"], "reserved": ["all", "rights", "reserved"]}
    for _ in range(500):
        text = " ".join(rng.choices(parts, k=rng.randrange(20)))
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        at = [(i, label) for label, phrase in phrases.items() for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
        starts = [i for i, _ in at]
        assert scan(text.encode())[:5] == (len(words), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in at})))


def test_piece_counts_of_characters_without_a_piece():
    counter = PieceCounter(["ab", "b"])
    assert [counter.count(text) for text in ("ab", "ac", "aab", "éb", "")] == [1, 2, 2, 3, 0]


def test_personal_data_plain_and_disguised(spark):
    # All addresses and numbers here are made up for the test.
    text = "é a.b@mail.example.com_x@c.de, 10.0.0.255 999.1.1.1, 4111 1111 1111 1111 +1 (555) 010-9999."
    assert [(k, text[s:e]) for s, k, e in plain_spans(text)] == [("email", "a.b@mail.example.com"), ("email", "_x@c.de"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    for disguise, shown in [
        ("mail jo [at] example [dot] com now", "jo [at] example [dot] com"),
        ("mail jo at example dot com now", "jo at example dot com"),
        ("mail jо＠example.com", "jо＠example.com"),
        ("host one nine two dot one six eight dot one dot one now", "one nine two dot one six eight dot one dot one"),
        ("call plus one five five five zero one zero nine nine nine now", "plus one five five five zero one zero nine nine nine"),
    ]:
        assert [disguise[s:e] for s, _, e in disguised_spans(disguise, plain_spans(disguise))] == [shown]
    clean = "We met at noon, one two three dot dot."
    assert disguised_spans(clean, plain_spans(clean)) == []
    rows = spark.createDataFrame([(None,), ("",), ("1" * 20000 + "@",)], "text string").select(personal_spans(F.col("text")).alias("s")).collect()
    assert [r.s for r in rows] == [[], [], []]


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_safe_cutoffs(spark):
    rng = random.Random(8)
    fine = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60))
    rows = [(i, fine(), "en") for i in range(3000)]
    rows += [(5000 + i, fine().replace(" ", " ### "), "en") for i in range(20)] + [(6000 + i, fine().replace(" ", " ### "), None) for i in range(5)]
    rows += [(7000, None, "en"), (7001, "", "en"), (7002, "a b a b a\na b\na b\n" * 9, "en"), (None, "é x", "en")]
    labels = [(i, 1) for i in range(3000)] + [(5000, 0), (None, 1), (1, None)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id int, text string, lang string, n_words int")
    got = {r.doc_id: r for r in judge_quality(frame, spark.createDataFrame(labels, "doc_id int, quality int")).collect()}
    assert len(got) == len(rows)
    for doc_id, text, _ in rows[:50] + rows[3000:]:
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(text)
    assert all(got[i].kept for i in range(3000)) and not any(got[i].kept for i in range(5000, 5020))
    assert all(got[i].kept for i in range(6000, 6005))  # a stratum without labels rejects nothing
    assert got[7000].base_failed and got[7001].base_failed and got[7002].base_failed
    few = judge_quality(frame, spark.createDataFrame([], "doc_id int, quality int")).where("doc_id = 5000").first()
    assert few.kept


def test_quality_cutoffs_with_few_labels(spark):
    rng = random.Random(10)
    fine = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60))
    rows = [(1000 * k + i, fine() if i < 450 else fine().replace(" ", " ### "), lang) for k, lang in enumerate(["de", "en", "es", "fr"]) for i in range(460)]
    frame = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 1000 < 450)) for i, _, _ in rows], "doc_id int, quality int")
    assert {r.doc_id for r in judge_quality(frame, labels).where("kept").collect()} == {i for i, _, _ in rows if i % 1000 < 450}


def test_severity_on_held_out_texts(spark):
    # Invented insults and filler words.
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(300)]
    rows = []
    for i in range(900):
        text = rng.choices(words, k=40)
        for _ in range((i % 3 == 0) * rng.choice([1, 2, 6])):
            text.insert(rng.randrange(40), rng.choice(["zurkel", "zurkelig", "zurkelst", "wompat"]))
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    frame = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    labels = frame.select("doc_id", "toxic").where("doc_id < 600").unionAll(spark.createDataFrame([(None, 1), (3, None), (5000, 1)], "doc_id int, toxic int"))
    model = fit_severity(frame, labels)
    assert list(model.thresholds) == sorted(model.thresholds)
    held = frame.where("doc_id >= 600").select("toxic", severity(F.col("text"), model).alias("s")).collect()
    assert sum(r.toxic == r.s.toxic for r in held) >= 0.97 * len(held)
    assert severity(F.lit(None).cast("string"), model) is not None
    odd = spark.createDataFrame([(None,), ("",)], "text string").select(severity(F.col("text"), model).alias("s")).collect()
    assert not any(r.s.toxic for r in odd)
    assert fit_severity(frame, labels.limit(0)).weights == {}


def test_severity_of_a_smaller_sample_flags_no_more_clean_texts(spark):
    # An invented insult that some clean texts hold, too.
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(300)]
    rows = []
    for i in range(4000):
        toxic = i % 20 == 0
        marked = rng.random() < (0.9 if toxic else 0.1)
        rows.append((i, " ".join(rng.choices(words, k=20) + ["zurkel"] * marked), int(toxic)))
    frame = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    clean = frame.where("toxic = 0")
    flagged = [clean.where(severity(F.col("text"), fit_severity(frame, frame, sample=size))["toxic"]).count() for size in (4000, 200)]
    assert flagged[1] <= flagged[0] < 40

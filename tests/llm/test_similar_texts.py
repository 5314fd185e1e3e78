"""Near copies, components and benchmark passages against direct searches of small made-up texts."""

import random
import re

import numpy as np
import xxhash

from stressline.llm import simhash
from stressline.llm.components import components
from stressline.llm.contamination import contaminated_words


def direct_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    words = [w.encode() for w in words]
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def direct_components(nodes, linked):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a in nodes:
            for b in nodes:
                if linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_match_a_direct_search(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(3, 3), (None, 4)]
    pairs = {frozenset(e) for e in edges if None not in e}
    nodes = sorted({n for a, b in edges if None not in (a, b) and a != b for n in (a, b)})
    want = direct_components(nodes, lambda a, b: frozenset((a, b)) in pairs)
    got = components(spark.createDataFrame(edges, "a int, b int"))
    assert {r.node: r.root for r in got.collect()} == want


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED", 3)  # so that few texts take both ways
    monkeypatch.setattr(simhash, "GROUP", 4)
    rng = random.Random(3)
    base = [rng.choices("abcdefghijklmnop", k=90) for _ in range(4)]
    texts = []
    for k in range(60):
        words = list(base[k % 4])
        for _ in range(k % 3):
            words[rng.randrange(90)] = "x"
        texts.append(" ".join(words))
    texts += ["", None, " \n", "one two", "one  two", "One TWO", "é ü", "É Ü"]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(0, texts[0], 7)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id int, text string, fingerprint int")).collect()
    prints = [direct_fingerprint(t) for t in texts]
    want = direct_components(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert len(got) == len(rows)
    assert {(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got} == {(i, prints[i], want[i]) for i in want}
    none = spark.createDataFrame([], "doc_id int, text string")
    assert simhash.near_duplicates(none).collect() == []


def test_crowded_fingerprints_may_differ_in_the_top_bit():
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(4)]
    near = [c ^ 1 << 63 ^ 1 << rng.randrange(63) ^ 1 << rng.randrange(63) for c in centres for _ in range(15)]
    far = [centres[0] ^ 0xF << 60]  # four bits, but one in the absolute value
    prints = np.array(centres + near + far, np.uint64).view(np.int64)
    nodes = sorted(set(prints.tolist()))
    want = direct_components(nodes, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 3)
    assert {n: n for n in nodes} | {b: a for a, b in simhash.spanning_links(prints)} == want


def test_long_texts_count_whole(monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 4)  # so that short texts have several blocks
    rng = random.Random(6)
    for size in range(60):
        text = " ".join(rng.choices("abcdefghijklmnop", k=size))
        assert simhash.fingerprint(text.encode()) % 2**64 == direct_fingerprint(text)


def test_contaminated_words_match_a_direct_search(spark):
    rng = random.Random(4)
    words = ["Aa", "b2", "é", "É", "d", "e"]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([0, 1, 3, 4, 6, 7])))) for i in range(8)] + [(None, "b2-b2 b2 b2"), (9, None)]
    items += items[:2]
    documents = [(i, " ".join(rng.choices(words, k=rng.randrange(30))), "x") for i in range(40)] + [(50, None, "x"), (None, "b2 b2 b2 b2 b2", "x")]
    fold = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = {}
    for doc_id, text, _ in documents:
        found, hit, named = fold(text), set(), set()
        for item, item_text in items:
            own = fold(item_text)
            for a in range(max(1, len(own) - 4) if own else 0):
                window = own[a : a + 5]
                for at in range(len(found) - len(window) + 1):
                    if found[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        named |= {str(item)} if item is not None else set()
        want[doc_id] = len(found), len(hit), sorted(named)
    frame = spark.createDataFrame(documents, "doc_id int, text string, window string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    got = contaminated_words(frame, benchmark, window=5, shingle=3)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got.collect()} == want
    assert sum(r.n_hit for r in contaminated_words(frame, benchmark.limit(0)).collect()) == 0
    assert contaminated_words(frame.limit(0), benchmark).collect() == []

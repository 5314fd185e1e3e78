"""Line runs against a search of every run in small texts made up for the test."""

import random

from stressline.llm.line_runs import without_repeated_runs


def expected(documents, min_words):
    docs = []
    for doc_id, text in documents:
        lines = (text or "").split("\n")
        docs.append((doc_id, lines, [i for i, line in enumerate(lines) if line.split()]))
    seen, out = set(), {}
    for doc_id, lines, places in sorted(docs, key=lambda d: d[0]):
        gone = set()
        for a in range(len(places)):
            for b in range(a + 1, len(places) + 1):
                run = tuple(lines[i] for i in places[a:b])
                if sum(len(line.split()) for line in run) >= min_words:
                    if run in seen:
                        gone.update(places[a:b])
            for b in range(a + 1, len(places) + 1):
                seen.add(tuple(lines[i] for i in places[a:b]))
        out[doc_id] = "\n".join(line for i, line in enumerate(lines) if i not in gone), len(gone)
    return out


def test_matches_a_search_of_all_runs(spark):
    rng = random.Random(5)
    pool = [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(12)]
    documents = []
    for doc_id in range(60):
        lines = []
        while len(lines) < rng.randint(0, 14):
            k = rng.randrange(10)
            lines += pool[k : k + rng.randint(1, 5)] if rng.random() < 0.7 else [f"only {doc_id} {len(lines)}", ""]
        documents.append((doc_id, "\n".join(lines)))
    documents += [(100, "same\n" * 30), (101, None), (102, ""), (103, " \n\t\n")]
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in documents], "doc_id long, text string, print string, at int")
    for min_words in (7, 12):
        want = expected(documents, min_words)
        got = without_repeated_runs(frame, min_words)
        assert got.columns == ["doc_id", "text", "print", "at", "n_removed_lines"]
        rows = {r.doc_id: (r.text, r.n_removed_lines) for r in got.collect()}
        assert sum(n for _, n in want.values()) > 50
        assert rows.pop(101) == (None, 0)
        want.pop(101)
        assert rows == want


def test_repeated_rows_nulls_and_no_rows(spark):
    text = " ".join(["word"] * 20)
    rows = [(None, text), (1, text), (1, text), (2, "other")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or 0), r.text, r.n_removed_lines) for r in without_repeated_runs(frame, 10).collect())
    assert got == [(0, text, 0), (1, "", 1), (1, "", 1), (2, "other", 0)]
    assert without_repeated_runs(frame.limit(0), 10).collect() == []

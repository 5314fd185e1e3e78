"""Ingest jobs against plain Python parsers of the same payloads."""

import csv
import io
import json
import re
from datetime import datetime, timezone

import pandas as pd
import pytest

from stressline.plans import jobs

from helpers import assert_frames_close

DATE_NAMES = ("date", "data")
CLOSE_NAMES = ("close", "zamkniecie")


def triage(content: bytes):
    preview = content[:200].decode("utf-8", errors="replace").strip()
    if preview == "":
        return "empty", 0, None
    if preview.startswith("<") or "<html" in preview.lower():
        return "html", 0, None
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        return "unparseable", 0, None
    text = text.lstrip("﻿")
    lines = [ln for ln in re.split(r"\r\n|\n|\r", text) if ln.strip() != ""]
    header, rest = lines[0], lines[1:]
    if any(len(ln.split(",")) > len(header.split(",")) for ln in rest):
        return "unparseable", 0, None
    if not rest:
        return "no_rows", 0, None
    fields = [f.strip().lower() for f in header.split(",")]
    d = next((fields.index(n) for n in DATE_NAMES if n in fields), None)
    c = next((fields.index(n) for n in CLOSE_NAMES if n in fields), None)
    if d is None or c is None:
        return "missing_columns", len(rest), None
    return "ok", len(rest), (d, c, rest)


def parse_date(s):
    s = s.strip()
    if not re.match(r"^\d{4}-\d{2}-\d{2}([T ].*)?$", s):
        return None
    try:
        if len(s) == 10:
            return datetime.strptime(s, "%Y-%m-%d").date()
        return datetime.fromisoformat(s).astimezone(timezone.utc).date()
    except ValueError:
        return None


def parse_close(s):
    try:
        v = float(s.strip())
    except ValueError:
        return None
    return None if v != v else v


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_triage_and_csv_ingest(spark, data_root, table_set):
    folder = f"{data_root}/{table_set}"
    payloads = pd.read_parquet(f"{folder}/price_payloads.parquet")
    rows = []
    for _, p in payloads.iterrows():
        status, n, _ = triage(bytes(p["content"]))
        rows.append((p["payload_key"], p["fetched_at"], status, n))
    want = pd.DataFrame(rows, columns=["payload_key", "fetched_at", "status", "n_rows"])
    got = jobs.price_payload_triage(spark, folder).toPandas()
    assert_frames_close(got, want, ["payload_key", "fetched_at", "status"])

    baskets = pd.read_parquet(f"{folder}/baskets.parquet")
    tickers = {t.strip(" ").upper() for t in baskets["ticker"]}
    key_of = {t.lower().replace(".", "-") + ".us": t for t in tickers}
    closes = {}
    for key, g in payloads[payloads["payload_key"].isin(key_of)].groupby("payload_key"):
        latest = g[g["fetched_at"] == g["fetched_at"].max()]
        latest = latest.loc[[latest["content"].map(len).idxmax()]]
        status, _, layout = triage(bytes(latest.iloc[0]["content"]))
        if status != "ok":
            continue
        d, c, lines = layout
        for ln in lines:
            f = ln.split(",")
            day = parse_date(f[d]) if d < len(f) else None
            if day is None:
                continue
            closes[(key_of[key], day)] = parse_close(f[c]) if c < len(f) else None
    want = pd.DataFrame([(t, d, v) for (t, d), v in closes.items()], columns=["ticker", "date", "close"])
    got = jobs.price_csv_ingest(spark, folder).toPandas()
    assert_frames_close(got, want, ["ticker", "date"])


def clean(text: str) -> str:
    return " ".join(text.lower().split())


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_lexicon_counts(spark, data_root, table_set):
    folder = f"{data_root}/{table_set}"
    lex = pd.read_parquet(f"{folder}/lexicon_terms.parquet")
    usable = jobs.filing_document_text(spark, folder).toPandas()
    rows = []
    for _, d in usable.iterrows():
        t = re.sub(r"[\s\x1c-\x1f]+", " ", d["html"].lower())
        words = max(len([w for w in t.split(" ") if w]), 1)
        for cat, g in lex.groupby("category"):
            rows.append((d["doc_url"], cat, sum(t.count(term) for term in g["term"]), words))
    want = pd.DataFrame(rows, columns=["doc_url", "category", "hits", "word_count"])
    got = jobs.lexicon_counts(spark, folder).toPandas()
    assert_frames_close(got, want, ["doc_url", "category"])


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_company_directory(spark, data_root, table_set):
    folder = f"{data_root}/{table_set}"
    d = pd.read_parquet(f"{folder}/directory_payloads.parquet").sort_values(["fetched_at", "payload_id"])
    best = {}
    for _, p in d.iterrows():
        for entry in json.loads(p["content"]).values():
            if entry.get("ticker") is None or entry.get("cik_str") is None:
                continue
            best[str(entry["ticker"]).strip().upper()] = str(entry["cik_str"]).zfill(10)
    want = pd.DataFrame(sorted(best.items()), columns=["ticker", "cik"])
    got = jobs.company_directory_ingest(spark, folder).toPandas()
    assert_frames_close(got, want, ["ticker"])

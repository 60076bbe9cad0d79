"""Repeated lines, filling in the middle and the source audit against plain Python."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from churnkit.llm.fill_in_middle import fill_in_middle, restored_text
from churnkit.llm.line_dedup import drop_repeated_lines
from churnkit.llm.source_divergence import audit_sources
from tests.llm.made_up import documents, frame

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
NOTICE = "\tAll Rights reserved\r"

LINES = [
    (1, f"first\n{NOTICE}\nsome text of its own\n all rights RESERVED "), (2, f"{NOTICE}\nanother text\n\n"),
    (3, "all rights reserved"), (4, "\n\nshort\nshort\n"), (5, "short\nÉté à la mer\n\x85padded line here\x85"),
    (6, "été à la mer\nÉté à la mer\npadded line here\nß\nSTRASSE ß 12 34"), (7, "strasse ß 12 34　\nx"),
    (8, None), (9, ""), (10, "123456789\n1234567890"), (11, "123456789\n1234567890 "),
    (12, "\n".join(f"line number {i}" for i in range(3000))), (13, "\n".join(f"Line Number {i}" for i in range(0, 3000, 2)))]


def without_repeated_lines(rows):
    """(n_lines, n_dropped, kept) of each row of (document number, text)."""
    def key(line):
        return line.strip(" \t\n\v\f\r").translate(LOWER)
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or min(holders[key(line)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


@pytest.mark.parametrize("common_share", [2000, 1])
def test_repeated_lines(spark, monkeypatch, common_share):
    monkeypatch.setattr("churnkit.llm.line_dedup.COMMON_SHARE", common_share)
    rows = LINES + [(100 + i, text) for i, text in documents(n=20)]
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in drop_repeated_lines(frame(spark, rows)).collect()}
    assert got == without_repeated_lines(rows)


def test_repeated_lines_with_missing_and_repeated_keys_and_clashing_names(spark):
    rows = [(None, "one line for all"), (1, "one line for all\nb"), (1, "one line for all\nb"), (1, "One Line For All\na")]
    df = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], "doc_id long, text string, _row string, kept string, h1 string")
    got = drop_repeated_lines(df)
    assert got.columns == ["doc_id", "text", "_row", "h1", "n_lines", "n_dropped", "kept"]
    assert sorted((r.doc_id or 0, r.kept, r._row, r.h1) for r in got.collect()) == [
        (0, "one line for all", "x", "z"), (1, "a", "x", "z"), (1, "b", "x", "z"), (1, "b", "x", "z")]


def test_lines_in_fewer_documents_than_asked_for_stay(spark):
    rows = [(i, f"a line in three\n{'a line in two' if i else ''}") for i in range(3)]
    got = {r.doc_id: r.n_dropped for r in drop_repeated_lines(frame(spark, rows), min_documents=3).collect()}
    assert got == {0: 0, 1: 1, 2: 1}


def moved(doc_id, text):
    """(n, form, prefix, middle, output), cut by the hash of the key."""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    text = text or ""
    n = len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_rearranged_and_restored(spark):
    marked = ["a <P> b", "<S>", "x<M>", "<P", "<", "<<S", "P>S>M>", "😀é日" * 40, "<" * 50, "S>" * 20]
    rows = documents() + [(1000 + i, text) for i, text in enumerate(marked * 5)] + [(None, "no key"), (3, "again")]
    got = fill_in_middle(frame(spark, rows)).withColumn("restored", restored_text()).collect()
    assert sorted(((r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in got), key=str) == sorted(
        (moved(*row) for row in rows), key=str)
    assert all(r.restored == (r.text or "") and r.row == "extra" for r in got)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_an_output_that_lost_a_mark_is_refused(spark):
    df = spark.createDataFrame([("<P>a<S>b", "psm")], "output string, form string")
    with pytest.raises(Exception, match="each mark once"):
        df.select(restored_text()).collect()


def audit(rows, min_documents=3, top=200):
    """All parts of the audit from rows of (text, lang, source), term by term."""
    counts, holders, everywhere = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(words)
        everywhere[lang or ""].update(words)
        holders[lang or ""].update(set(words))
    out = []
    for (lang, source), own in counts.items():
        kept = [t for t, n in holders[lang].items() if n >= min_documents]

        def shares(of):
            total = sum(of[t] for t in kept)
            return {t: 1 + 10**9 * (of[t] + 1) // (total + len(kept)) for t in kept}
        p, q = shares(own), shares(everywhere[lang])
        terms = [(-((p[t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if own[t] and p[t] > q[t]]
        pairs = []
        for (other_lang, item), other in counts.items():
            if other_lang == lang and item != source:
                q = shares(other)
                pairs.append((-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), item.encode()))
        for part, found in (("term", sorted(terms)[:top]), ("pair", sorted(pairs))):
            out += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return out


def test_source_audit(spark, monkeypatch):
    monkeypatch.setattr("churnkit.llm.source_divergence.HELD_TERMS", 50)
    texts = [text for _, text in documents()]
    rows = [(text, ("en", "de", None)[i % 3], (None, "web", "books", "été", "news")[i * i % 5]) for i, text in enumerate(texts)]
    rows += [("Straße und straße", "fr", "web"), ("12 34", "fr", "books"), (None, "fr", None), ("x", "it", "alone")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, term int").repartition(5)
    assert sorted(tuple(r) for r in audit_sources(df, top_terms=20).collect()) == sorted(audit(rows, top=20))


@pytest.mark.parametrize("operator", [drop_repeated_lines, fill_in_middle, audit_sources])
def test_empty_tables(spark, operator):
    df = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert operator(df).count() == 0

"""Collocations against a plain count of all phrases, on small made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from lotflow.llm import collocations


def plain_collocations(rows, least, absorbed=80, top=2000):
    counts, words = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(own)
            counts.update((lang, tuple(own[i:i + size])) for size in range(1, 5) for i in range(len(own) - size + 1))
    found = []
    for (lang, phrase), a in counts.items():
        if len(phrase) < 2 or a < least:
            continue
        around = [(p, c) for (other, p), c in counts.items() if other == lang and len(p) > len(phrase) and c >= least
                  and any(p[i:i + len(phrase)] == phrase for i in range(len(p)))]
        if any(100 * c >= absorbed * a for _, c in around):
            continue
        cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
        score, _, left, rest = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
        found.append((lang, -score, -a, " ".join(phrase).encode(), left, rest))
    ranked, place = {}, Counter()
    for lang, score, a, phrase, left, rest in sorted(found):
        place[lang] += 1
        if place[lang] <= top:
            ranked[lang, place[lang]] = (phrase.decode(), -a, left, rest, words[lang], -score)
    return ranked


def made_up_rows():
    draw = random.Random(7)
    rows = [("en", None), (None, "New York. new york"), ("en", ""), ("en", " \t. ,, "), ("de", "x" * 10000 + " y")]
    for i in range(300):
        words = [draw.choice(["new york", "New York city", "a", "b", "c", "the old man and the sea", "é", "　x", f"r{i}"]) for _ in range(30)]
        rows.append((draw.choice(["en", "en", "de", None]), "".join(w + draw.choice([" ", "  ", "\t", ", ", ".\n", " "]) for w in words)))
    return rows + rows[:40]


@pytest.mark.parametrize("max_ranked", [collocations.MAX_RANKED, 6, 0])
def test_collocations_equal_a_plain_count(spark, max_ranked, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK", 3000)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, phrase int").repartition(3)
    found = collocations.collocations(docs, least=8, top=40, max_ranked=max_ranked).collect()
    assert {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in found} == plain_collocations(rows, 8, top=40)
    assert len(found) > 60


def test_an_empty_table_has_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_cells_are_added_up_alike_in_full_and_thin_tiles(monkeypatch):
    monkeypatch.setattr(collocations, "SIDE_BITS", 3)
    draw = np.random.default_rng(3)
    left, right = (draw.integers(0, 40, 5000) // draw.integers(1, 6, 5000) for _ in "ab")
    cell, count = collocations.add_up(collocations.cells(left, right), np.full(5000, 2))
    pairs = Counter(zip(left.tolist(), right.tolist()))
    assert dict(zip(zip(*(r.tolist() for r in collocations.ranks_of(cell))), count.tolist())) == {p: 2 * n for p, n in pairs.items()}

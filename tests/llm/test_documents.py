"""Quality rules, copies, near copies and mixing, against plain Python on small made-up rows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np

from lotflow.llm import exact_dedup, mixing, near_dup, quality
from lotflow.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t", "one", "a b c d e a b c d e f", "x\ny\nx\n\n \nx", "# $ % & z", "é " * 40, "w" * 5000, "A b c"]


def prose(seed, n, size=400):
    pick = random.Random(seed)
    return [f"w{pick.randrange(size)}" for _ in range(n)]


def test_text_statistics_match_a_plain_count(documents):
    texts = ODD_TEXTS + [" ".join(prose(i, 200, 6)) for i in range(4)] + ["\n".join(prose(9, 60, 8))]
    got = {r.doc_id: r for r in quality.text_statistics(documents(*enumerate(texts))).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = [tuple(words[j:j + 5]) for j in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {k for j, w in enumerate(windows) if often[w] > 1 for k in range(j, j + 5)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text


def test_learned_rules_separate_held_out_rows():
    draw = np.random.default_rng(1)
    x = draw.random((900, len(quality.FEATURES)))
    bad = (x[:, 2] > 0.7) | ((x[:, 3] > 0.6) & (x[:, 0] < 0.5))
    rules = quality.learn_rules(x[:600], bad[:600])
    hit = np.zeros(300, dtype=bool)
    for rule in rules:
        hit |= quality._covers(rule, x[600:])
    assert (hit == bad[600:]).mean() > 0.95
    assert quality.learn_rules(x, np.zeros(900, dtype=bool)) == []


def test_learned_rules_reject_the_same_rows_in_spark(spark, documents):
    # made-up documents: the bad ones are full of symbols or of very long words
    draw = random.Random(6)
    noise = lambda words, i: [w + "#$%" if i % 4 == 1 else w * 9 if i % 4 == 3 else w for w in words]
    rows = [(i, " ".join(noise(prose(i, 30 + draw.randrange(200), 4000), i))) for i in range(240)]
    docs = documents(*rows)
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(120)], "doc_id long, quality int, toxic int")
    rules = quality.fit_rules(docs, labels)
    assert rules
    judged = quality.text_statistics(docs).select("doc_id", quality.verdict(rules).alias("rule"), *[quality.feature(f).alias(f"_{f}") for f in quality.FEATURES]).collect()
    covered = [quality._covers(rule, np.array([r[2:] for r in judged], dtype=float)) for rule in rules]
    for at, r in enumerate(judged):
        assert r.rule == next((n for n, hit in enumerate(covered) if hit[at]), None)
    kept = {r.doc_id: r.kept for r in quality.judge(docs, labels).collect()}
    assert sum(kept[i] == (i % 2 == 0) for i in range(120, 240)) >= 118


def test_quality_filter_keeps_columns_and_survives_missing_labels(spark, documents):
    docs = documents((1, " ".join(prose(1, 50))), (2, "short"), (3, None))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [1]


def test_exact_copies(documents):
    rows = [(5, "a b"), (3, "ab"), (4, "a  b"), (9, "A b"), (7, None), (2, ""), (8, " "), (1, "a\tb "), (3, "ab"), (None, "ab")]
    rows += [(100 + i, "hot text") for i in range(200)]
    found = exact_dedup.exact_copies(documents(*rows)).collect()
    assert len(found) == len(rows)
    groups = {}
    for i, text in rows:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups.setdefault(hashlib.sha256(bare.encode()).hexdigest(), []).append((-len(text or ""), i is None, i or 0))
    for r in found:
        group = groups[r.text_sha256]
        assert (r.keep_id, r.group_size) == (min(group)[2], len(group))
    assert sum(r.kept for r in found) == len(groups)
    docs = documents(*rows)
    stay = exact_dedup.drop_exact_copies(docs)
    assert stay.columns == docs.columns and sorted(r.doc_id for r in stay.collect()) == [1, 8, 9, 100]


def test_near_copies_match_all_pairs(documents):
    rows, draw = [], random.Random(4)
    for base in range(6):
        words = prose(base, 120, 5000)
        for copy in range(6):
            own = list(words)
            for _ in range(copy):
                own[draw.randrange(len(own))] = f"new{draw.randrange(10**6)}"
            rows.append((len(rows), " ".join(own).upper() if copy == 1 else " ".join(own)))
    rows += [(700 + 2 * i + j, " ".join(f"s{i}x{k}" for k in range(7 + j))) for i in range(12) for j in (0, 1)]
    rows += [(900 + i, t) for i, t in enumerate([None, "", "one two", "One two", "one two three"])]
    sets = {}
    for i, text in rows:
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[j:j + 4]) for j in range(max(1, len(words) - 3))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dup.near_copies(documents(*rows), width=4).collect()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_near_copies_among_many_texts_of_one_form(documents):
    form, rows = [f"form{i}" for i in range(179)], []
    for pair in range(100):
        own = [f"p{pair}x{i}" for i in range(24)]
        rows += [(2 * pair, " ".join(form + own)), (2 * pair + 1, " ".join(form + own[:16] + [f"q{pair}x{i}" for i in range(8)]))]
    got = {r.doc_id: r.component_id for r in near_dup.near_copies(documents(*rows), width=4).collect()}
    assert got == {i: i - i % 2 for i in range(200)}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 130)} | {201: 200}


def test_mix_reaches_its_targets(documents):
    draw = random.Random(2)
    rows = [(i, " ".join(["w"] * draw.randrange(1, 60)), ["a", "b", "c", None][min(3, i % 7)]) for i in range(1200)]
    rows += [(5000, None, "a"), (5001, "w " * 3000, "b")]
    sized = mixing.sized_documents(documents(*rows)).cache()
    found = mixing.with_plan(sized, mixing.mix_plan(sized)).withColumn("copies", mixing.copies()).collect()
    taken, target = Counter(), {}
    for r in found:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert len(found) == len(rows) and abs(sum(target.values()) - sum(r.size for r in found)) < 1e-3
    for source in target:
        assert abs(taken[source] - target[source]) < 60
    docs = documents(*rows)
    mix = mixing.mix(docs)
    assert mix.columns == docs.columns and mix.count() == sum(r.copies for r in found)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mix_of_a_source_with_one_dominating_document(spark):
    sizes = [100, 100, 5000] + [100] * 8
    sized = spark.createDataFrame([(s, size, i << 31) for s in "ab" for i, size in enumerate(sizes)], "source string, size long, hash long")
    targets = spark.createDataFrame([("a", 6000, 4000.0), ("b", 6000, 2500.0)], "source string, source_size long, target double")
    taken = Counter()
    for r in mixing.with_plan(sized, mixing.source_thresholds(sized, targets)).withColumn("copies", mixing.copies()).collect():
        taken[r.source] += r.copies * r["size"]
    assert taken == {"a": 5200, "b": 1000}

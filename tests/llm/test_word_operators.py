"""Spelling variants, quality rules and ranked search against brute force, on rows made up here."""

import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from commodex.llm import lexical_search, quality_rules, spelling

ODD = ["", None, " \n ", "a", "É" * 3000, "x<y> y", "a \n\n b  c", "日本語 I'll 12!!", "naïve×façade çedille" * 2]
SCHEMA = "doc_id long, text string, score string, n long, lang string, source string"


def frame(spark, texts, source="web"):
    """``score`` and ``n`` clash with columns that operators add."""
    return spark.createDataFrame([(i, t, "x", 5, "en", source) for i, t in enumerate(texts)], SCHEMA)


def misspelt(word, draw):
    place, letter = draw.randrange(len(word)), draw.choice("abcdeé")
    return draw.choice([word[:place] + word[place + 1:], word[:place] + letter + word[place:],
                        word[:place] + letter + word[place + 1:]])


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def variants_by_brute_force(counts, dominance=10):
    rows = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(w, word)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= dominance * n else None
        rows[word] = [form, word, n, len(near), counts.get(form)]
    for word in rows:
        while form := rows[rows[word][1]][0]:
            rows[word][1] = form
    return {(word, *row) for word, row in rows.items()}


@pytest.mark.parametrize("frequent", [0, 16])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, frequent):
    monkeypatch.setattr(spelling, "FREQUENT", frequent)  # from 0 on, all grams of several words grow
    draw = random.Random(3)
    counts = {"aaaaaaa": 3, "aaaaaaaa": 50, "aaaaaaaaa": 600, "ab" * 400: 2, "ab" * 400 + "a": 2}
    for base in range(60):
        word = "".join(draw.choice("abcdeé") for _ in range(draw.randrange(7, 12)))
        counts[word] = draw.choice([2, 90, 2000])
        for _ in range(8):
            word = misspelt(word, draw)
            if len(word) >= 7:
                counts[word] = draw.choice([2, 9, 90])
    found = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = found.collect()
    assert {tuple(r) for r in rows} == variants_by_brute_force(counts) and len(rows) == len(counts)


def test_word_counts_follow_their_definition(spark):
    draw = random.Random(1)
    stock = ["".join(draw.choice("abcXYZé÷") for _ in range(draw.randrange(5, 11))) for _ in range(150)]
    texts = ODD + [" ".join(draw.choices(stock, k=80)) + "... NAÏVETÉ,naïvetÉ" for _ in range(40)]
    expected = Counter()
    for doc_id, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            drawn = crc32(f"{doc_id}:{run}".encode())
            expected[run[:drawn % len(run)] + run[drawn % len(run) + 1:] if drawn % 31 == 0 else run] += 1
    found = spelling.count_words(frame(spark, texts), noise=31).collect()
    assert {r.word: r.n for r in found} == {w: n for w, n in expected.items() if len(w) >= 7 and n >= 2}
    assert spelling.spelling_variants(spelling.count_words(frame(spark, []))).collect() == []
    with pytest.raises(ValueError):
        spelling.count_words(frame(spark, texts), min_length=4)


def counts_by_brute_force(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def plain_text(draw, count, letters="etaoinshrdlu"):
    return " ".join("".join(draw.choice(letters) for _ in range(draw.randrange(2, 9))) for _ in range(count))


def test_quality_rules_follow_each_source(spark):
    draw = random.Random(5)
    clean = [plain_text(draw, draw.randrange(30, 300)) for _ in range(300)]
    code = [t.replace(" ", " <*> ") for t in clean]  # symbols are usual in this source
    line = plain_text(draw, 30)
    junk = [clean[0].replace(" ", "$$$ "), clean[1].upper(), "\n".join([line] * 5), plain_text(draw, 19),
            "".join(c * 3 if c != " " else c for c in clean[2])]
    docs = frame(spark, clean + junk + ODD).union(frame(spark, code, "code")).union(
        spark.createDataFrame([(900, clean[3], None, None, None, None)], SCHEMA))
    rows = quality_rules.judge_quality(docs).collect()
    assert len(rows) == docs.count()
    texts = {(r.doc_id, r.source): r.text for r in docs.collect()}
    for row in rows:
        assert row[3:8] == counts_by_brute_force(texts[row.doc_id, row.source])
        assert row.base_failed == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
    kept = {(r.doc_id, r.source) for r in rows if r.kept}
    assert kept == {(i, s) for i in range(300) for s in ("web", "code")} | {(900, None)}
    assert quality_rules.judge_quality(frame(spark, [])).collect() == []


def ranks_by_brute_force(texts, items, most=20):
    def terms(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)

    docs = {i: Counter(terms(t)) for i, t in enumerate(texts)}
    total, length = sum(bool(d) for d in docs.values()), sum(sum(d.values()) for d in docs.values())
    holding = Counter(t for d in docs.values() for t in d)
    rows = set()
    for item_id, text in items:
        scores = []
        for doc_id, doc in docs.items():
            m = 75 + 25 * sum(doc.values()) * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * doc[t] // (1000 * doc[t] + 12 * m)) for t in terms(text) if doc[t])
            scores.append((-score, doc_id))
        rows |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:most], 1) if score}
    return rows


def test_ranked_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "LEAF", 4)
    monkeypatch.setattr(lexical_search, "BLOCK_POSTINGS", 3_000)
    draw = random.Random(8)
    stock = [plain_text(draw, 1) + str(i) for i in range(300)]
    topics = [draw.sample(stock, 40) for _ in range(8)]
    texts = ODD + [" ".join(draw.choices(draw.choice(topics), k=draw.randrange(1, 200))) for _ in range(500)]
    texts += texts[20:22] * 30
    items = [(i, " ".join(draw.choices(draw.choice(topics), k=draw.randrange(1, 30)))) for i in range(30)]
    items += [(30, None), (31, "unheard of"), (32, "日本語 Y"), (None, texts[20])]
    asked = spark.createDataFrame(items + items[:1], "item_id long, text string")
    expected = ranks_by_brute_force(texts, items)
    assert {tuple(r) for r in lexical_search.ranked_search(frame(spark, texts), asked).collect()} == expected
    monkeypatch.setattr(lexical_search, "PASS_BYTES", 2_000)
    rows = lexical_search.ranked_search(frame(spark, texts).repartition(3), asked).collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)


def test_ranked_search_of_empty_tables(spark):
    docs, items = frame(spark, ["some text"]), spark.createDataFrame([(1, "text")], "item_id long, text string")
    assert lexical_search.ranked_search(docs.limit(0), items).collect() == []
    assert lexical_search.ranked_search(docs, items.limit(0)).collect() == []


def test_tree_bounds_hide_no_document():
    draw = random.Random(2)
    rows = [sorted(draw.sample(range(50), draw.randrange(1, 20))) for _ in range(900)]
    terms, starts = np.concatenate(rows), np.append(0, np.cumsum([len(r) for r in rows]))
    values = np.array([draw.randrange(1, 900_000) for _ in terms])
    tree = lexical_search.BallTree(starts, terms, values, 50)
    assert len(tree.below) > 8
    for _ in range(20):
        own = np.array(sorted(draw.sample(range(50), 5)))
        query = np.zeros(50, np.int64)
        query[own] = [draw.randrange(1, 9_000) for _ in own]
        scores = np.add.reduceat(query[terms] * values, starts[:-1])
        best = np.lexsort((np.arange(900), -scores))[:7]
        found, given = tree.search(own, query[own], query, np.arange(900), 7, 1)
        assert found.tolist() == best.tolist() and given.tolist() == scores[best].tolist()

"""Repeated passages, phrases and rearranged texts against plain versions of their rules."""

import hashlib
import random
import re
from collections import Counter

import pytest

from stockpilot.llm.fill_in_middle import fill_in_middle, restored_text
from stockpilot.llm.phrases import collocations
from stockpilot.llm.repeated_passages import without_repeated_passages


def passages(size):
    """Texts that share passages, within and between them, plus odd ones."""
    rng = random.Random(11)
    words = [f"W{i}é" for i in range(3000)]
    shared = [rng.choices(words, k=size + n) for n in (0, 1, 7, 40)]
    rows = []
    for key in rng.sample(range(-40, 400), 60):
        parts = [rng.choices(words, k=rng.randint(0, 2 * size)) for _ in range(4)]
        parts[1:1] = rng.choices(shared, k=rng.randint(0, 2))
        parts += rng.choices(shared, k=rng.randint(0, 2))
        rows.append((key, rng.choice([" ", "\n", " \t "]).join(w for p in parts for w in p), "clash"))
    whole = " ".join(rng.choices(words, k=50))
    rows += [(1000, whole, None), (900, whole, None), (900, whole, None), (1001, whole.lower(), None), (1002, "", None), (1003, None, None)]
    return [*rows, (1004, "one two", None), (1005, "one two", None), (1006, "a " * 100_000, None)]


def left_over(rows, size):
    first, out = {}, {}
    texts = {key: (text or "").encode().split() for key, text, _ in rows}
    for key in sorted(texts):
        words, gone = texts[key], set()
        for at in range(len(words) - size + 1):
            if first.setdefault(tuple(words[at : at + size]), (key, at)) != (key, at):
                gone.update(range(at, at + size))
        out[key] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return out


def test_repeated_passages_match_a_plain_version(spark):
    rows = passages(8)
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(5)
    got = without_repeated_passages(docs, size=8).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: (r["n_words"], sum(s["end"] - s["start"] for s in r["removed"]), r["kept"]) for r in got} == left_over(rows, 8)
    for row in got:  # intervals are as long as they can be
        assert all(a["end"] < b["start"] for a, b in zip(row["removed"], row["removed"][1:], strict=False))


def test_repeated_passages_of_rows_without_a_key_and_of_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (5, "a b c d")], "doc_id long, text string")
    got = without_repeated_passages(docs, size=3).collect()
    assert sorted((str(r["doc_id"]), r["kept"]) for r in got) == [("5", "a b c d"), ("None", "a b c d"), ("None", "a b c d")]
    assert without_repeated_passages(docs.where("doc_id > 9")).count() == 0


def sentences():
    rng = random.Random(4)
    words = ["The", "of", "new", "york", "city", "é", "ÉT", "an", "x1", "old", "time", "in", "a", "while"]
    rows = []
    for i in range(150):
        text = ""
        for _ in range(rng.randint(0, 60)):
            text += rng.choice(["New York City", "once in a while", *words, *words]) + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "; ", " "])
        rows.append((rng.choice(["en", "fr", None, "und"]), text, i))
    return [*rows, ("en", None, 1), ("en", "", 1), ("de", "!?", 1), ("de", "solo", 1), ("fr", "of new " * 3000, 1)]


def phrases(rows, least, top, share):
    counts, totals = Counter(), Counter()
    for lang, text, _ in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 5):
                counts.update((lang or "und", *words[i : i + n]) for i in range(len(words) - n + 1))
    frequent = {k: a for k, a in counts.items() if a >= least and len(k) > 2}
    out = {}
    for (lang, *words), a in frequent.items():
        cuts = [(2000000 * a // (counts[lang, *words[:k]] + counts[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        inside = (f for (other, *long), f in frequent.items() if other == lang and len(long) > len(words) and f" {' '.join(words)} " in f" {' '.join(long)} ")
        if not any(100 * f >= share * a for f in inside):
            out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), counts[lang, *words[:k]], counts[lang, *words[k:]]))
    return {(lang, i + 1, p.decode(), -a, left, right, totals[lang], -s) for lang, rest in out.items() for i, (s, a, p, left, right) in enumerate(sorted(rest)[:top])}


@pytest.mark.parametrize(("least", "top", "share"), [(2, 10_000, 80), (30, 15, 80), (5, 40, 100)])
def test_phrases_match_a_plain_count(spark, least, top, share):
    rows = sentences()
    docs = spark.createDataFrame(rows, "lang string, text string, n int").repartition(3)
    assert {tuple(r) for r in collocations(docs, least=least, top=top, share=share).collect()} == phrases(rows, least, top, share)


def test_phrases_of_no_rows(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def rearranged(key, text):
    h = [int(hashlib.sha256(f"1:{key}".encode()).hexdigest()[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_rearranged_texts_and_their_restoration(spark):
    rng = random.Random(8)
    chars = ["a", "b", " ", "<", "P>", "S>", ">", "é", "ß", "語", "́", "🙂", "\n", "\x00"]
    rows = [(i, "".join(rng.choices(chars, k=rng.randint(0, 80))), "clash") for i in range(400)]
    rows += [(1000, None, None), (1001, "", None), (1002, "🙂" * 200_000, None), (7, rows[7][1], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string").repartition(3)
    got = fill_in_middle(docs).withColumn("restored", restored_text("output", "form")).collect()
    texts = {key: text or "" for key, text, _ in rows}
    assert len(got) == len(rows)
    for row in got:
        assert tuple(row)[1:6] == rearranged(row["doc_id"], texts[row["doc_id"]])
        assert row["restored"] == texts[row["doc_id"]]
    assert fill_in_middle(docs.where("doc_id < 0")).count() == 0
    assert fill_in_middle(docs.selectExpr("cast(null as long) doc_id", "text")).count() == len(rows)

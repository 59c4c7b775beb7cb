"""Toxicity, quality, passages, personal data and URL rules on texts made up here."""

import fnmatch
import itertools
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from stockpilot.llm import decontamination
from stockpilot.llm.decontamination import find_passages, without_passages
from stockpilot.llm.personal_data import find_personal_data, pattern_spans, sanitise
from stockpilot.llm.toxicity import held_out, score_toxicity, train_toxicity
from stockpilot.llm.url_rules import ALLOW, BLOCK, SITE_RULES, UrlRule, WildcardAutomaton, judge_urls
from stockpilot.llm.words import hashed_texts, text_bytes

RNG = random.Random(1)
WORDS = ["".join(RNG.choices("abcdefghijklmnoprstu", k=RNG.randint(2, 9))) for _ in range(500)]


def prose(n):
    return " ".join(RNG.choices(WORDS, k=n)).capitalize() + "."


def test_equal_words_have_equal_hashes():
    texts = [None, "", "a", "A  b\tc", "x" * 1_200_000 + " Tail tail", "é É"] + [f"w{i % 7} q{i}" for i in range(3000)]
    hashes, known = dict(hashed_texts(pa.array(texts))), {}
    for i, text in enumerate(texts):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
        assert len(words) == len(hashes[i])
        assert all(known.setdefault(w, h) == h for w, h in zip(words, hashes[i], strict=True))
    assert len(set(known.values())) == len(known)


def test_toxicity_on_held_out_texts(spark):
    insults = ["dolt", "oaf", "wretch", "fool"]  # made up as the tell-tale words of this test
    rows = []
    for i in range(900):
        toxic = int(i % 6 == 0)
        text = prose(40).split()
        for word in RNG.sample(insults, 2) if toxic else []:
            text.insert(RNG.randrange(40), word)
        rows.append((i, " ".join(text), toxic if i % 5 else None))
    table = spark.createDataFrame(rows + [(9001, None, None), (9002, "", 0)], "doc_id long, text string, toxic int")
    model = train_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    scored = score_toxicity(table, model).where(held_out("doc_id")).toPandas()
    truth = (scored.doc_id % 6 == 0) & (scored.doc_id < 900)
    assert ((scored.score >= 0.5) == truth).mean() > 0.97
    empty = score_toxicity(table.where("doc_id > 9000"), model).toPandas().score
    assert empty.nunique() == 1 and 0 <= empty[0] < 0.5
    untaught = train_toxicity(table, table.where("toxic = 0"))
    assert score_toxicity(table, untaught).agg({"score": "max"}).first()[0] == 0


def test_passages_are_found_where_they_stand(spark):
    items = [(i, prose(n)) for i, n in enumerate((3, 8, 20, 45, 45))] + [(90, None), (91, ""), (92, "!?")]
    changed = items[4][1].split()
    changed[-1] = "other"
    docs = [(i, f"{prose(30)} {text.upper().replace(' ', ', ')} {prose(30)}") for i, text in items[:5]]
    docs += [(50, prose(30) + " " + " ".join(changed)), (51, prose(300)), (52, None), (53, ""), (54, items[3][1]), (55, items[3][1][:60])]
    table = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = find_passages(table, bench, "doc_id", "text").collect()
    places = {(r[0], r[1]): (r[2], r[3]) for r in found}
    expected = {(i, i): (30, 30 + len(items[i][1].split())) for i in range(5)}
    assert places == expected | {(50, 4): places[50, 4], (54, 3): (0, 45)}
    clean = {r.doc_id for r in without_passages(table, bench).collect()}
    assert clean == {51, 52, 53, 55}
    assert find_passages(table, bench.where("item_id < 0"), "doc_id", "text").count() == 0


def test_edited_copies_of_repeated_items_are_found(spark, monkeypatch):
    text = " ".join(f"w{i}" for i in range(64))
    docs = spark.createDataFrame([(1, f"{prose(30)} {text.replace('w32', 'changed')} {prose(30)}"), (2, prose(200))], "doc_id long, text string")
    variants = [(100 + i, text.replace("w63", f"end{i}")) for i in range(4)]
    items = spark.createDataFrame([(i, text) for i in range(10)] + variants + [(200, prose(50))], "item_id long, text string")
    found = sorted(map(tuple, find_passages(docs, items, "doc_id", "text").collect()))
    once = find_passages(docs, items.where("item_id = 0"), "doc_id", "text").collect()
    assert [tuple(r)[:4] for r in once] == [(1, 0, 30, 94)] and abs(once[0].similarity - 55 / 65) < 1e-6
    assert {r[:2] for r in found} >= {(1, i) for i in range(10)} and {r[0] for r in found} == {1}
    monkeypatch.setattr(decontamination, "_ITEMS_AT_ONCE", 6)
    assert sorted(map(tuple, find_passages(docs, items, "doc_id", "text").collect())) == found


# The regular expressions that define each kind; addresses and numbers here are made up.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    valid = {
        "email": lambda m: True,
        "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
        "card": lambda m: 13 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m)),
        "phone": lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15,
    }
    return [(k, m.start(), m.end()) for k, (name, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text) if valid[name](m[0])]


def test_patterns_match_their_regular_expressions():
    rng = random.Random(2)
    pieces = ["a", "b_c", "@", ".", "%", "1", "255", "999", "+", " ", "-", "(", "4111 1111 1111 1111", "é", "x@y.z", "+49 30 123456", "10.0.0.1", "_q@r.st"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        assert pattern_spans(text) == plain_spans(text), text
    assert pattern_spans("a" * 300_000 + "9" * 300_000) == []


def test_revealing_words_are_found_and_removed(spark):
    rows = [(i, f"{prose(9)} Zyxwick {prose(1)} wrote from jo@mail.test {prose(9)}", "k") for i in range(6)]
    rows += [(100 + i, prose(80) + " wrote", "k") for i in range(200)] + [(500, None, "k"), (501, "", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, code string")
    found = find_personal_data(docs, "doc_id", "text")
    spans = {r.doc_id: [rows[r.doc_id][1][s.start : s.end] for s in r.spans] for r in found.where("doc_id < 6").collect()}
    assert all(s[0] == "jo@mail.test" and "Zyxwick" in s[1:] and "wrote" not in s for s in spans.values())
    assert found.where("doc_id >= 100 and size(spans) > 0").count() == 0 and found.count() == len(rows)
    clean = {r.doc_id: r.text for r in sanitise(docs, found, "doc_id", "text").collect()}
    assert "[email]" in clean[0] and "[term]" in clean[0] and "Zyxwick" not in clean[0] and clean[150] == rows[56][1] and clean[500] is None


def test_revealing_words_are_found_far_from_the_address_and_without_it(spark):
    # Letters made up for this test: the name stands in the greeting, the address at the end.
    rows = [(i, f"Dear ZYXWICK, {prose(60)} “Éloïse” {prose(60)} jo.zyxwick@mail.test") for i in range(6)]
    rows += [(10, f"{prose(40)} Zyxwick {prose(40)} zyxwick."), (11, f"{prose(5)} éloïse")]
    copied = f"{prose(9)} Copyword jo.zyxwick@mail.test"
    rows += [(20 + i, copied) for i in range(9)] + [(100 + i, f"Dear {prose(80)}") for i in range(300)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text")
    texts = dict(rows)
    terms = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans if s.kind == 4] for r in found.collect()}
    assert all(terms[i] == ["ZYXWICK", "Éloïse"] for i in range(6))
    assert terms[10] == ["Zyxwick", "zyxwick"] and terms[11] == ["éloïse"]
    assert not any(terms[i] for i in terms if i >= 20)


def test_a_long_list_of_addresses_is_revealed_too(spark):
    # Address lists made up for this test.
    listed = " ".join(f"u{i}@mail.test" for i in range(130))
    rows = [(i, f"Distribution Zyxwick {prose(3)} {listed}") for i in range(4)] + [(9, "Zyxwick")] + [(100 + i, prose(60)) for i in range(200)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text")
    assert [(s.kind, s.start, s.end) for s in found.where("doc_id = 9").first().spans] == [(4, 0, 7)]


def test_words_that_tell_of_some_address_match_a_plain_count(spark):
    # Texts and addresses made up for this test: each address stands in one text only.
    rng = random.Random(6)
    rows = [(i, f"{prose(20)} Reachme u{i}@mail.test {prose(20)}") for i in range(5)]
    rows += [(10 + i, f"{prose(9)} Callback {prose(3)} +49 30 12345{i}67 {prose(3)}") for i in range(5)]
    rows += [(20 + i, f"Rarely u0@mail.test {prose(9 + i)}") for i in range(2)] + [(30, "Callback " + prose(9)), (31, "Reachme")]
    rows += [(100 + i, " ".join(rng.choices(WORDS, k=90))) for i in range(200)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").collect()
    words = {key: set(re.findall("[a-z]{3,}", re.sub(r"\S+@\S+", " ", text.lower()))) for key, text in rows}
    held = {r.doc_id: {(s.kind, dict(rows)[r.doc_id][s.start : s.end]) for s in r.spans if s.kind < 4} for r in found}
    telling = set()
    for kind in range(4):
        holders = [key for key in words if any(k == kind for k, _ in held[key])]
        for word in set().union(*(words[key] for key in holders)) if holders else ():
            met = [key for key in holders if word in words[key]]
            share = len(met) / sum(word in w for w in words.values())
            if len({min(e for k, e in held[key] if k == kind) for key in met}) >= 3 and share >= 0.5 and math.log2(share / (len(holders) / len(rows))) >= 4:
                telling.add(word)
    terms = {dict(rows)[r.doc_id][s.start : s.end].lower() for r in found for s in r.spans if s.kind == 4}
    assert terms == telling and {"reachme", "callback"} <= terms


@pytest.mark.parametrize("text", ["", "abc", "a/b/c", "aXb", "ab" * 40 + "/end"])
def test_automaton_matches_globs(text):
    patterns = ["**", "a*", "*c", "a?c", "a?b", "**/end", "*b*", "ab" * 40 + "/end", "a**c", "x**"]
    data, offsets = text_bytes(pa.array([text]))
    hits = WildcardAutomaton(patterns).matches(data, offsets)[0]
    for pattern, hit in zip(patterns, hits, strict=True):
        as_regex = re.escape(pattern).replace(r"\*\*", ".*").replace(r"\*", "[^/]*").replace(r"\?", "[^/]")
        assert hit == bool(re.fullmatch(as_regex, text)), (pattern, fnmatch.translate(pattern))


def test_longest_site_rule_decides(spark):
    urls = {
        "http://a.net/": ("a.net", "/", "net/", BLOCK),
        "http://Example.NET/en/x?q#f": ("example.net", "/en/x", "example.net/en/", ALLOW),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "http://a.org/fr/../x.net/": ("a.org", "/fr/../x.net/", "org/fr/", ALLOW),
        "http://a.com/x.net/": ("a.com", "/x.net/", None, ALLOW),
        "http://a.net": ("a.net", "", None, ALLOW),
        "http://bad.com/": ("bad.com", "/", "bad", BLOCK),
        "a.net/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
        "http://é.net/ü": ("é.net", "/ü", "net/", BLOCK),
        "": ("", "", None, ALLOW),
        "http://" + "a" * 5000 + ".net/": ("a" * 5000 + ".net", "/", "net/", BLOCK),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    judged = judge_urls(pages, "page_id", "url", (*SITE_RULES, UrlRule("bad", "*bad*/**", BLOCK, 1))).collect()
    assert {r.page_id: tuple(r)[1:] for r in judged} == dict(enumerate(urls.values()))
    assert judge_urls(pages.where("page_id < 0"), "page_id", "url", SITE_RULES).count() == 0
    assert np.all([len(r) == 5 for r in judged])

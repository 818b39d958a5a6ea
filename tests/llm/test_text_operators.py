"""The text operators against brute force, on small made-up texts with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm import (
    decontamination,
    jobs,
    licence_texts,
    licenses,
    line_dedup,
    mixing,
    near_duplicates,
    personal_data,
    quality_model,
    quality_rules,
    quotes,
    repeated_spans,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ba", "ko", "mi", "tu", "re", "so") for b in ("lan", "der", "vik", "mos", "pel", "gra", "tin")]


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], SCHEMA).repartition(3)


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


ODD = [(1, None, "a"), (2, "", "a"), (3, "x", None), (3, "x", None), (None, "one two", "b"), (4, " \t\n", "b")]


def test_mix_meets_targets_and_caps(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, rng.randrange(1, 40)), rng.choice(["a", "b", "b", "b", "b", "c", None])) for i in range(800)]
    docs = documents(spark, rows + [(900, None, "a")])
    got = mixing.mix_report(docs).collect()
    assert len(got) == 801 and got and sorted(got, key=str) == sorted(mixing.mix_report(docs).collect(), key=str)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    weights = dict(zip(["a", "b", "c", None], [5, 2, 1, 5]))
    target, free = {}, set(weights)
    while True:  # plain water-filling
        rest = sum(sizes.values()) - sum(target.values())
        share = {s: rest * weights[s] / sum(weights[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 3 * sizes[s]}
        if not over:
            break
        target |= {s: 3 * sizes[s] for s in over}
        free -= over
    target |= share
    taken = Counter()
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source])
        assert r.taken <= 3 * r.size
        taken[r.source] += r.taken
    for source in sizes:
        assert taken[source] == pytest.approx(target[source], abs=40)
    mixed = mixing.mix(docs)
    assert mixed.count() == sum(r.repeats for r in got)


def test_mix_comes_near_its_target_despite_a_huge_document(spark):
    rows = [(0, "w " * 2000, "a"), *[(i, "w " * 5, "a") for i in range(1, 50)], *[(100 + i, "w " * 50, "b") for i in range(40)]]
    docs = documents(spark, rows).withColumns({"last": F.lit(1), "whole": F.lit("own")})
    got = mixing.mix_report(docs).collect()
    taken, target = sum(r.taken for r in got if r.source == "a"), next(r.target for r in got if r.source == "a")
    # The nearest that whole documents can come: the huge one once, all others three times.
    assert all(r.taken <= 3 * r.size for r in got) and target > 3000 and taken == 2000 + 3 * 49 * 5
    assert {(r["last"], r.whole) for r in mixing.mix(docs).collect()} == {(1, "own")}


def test_line_dedup_removes_what_a_site_repeats(spark):
    rng = random.Random(2)
    rows = [(i, f"Site menu\n{prose(rng, 30)}\n footer ", "busy") for i in range(40)]
    rows += [(100 + i, f"Site menu\n{prose(rng, 30)}\nfooter", "small") for i in range(5)]
    rows += [(150 + i, f"Site menu\n{prose(rng, 30)}", "two pages") for i in range(2)]
    rows += [(200 + i, "the same page\nin full", "copies") for i in range(30)] + [(300, None, "busy"), (301, "", None)]
    got = {r.doc_id: r for r in line_dedup.without_boilerplate(documents(spark, rows), F.col("source"), F.col("text")).collect()}
    for doc_id, text, source in rows:
        expected = text.split("\n")[1] if source in ("busy", "small") and text else text
        assert got[doc_id]._kept == expected
    assert got[0]._removed == 2 and got[0]._lines == 3 and got[300]._kept is None


def test_line_dedup_cuts_short_pages_but_not_copies(spark):
    menu = "\n".join(f"Menu entry {i}" for i in range(9))
    rows = [(i, f"{menu}\nown {i}", "shop") for i in range(6)] + [(10 + i, "a page\nprinted often", "shop") for i in range(20)]
    got = {r.doc_id: r._kept for r in line_dedup.without_boilerplate(documents(spark, rows), F.col("source"), F.col("text")).collect()}
    assert got == {i: f"own {i}" if i < 10 else text for i, text, _ in rows}


def test_html_lines_and_host(spark):
    page = "<html><head><title>t</title></head><body><!-- x --><nav><li>One</li></nav><p>Two <b>bold</b></p><script>no()</script></body>"
    row = spark.createDataFrame([("https://u@Www.Example.org:80/a", page), ("no url", None)], "u string, h string").select(
        line_dedup.host(F.col("u")), line_dedup.html_lines(F.col("h"))).collect()
    assert row[0][0] == "www.example.org" and row[0][1].split("\n") == ["", "One", "Two bold", ""][:len(row[0][1].split("\n"))]
    assert tuple(row[1]) == (None, None)


def test_quality_counts_match_plain_python(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice("ab c# d\n \t é".split(" ")) for _ in range(rng.randrange(0, 90))) for _ in range(150)]
    rows = list(enumerate([*texts, None, "", "one", "a b c a b c"]))
    got = {r.doc_id: r for r in quality_rules.judged(documents(spark, [(i, t, "s") for i, t in rows])).collect()}
    for i, text in rows:
        terms = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(terms, terms[1:], terms[2:]))
        often, marked = Counter(windows), set()
        for at, window in enumerate(windows):
            if often[window] > 1:
                marked |= {at, at + 1, at + 2}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(terms), sum(map(len, terms)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(marked))
        assert r.base_failed == (len(terms) < 50 or 2 * len(marked) > len(terms))
        assert not (r.base_failed and r.kept)


def test_quality_rules_keep_prose_and_reject_menus(spark):
    rng = random.Random(4)
    good = "\n".join(prose(rng, 12) + "." for _ in range(8))
    menu = "\n".join(" | ".join(WORDS[:12]) for _ in range(8)) + "\n" + prose(rng, 20) + "."
    got = {r.doc_id: r for r in quality_rules.judged(documents(spark, [(1, good + "\nAll rights reserved.", "s"), (2, menu, "s")])).collect()}
    assert got[1].kept and got[1].clean_text == good and not got[2].kept


def test_sentences_end_in_the_marks_of_their_script(spark):
    rng = random.Random(14)
    rows = [(i, "\n".join(" ".join(rng.choices(letters, k=3)) + f" {j}" * 8 + f" {rng.random()}" * 2 + end for j in range(8)), "s")
            for i, (letters, end) in enumerate([("कखग", "।"), ("بتث", "؟"), ("ابپ", "۔"), ("กขค", " กข"), ("abc", ""), ("abc", ".")])]
    got = {r.doc_id: r.clean_text == r.text for r in quality_rules.judged(documents(spark, rows)).collect()}
    assert got == {0: True, 1: True, 2: True, 3: True, 4: False, 5: True}


def _regex_spans(text):
    """The base kinds by their patterns alone."""
    out = []
    for kind, pattern in (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
                          ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")):
        for m in re.finditer(pattern, text):
            digits = re.sub(r"[^0-9]", "", m[0])
            valid = {"email": True, "ip": max(map(int, m[0].split("."))) < 256 if kind == "ip" else False,
                     "card": 12 <= len(digits) <= 19 and personal_data.luhn(digits or "0"), "phone": 9 <= len(digits) <= 15}
            if valid[kind]:
                out.append((m.start(), m.end(), kind))
    return sorted(out, key=lambda s: (s[0], personal_data.KINDS.index(s[2])))


def test_personal_data_equals_the_patterns():
    rng = random.Random(5)
    for _ in range(6000):  # made-up character soup
        text = "".join(rng.choice("0123456789001..@@+- a(b)é") for _ in range(rng.randrange(60)))
        assert [s for s in personal_data.spans(text) if s[2] in personal_data.BASE_KINDS] == _regex_spans(text), text
    # Made-up contact data.
    text = "See https://example.org/a?b=1, password: x9y8z7w6 and bo@mail.example.com"
    assert [text[a:b] for a, b, _ in personal_data.spans(text)] == ["https://example.org/a?b=1", "x9y8z7w6", "bo@mail.example.com"]


def test_identifiers_are_read_to_their_end():
    # Made-up accounts and secrets; the bank account has right check digits.
    long = "x1" * 60
    for text, found in [("IBAN: DE89 3704 0044 0532 0130 00 please", "DE89 3704 0044 0532 0130 00"), (f"API key: {long}.", long), ("Social Security 123-45-6789, see", "123-45-6789"),
                        ("Tax ID 98-7654321", "98-7654321"), ("iban DE00 3704 0044 0532", None), ("PASSWORD=abc123!", "abc123"), ("passwords matter", None)]:
        spans = [text[a:b] for a, b, kind in personal_data.spans(text) if kind == "account"]
        assert spans == ([found] if found else []), text


def test_leaks_are_found_with_edits(spark):
    rng = random.Random(6)
    items = [(i, prose(rng, 20)) for i in range(6)] + [(90, None), (91, "short")]
    edited = items[1][1][:40] + "#" + items[1][1][42:90] + "q" + items[1][1][90:]
    rows = [(1, f"{prose(rng, 50)} {items[0][1].upper()}! {prose(rng, 9)}", "s"), (2, f"{prose(rng, 5)} {edited}", "s"),
            (3, prose(rng, 80) + " short", "s"), (4, items[2][1][:60], "s"), *[(i or 0, t, s) for i, t, s in ODD]]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.with_leaks(documents(spark, rows), benchmark).select("doc_id", F.inline("_leaks")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 0), (2, 1), (3, 91)}
    assert decontamination.with_leaks(documents(spark, rows), benchmark.limit(0)).where("size(_leaks) > 0").isEmpty()


def test_search_equals_comparing_every_item_everywhere():
    rng = random.Random(16)
    items = [(rng.choice([None, *range(40)]), " ".join("".join(rng.choices("ab", k=rng.randrange(1, 7))) for _ in range(rng.randrange(1, 14)))) for _ in range(60)]
    search = decontamination.searcher(items)
    for _ in range(120):
        text = " ".join("".join(rng.choices("ab", k=rng.randrange(1, 7))) for _ in range(rng.randrange(30)))
        for _ in range(rng.randrange(3)):
            item = list(rng.choice(items)[1])
            for _ in range(rng.randrange(4)):
                item[rng.randrange(len(item))] = rng.choice("abc ")
            text = " ".join(f"{text} {''.join(item)}".split())
        expected = {}
        for item_id, item in items:
            masks = {c: sum(1 << i for i, p in enumerate(item) if p == c) for c in set(item)}
            if len(item) < decontamination.MIN_CHARS:
                edits = 0 if f" {item} " in f" {text} " else None
            else:
                edits = decontamination.nearest(item, masks, text)
            if edits is not None and edits <= len(item) // 20:
                expected[item_id] = min(edits, expected.get(item_id, edits))
        assert search(text) == expected


def test_short_items_and_items_without_an_id(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 40)  # several blocks
    benchmark = spark.createDataFrame([(None, "What is the capital of France?"), (2, "日本の首都はどこ"), (3, "The end"), (4, "!?"), (5, None)], "item_id long, text string")
    rows = [(1, "Q: what is the capital of france", "s"), (2, "問題は日本の首都はどこですか。", "s"), (3, "the endless story", "s"), (4, "It is the END.", "s"), (5, None, "s")]
    got = decontamination.with_leaks(documents(spark, rows), benchmark).collect()
    assert {r.doc_id: [x.item_id for x in r._leaks] for r in got} == {1: [None], 2: [2], 3: [], 4: [3], 5: []}


def test_nearest_equals_dynamic_programming():
    rng = random.Random(7)
    for _ in range(200):
        pattern, text = ("".join(rng.choice("abc") for _ in range(rng.randrange(1, n))) for n in (12, 30))
        row = [0] * (len(text) + 1)
        for i, p in enumerate(pattern, 1):
            new = [i]
            for j, t in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (p != t)))
            row = new
        masks = {c: sum(1 << i for i, p in enumerate(pattern) if p == c) for c in set(pattern)}
        assert decontamination.nearest(pattern, masks, text) == min(row)


def test_grades_hold_out(spark):
    rng = random.Random(8)

    def text(grade):
        marks = {0: "zubble", 1: "kram!!", 2: ""}[grade]
        return " ".join([*rng.choices(WORDS, k=30), marks, *rng.choices(WORDS, k=30)])

    rows = [(i, text(i % 3), "s") for i in range(900)]
    ratings = spark.createDataFrame([(i, i % 3) for i in range(600)] + [(None, 1), (5000, 2), (1, None)], "doc_id long, grade int")
    got = quality_model.graded(documents(spark, [*rows, (2000, None, "s")]), ratings).collect()
    held = [r for r in got if 600 <= r.doc_id < 900]
    assert np.mean([r._selected == (r.doc_id % 3 == 2) for r in held]) > 0.95
    assert all(r._tails[0] >= r._tails[1] for r in got) and len(got) == 901
    assert quality_model.graded(documents(spark, rows[:3]), ratings.limit(0)).count() == 3


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(9)
    rows = []
    for _ in range(25):
        terms = prose(rng, 120).split()
        for _ in range(rng.randrange(1, 5)):
            copy = terms[:]
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.randrange(999))
            rows.append((len(rows), " ".join(copy), "s"))
    rows += [(len(rows), rows[0][1], "s"), (500, None, "s"), (501, "", "s"), (502, "two words", "s")]
    docs = documents(spark, rows)
    rare = near_duplicates.rarity(docs)
    sets = {i: near_duplicates.weighted(t, rare) for i, t, _ in rows if t}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and near_duplicates.similarity(sets[i], sets[j]) >= 0.8:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r.doc_id: r._class for r in near_duplicates.with_classes(docs).collect()}
    assert got == {**group, 500: None, 501: None}
    kept = near_duplicates.without_near_duplicates(docs.union(docs.where("doc_id = 3"))).select("doc_id").collect()
    assert sorted(r.doc_id for r in kept) == sorted({*group.values(), 500, 501})


def test_near_duplicates_are_found_in_large_buckets(spark):
    rng = random.Random(12)
    passage, rows = prose(rng, 200), []
    for i in range(500):  # texts that are like each other, but not enough; each of the last 40 has a partner
        own = prose(rng, 16).split()
        rows.append((i, f"{passage} {' '.join(own)}", "s"))
        if i >= 460:
            rows.append((1000 + i, f"{passage} {' '.join(own[:-11])} {prose(rng, 11)}", "s"))
    got = {r.doc_id: r._class for r in near_duplicates.with_classes(documents(spark, rows)).collect()}
    assert sum(got[1000 + i] == i for i in range(460, 500)) >= 38
    assert all(got[i] == i for i in range(500))


def test_one_document_stays_where_ids_are_missing_or_shared(spark):
    one, two = prose(random.Random(3), 80), prose(random.Random(4), 80)
    rows = [(None, one, "s"), (None, one, "s"), (None, two, "s"), (7, two, "s"), (7, two + " more", "s"), (None, "", "s")]
    kept = near_duplicates.without_near_duplicates(documents(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.text[:20]) for r in kept) == sorted([(0, one[:20]), (7, two[:20]), (0, "")])


@pytest.mark.parametrize("most", [50_000, 2])
def test_repeated_spans_equal_brute_force(spark, most):
    rng = random.Random(10)
    parts = ["".join(rng.choice("abcdé ") for _ in range(n)) for n in (150, 199, 200, 201, 260, 700)]
    texts = [None, "", "a" * 450, "ab" * 250]
    for _ in range(40):
        text = ""
        for _ in range(rng.randrange(1, 4)):
            part, at = rng.choice(parts), rng.randrange(150)
            text += (part[:at] + "X" + part[at + 1:] if rng.random() < 0.4 else part) + "".join(rng.choice("xyz") for _ in range(rng.randrange(50)))
        texts.append(text)
    raw = [(t or "").encode() for t in [*texts, texts[9]]]
    often = Counter(b[i: i + 200] for b in raw for i in range(len(b) - 199))
    docs = documents(spark, [(i, t, "s") for i, t in enumerate([*texts, texts[9]])])
    got = {r.doc_id: r for r in repeated_spans.without_repeated_spans(docs, most).collect()}
    for i, b in enumerate(raw):
        covered = bytearray(len(b))
        for at in range(len(b) - 199):
            if often[b[at: at + 200]] > 1:
                covered[at: at + 200] = b"\1" * 200
        assert (got[i].n_removed, got[i].n_spans) == (sum(covered), sum(1 for s in bytes(covered).split(b"\0") if s))
        assert bytes(got[i].kept) == bytes(x for x, c in zip(b, covered) if not c)


def test_replies_are_linked_by_quotes(spark):
    # Invented messages.
    rows = [("m1", "c", 1, "Where do we meet tomorrow?"), ("m2", "c", 2, "At the old mill.\nAnn wrote:\n> Where do we meet tomorrow?"),
            ("m3", "c", 3, "Too far for me.\n> At the old mill.\n>> Where do we meet tomorrow?"),
            ("m4", "c", 4, "I agree\n> A message that is missing.\n> > At the old mill."), ("m5", "d", 5, "> Where do we meet tomorrow?"),
            ("m5", "d", 5, "> Where do we meet tomorrow?"), ("m6", None, 6, None), (None, "c", 7, "lost")]
    got = {r.message_id: r for r in quotes.linked(spark.createDataFrame(rows, "message_id string, channel string, sent long, text string")).collect()}
    assert {k: (r._conversation, r._parent, r._depth) for k, r in got.items()} == {
        "m1": ("m1", None, 0), "m2": ("m1", "m1", 1), "m3": ("m1", "m2", 2), "m4": ("m1", "m2", 2), "m5": ("m5", None, 0), "m6": ("m6", None, 0)}
    assert got["m2"]._own == "At the old mill." and got["m5"]._own == ""


def _quoted_parent(message, earlier):
    """The parent by the rules, among ``earlier`` messages of the channel: (sent, id, levels)."""
    levels = quotes.passages(message)[1]
    for level in range(1, len(levels)):
        for whole in (levels[level:], levels[level:level + 1]):
            found = [(sent, i) for sent, i, other in earlier if whole[0] and other[0] and other[:len(whole)] == whole]
            if found:
                return max(found)[1]
        latest = [max(((sent, i) for sent, i, other in earlier if line in other[0]), default=None) for line in levels[level]]
        if votes := Counter(x for x in latest if x):
            return max(votes, key=lambda x: (votes[x], x))[1]
    return None


def test_parents_equal_a_search_through_all_earlier_messages(spark):
    rng = random.Random(15)  # invented threads, in which many messages say the same
    rows, texts = [], []
    for i in range(400):
        own = "\n".join(rng.choice(["Yes.", "No.", "Thanks.", f"Note {rng.randrange(60)}", "see below"]) for _ in range(rng.randrange(1, 4)))
        if texts and rng.random() < 0.8:
            lines = ["Ann wrote:", *["> " + x for x in rng.choice(texts[-40:]).split("\n")]]
            own += "\n" + "\n".join(lines[:rng.choice([2, 3, 99])])
        texts.append(own)
        rows.append((f"m{i:03}", i % 2, i, own))
    got = {r.message_id: r._parent for r in quotes.linked(spark.createDataFrame(rows, "message_id string, channel int, sent long, text string")).collect()}
    read = [(channel, sent, i, quotes.passages(text)[1]) for i, channel, sent, text in rows]
    assert got == {i: _quoted_parent(text, [r[1:] for r in read if r[0] == channel and r[1] < sent]) for i, channel, sent, text in rows}
    assert quotes.linked(spark.createDataFrame([], "message_id string, channel int, sent long, text string")).isEmpty()


def test_licences_are_found_and_inherited(spark):
    rows = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c.py", "code"), (3, "a/b/x/LICENSE.txt", licence_texts.TEXTS["Apache-2.0"][1]),
            (4, "a/b/x/y/z.py", None), (5, "a/b/own.py", "text\nThis work is licensed under the GNU General Public License, version 3.\ntext"),
            (6, "other/f", "the licensed driver drove on and on through the night"), (7, None, "")]
    got = {r.doc_id: r for r in licenses.with_licences(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert {i: (r._licence, r._from) for i, r in got.items()} == {
        1: ("MIT", "text"), 2: ("MIT", "a"), 3: ("Apache-2.0", "text"), 4: ("Apache-2.0", "a/b/x"), 5: ("GPL-3.0", "text"), 6: (None, None), 7: (None, None)}


def test_versions_and_variants_of_licences(spark):
    text = licence_texts.TEXTS
    rows = []
    for i, (name, texts) in enumerate(sorted(text.items())):  # as comments, wrapped, with invented code around them
        for standard in texts:
            words, lines = standard.split(), []
            while words:
                lines.append(" * " + " ".join(words[:11]))
                words = words[11:]
            rows.append((i, name, "/*\n * Copyright (c) 2020 Ann Example. All rights reserved.\n *\n" + "\n".join(lines) + "\n */\nint main() { return 0; }\n" * 5))
    rows += [(99, licence_texts.PROPRIETARY, "Copyright Example Inc. All rights reserved."), (100, None, "The licence of the driver had run out long ago.")]
    files = spark.createDataFrame(rows, "up long, path string, text string")
    got = licenses.with_licences(files).collect()
    assert len(got) == len(rows) and [(r.path, r._licence) for r in got if r.path != r._licence] == []
    assert licenses.with_licences(files.limit(0)).isEmpty()


OVER_DOCUMENTS = [jobs.source_mix, jobs.benchmark_leaks, jobs.document_grades, jobs.document_quality_rules,
                  jobs.repeated_span_removal, jobs.document_personal_data, jobs.near_duplicate_classes]


@pytest.mark.parametrize("kind", ["odd rows", "empty"])
def test_jobs_take_odd_and_empty_tables(spark, tmp_path, kind):
    rows = ODD if kind == "odd rows" else []
    documents(spark, [*rows, (9, "word " * 40_000, "a")][: 99 * bool(rows)]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for job in OVER_DOCUMENTS:
        count = job(spark, str(tmp_path)).count()
        assert count == (0 if job is jobs.benchmark_leaks or not rows else len(rows) + 1), job.__name__

"""Quality rules, site quality, line dedup and license notices against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from quarry.llm.licenses import NOTICES, bands_needed, license_notices
from quarry.llm.lines import drop_boilerplate
from quarry.llm.quality import document_quality
from quarry.llm.rules import adaptive_quality, document_measures

SCHEMA = "doc_id long, text string, lang string, source string, hash string, id long"

# Texts made up to reach the corners of the definitions.
TEXTS = [
    None,
    "",
    " \t\n\r ",
    "one",
    "a b c d e a b c d e",
    "x x x x x x x x x x x x",
    "a b c d\x0be f g\x0ch i j k\n\na b c d\n a b c d\na b c d",
    "über älter Größe #*$ %& |<> über älter Größe #*$ %& end",
    "no break and wide blanks stay in words here",
    "w " * 3000 + " ".join(str(i) for i in range(9000)),
]


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def documents(spark, texts, source="s", lang="en"):
    return spark.createDataFrame([(i, t, lang, source, "x", 7) for i, t in enumerate(texts)], SCHEMA)


def test_measures_match_plain_python(spark):
    rows = document_measures(documents(spark, TEXTS)).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r.id: tuple(r[n] for n in names) for r in rows} == {i: plain_measures(t) for i, t in enumerate(TEXTS)}


def test_cutoffs_follow_the_group(spark):
    plain = [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(120)]
    marked = [" ".join(f"w{i}#{j}" for j in range(40)) for i in range(120)]
    odd = " ".join(f"#{j}#" for j in range(40))
    both = documents(spark, [*plain, odd], "plain").union(
        documents(spark, [*marked, marked[0]], "marked").withColumn("doc_id", F.col("doc_id") + 1000)
    )
    dropped = [r.doc_id for r in adaptive_quality(both).where("NOT kept").collect()]
    assert dropped == [120]


def test_short_and_repetitive_texts_fail_and_empty_tables_pass(spark):
    docs = documents(spark, TEXTS, source=None)
    rows = {r.doc_id: r for r in adaptive_quality(docs).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        n, _, _, _, repeated = plain_measures(text)
        assert rows[i].base_failed == (n < 10 or 100 * repeated > 20 * n)
        assert not (rows[i].kept and rows[i].base_failed)
    assert adaptive_quality(docs.limit(0)).count() == 0


def test_boilerplate_goes_and_copied_pages_stay(spark):
    pages = [f"menu\nstory {i}\n\nend of {i}" for i in range(40)]
    copies = ["the same page\nover and over"] * 60
    docs = documents(spark, [*pages, *copies, None, "", "menu"], "a").union(documents(spark, ["menu\nother"], "b"))
    docs = docs.union(documents(spark, ["menu\nno host"], None))
    out = drop_boilerplate(docs)
    assert out.columns == docs.columns
    texts = Counter(r.text for r in out.collect())
    assert texts == Counter([*(f"story {i}\n\nend of {i}" for i in range(40)), *copies, None, "", "", "menu\nother", "menu\nno host"])
    assert drop_boilerplate(docs.limit(0)).count() == 0


def test_long_passages_go_from_few_pages_of_a_large_site(spark):
    # Texts made up for the test: 20 of 4,000 pages hold a passage, and 30 are copies of one page with a line changed in each.
    passage = " ".join(f"term{i}" for i in range(55))
    own = [f"story {i} has words of its own\nand it ends with number {i} here, after a second line that no other page has" for i in range(4000)]
    edited = ["\n".join(f"line {k} of the copied page" + f" as of day {i}" * (k == i % 10) for k in range(10)) for i in range(30)]
    pages = [f"{text} {text}\n{text} {text} {text}\n{passage}" if i % 200 == 0 else text for i, text in enumerate(own)]
    texts = Counter(r.text for r in drop_boilerplate(documents(spark, [*pages, *edited], "a")).collect())
    assert texts == Counter([*(page.removesuffix(f"\n{passage}") for page in pages), *edited])


def test_quotations_stay_and_shared_passages_go(spark):
    # Texts made up for the test: a quotation stands on 3 of 5,000 pages, and a passage on 50 of them.
    quotation = "as somebody once wrote, this line is worth quoting in full whenever the talk turns to lines worth quoting"
    passage = " ".join(f"term{i}" for i in range(55))
    own = [f"page {i} tells a story\nof its own, number {i}, which is longer than all that it quotes from others {'and on ' * 60}" for i in range(5000)]
    pages = [text + f"\n{quotation}" * (i % 2000 == 7) + f"\n {passage}\t" * (i % 100 == 3) for i, text in enumerate(own)]
    texts = Counter(r.text for r in drop_boilerplate(documents(spark, pages, "a")).collect())
    assert texts == Counter(page.removesuffix(f"\n {passage}\t") for page in pages)


def plain_boilerplate(rows):
    """Texts without boilerplate, for rows of (host, text)."""
    pages, bare = {}, lambda line: line.strip(" \t\x0b\x0c\r")
    for host, text in rows:
        if host is not None and text is not None:
            pages.setdefault(host, set()).add(text)

    def frequent(host, texts):
        counts = Counter(line for text in texts for line in {bare(x) for x in text.split("\n")} - {""})
        return {x for x, n in counts.items() if n >= 3 and n > len(pages[host]) * max(0.001, 0.05 / len(x))}

    gone = {}
    for host, texts in pages.items():
        first = frequent(host, texts)
        mostly_own = [t for t in texts if 2 * sum(map(len, {bare(x) for x in t.split("\n")} & first)) < len(t)]
        gone[host] = first & frequent(host, mostly_own)
    return [text if text is None or host is None else "\n".join(x for x in text.split("\n") if bare(x) not in gone[host]) for host, text in rows]


def test_boilerplate_matches_plain_python(spark):
    draw = random.Random(3)
    shared = ["menu", "© all rights", " home\t", "a longer line that some pages have in common", "", "  "]
    rows = []
    for i in range(600):
        lines = draw.choices(shared, weights=[9, 3, 3, 1, 3, 1], k=draw.randrange(4)) + [f"own words of {draw.randrange(400)} " * draw.randrange(6)]
        draw.shuffle(lines)
        rows.append((draw.choice(["a", "a", "b", "tiny", None]), "\n".join(lines)))
    rows += [("tiny", None), ("alone", "menu"), ("a", "")]
    docs = spark.createDataFrame([(i, text, "en", host, "x", 7) for i, (host, text) in enumerate(rows)], SCHEMA)
    got = {r.doc_id: r.text for r in drop_boilerplate(docs).collect()}
    assert [got[i] for i in range(len(rows))] == plain_boilerplate(rows)


def test_each_notice_is_found_wherever_it_stands(spark):
    # Filler words made up so that no template holds them.
    cases = [(name, before) for name in NOTICES for before in range(0, 40, 3)]
    docs = documents(spark, [" ".join([f"f{i}" for i in range(before)] + [NOTICES[name], "g1 g2."]) for name, before in cases])
    found = {(r.doc_id, r.license): r.containment for r in license_notices(docs).collect()}
    assert [found.get((i, name)) for i, (name, _) in enumerate(cases)] == [1.0] * len(cases)


def test_other_wordings_and_versions_are_told_apart(spark):
    wordings = {
        "Licensed under the MIT License": "MIT",
        "Licensed under the Apache License 2.0": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "distributed under the terms of the GNU Lesser General Public License v2.1": "LGPL-2.1",
        "released under the GNU Affero General Public License version 3": "AGPL-3.0",
        "available under the ISC License": "ISC",
        "under a Creative Commons Attribution-ShareAlike 3.0 Unported License": "CC-BY-SA-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "CC0 1.0 Universal": "CC0-1.0",
    }
    found = license_notices(documents(spark, list(wordings))).collect()
    assert {(r.doc_id, r.license.split(" ")[0]) for r in found} == set(enumerate(wordings.values()))


def test_texts_without_notices(spark):
    docs = documents(spark, [None, "", "license", "the license of this work is not known to us and we ask for help"])
    assert license_notices(docs).count() == 0
    assert license_notices(docs.limit(0)).count() == 0


def test_bands_miss_rarely():
    for shortest, window in ((5, 16), (9, 32), (17, 64)):
        held = -(-(shortest - 2) * 8 // 10)
        similarity = held / (window - 2 + shortest - 2 - held)
        assert (1 - similarity) ** bands_needed(shortest, window) <= 0.001


def test_site_record_tips_the_scale(spark):
    good = [f"This is a calm sentence number {i}, with a few more words in it." for i in range(60)]
    bad = [f"BUY### NOW!!! {i} $$$ WIN$$$ !!! ### |||" for i in range(60)]
    docs = documents(spark, [*good, None], "fine").union(documents(spark, bad, "spam").withColumn("doc_id", F.col("doc_id") + 100))
    labels = docs.select("doc_id", (F.col("source") == "fine").cast("int").alias("quality")).where("doc_id % 2 = 0 AND text IS NOT NULL")
    rows = {r.doc_id: r for r in document_quality(docs, labels).collect()}
    assert len(rows) == 121
    assert all(rows[i].kept for i in range(60)) and not any(rows[100 + i].kept for i in range(60))
    assert rows[1].site_rate > 0.8 > 0.2 > rows[101].site_rate
    assert all(r.kept for r in document_quality(docs, labels.limit(0)).collect())
    assert document_quality(docs.limit(0), labels).count() == 0

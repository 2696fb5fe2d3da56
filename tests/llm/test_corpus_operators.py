"""Corpus operators against brute-force versions on small rows, odd ones included."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from carads.llm import near_dedup
from carads.llm.components import connected_components
from carads.llm.decision_lists import apply_quality_rules, learn_rules, text_statistics
from carads.llm.exact_dedup import drop_copies, mark_copies
from carads.llm.html_text import extract_text, main_text
from carads.llm.mixing import mix_sources, source_targets
from carads.llm.near_dedup import near_duplicates
from carads.llm.packing import balance, pack_documents
from carads.llm.repeated_passages import remove_repeats
from carads.llm.revisits import canonical_url, resolve_revisits, with_payload
from carads.llm.sharding import assign_shards, jump_shard
from carads.llm.site_quality import classify
from carads.llm.word_tokens import WordTokens

SCHEMA = "doc_id long, text string, source string, lang string, kept string, id long, size string, hash string, row string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rnd, n):
    return " ".join(rnd.choice("river stone cloud window garden paper light summer train music".split()) + str(rnd.randrange(400)) for _ in range(n))


def table(spark, rows):
    """Rows of (doc_id, text, source) with columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, s, "en", "x", 7, "y", "z", "r") for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(5)
    base = prose(rnd, 300)
    out = [(1, None, None), (2, "", "a"), (3, " \n\t ", "b"), (4, "one", "a"), (5, "one", None), (6, prose(rnd, 30_000), "a")]
    out += [(10 + i, base, "hot") for i in range(20)]
    for i in range(20):  # near copies
        copy = base.split(" ")
        for _ in range(i % 7):
            copy[rnd.randrange(300)] = "changed"
        out.append((50 + i, " ".join(copy), "hot"))
    out += [(100 + i, prose(rnd, rnd.randrange(1, 200)), rnd.choice("abc")) for i in range(60)]
    return out + [(4, "one", "a"), (None, "no identifier", "a"), (None, base, "hot")]


def test_components_are_those_of_union_find(spark):
    rnd = random.Random(1)
    links = [(rnd.randrange(200), rnd.randrange(200)) for _ in range(120)] + [(i, i + 1) for i in range(300, 360)] + [(None, 3), (5, 5)]
    parent = list(range(400))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None:
            parent[max(find(a), find(b))] = min(find(a), find(b))
    named = {x for a, b in links if a is not None and a != b for x in (a, b)}
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted((r.id, r.component) for r in got) == sorted((x, find(x)) for x in named)


@pytest.mark.parametrize("limits", [{}, {"task_node": 5, "task_shingles": 900}])
def test_near_duplicates_equal_all_pairs(spark, rows, limits):
    """Also with limits so small that nodes and groups are dealt over tasks."""
    def shingles(text):
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return frozenset(tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))) if w else frozenset()

    got = near_duplicates(table(spark, rows), words=4, **limits).collect()
    sets = {i: shingles(t) for i, t, _ in rows if i is not None}
    group = {i: i for i in sets}
    for _ in range(len(sets)):
        before = dict(group)
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
        if group == before:
            break
    want = Counter((i, len(shingles(t)), group.get(i), i is None or group[i] == i) for i, t, _ in rows)
    assert Counter((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got) == want


def test_shared_templates_take_linear_work(spark, monkeypatch):
    """Four times the documents on one template send some four times the texts, not sixteen; true pairs among them are found."""
    sent = []

    def counted(rows, *rest):
        sent.append(rows.count())
        return compared(rows, *rest)

    compared = near_dedup._compared
    monkeypatch.setattr(near_dedup, "_compared", counted)
    totals = []
    for n in (300, 1200):
        rnd = random.Random(n)
        template = prose(rnd, 140)
        rows = [(i, template + " " + prose(rnd, 60), "a") for i in range(n)]
        rows += [(n + i, rows[i * 7][1] + " one more", "a") for i in range(20)]
        sent.clear()
        got = {r.doc_id: r.component_id for r in near_duplicates(table(spark, rows), task_shingles=15_000).collect()}
        assert got == {i: i for i in range(n)} | {n + i: i * 7 for i in range(20)}
        totals.append(sum(sent))
    assert totals[1] < 5 * totals[0]


@pytest.mark.parametrize("largest", [False, True])
def test_exact_copies(spark, rows, largest):
    by = defaultdict(list)
    for i, t, _ in rows:
        by[t or ""].append(i)
    keeper = {t: (max if largest else min)((i for i in ids if i is not None), default=None) for t, ids in by.items()}
    got = mark_copies(table(spark, rows), largest).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == Counter((i, keeper[t or ""], len(by[t or ""])) for i, t, _ in rows)
    assert sorted(r.keep_id or -1 for r in got if r.kept) == sorted(i or -1 for i in keeper.values())
    stay = drop_copies(table(spark, rows), largest)
    assert stay.columns == table(spark, rows).columns
    assert sorted((r.text or "", r.doc_id or -1) for r in stay.collect()) == sorted((t, i or -1) for t, i in keeper.items())


def test_shards(spark, rows):
    got = assign_shards(table(spark, rows), 5).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(
        (i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    for shard in range(5):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 5) for r in got)


def test_jump_shards_are_even_and_move_little():
    keys = np.random.default_rng(0).integers(0, 2**63, 40_000).astype(np.uint64)
    before, after = jump_shard(keys, 24), jump_shard(keys, 25)
    assert np.bincount(before, minlength=24).min() > 1400 and set(after[before != after]) == {24}
    assert abs((before != after).mean() - 1 / 25) < 0.01


@pytest.mark.parametrize("fan_in", [50_000, 9])
def test_mix_meets_targets(spark, fan_in):
    rnd = random.Random(3)
    docs = [(i, prose(rnd, rnd.randrange(0, 60)), "hot" if i % 3 == 0 else rnd.choice(["a", "b", None])) for i in range(900)]
    got = mix_sources(table(spark, docs), fan_in=fan_in).collect()
    assert Counter((r.doc_id, r.size) for r in got) == Counter((i, len(words(t))) for i, t, _ in docs)
    taken, target = Counter(), {}
    for r in got:
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 3
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)
    again = mix_sources(table(spark, docs).repartition(7), fan_in=fan_in).collect()
    assert {(r.doc_id, r.copies) for r in got} == {(r.doc_id, r.copies) for r in again}


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 20), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(sizes).collect()}
    assert got == {"a": 940.0, "b": 30.0, "c": 60.0, None: 0.0}


def test_balance_keeps_all_items_and_is_near_equal():
    rnd = random.Random(2)
    sizes = [rnd.randrange(1, 500) for _ in range(400)] + [700] * 3
    found = balance(sizes, 16)
    loads = [sum(sizes[i] for i in window) for window in found]
    assert sorted(i for window in found for i in window) == list(range(len(sizes))) and max(loads) - min(loads) <= 5
    assert balance([], 3) == []


def test_word_tokens_equal_the_tokenizer():
    tokens = WordTokens(TOKENIZER)
    # Made-up texts: control characters, markers inside text, other scripts, odd spaces.
    texts = ["", "It's 12.5% of *** l'été!", "a\0b c\x01", "<|endoftext|> x", "ΣΑΣ İs", "日本 語", "a\xa0b\tc\r\nd  e", "é ́x", prose(random.Random(1), 500)]
    for text in texts:
        assert tokens.encode([text])[0].tolist() == tokens.tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_is_an_exact_round_trip(spark, rows):
    tokens = WordTokens(TOKENIZER)
    got = pack_documents(table(spark, rows).coalesce(1), TOKENIZER, capacity=512, block=20).collect()
    want = Counter((i, bytes(np.append(tokens.encode([t or ""])[0], 2).astype("<u4"))) for i, t, _ in rows)
    pieces, found = sorted(got, key=lambda r: (r.doc_id or -1, r.sequence_id, r.offset)), Counter()
    by_doc = defaultdict(lambda: defaultdict(list))
    for r in pieces:
        assert r.length * 4 == len(r.tokens)
        by_doc[r.doc_id, r.doc_tokens][r.start].append(bytes(r.tokens))
    for (doc, _), starts in by_doc.items():
        for copy in range(len(starts[0])):
            found[doc, b"".join(starts[s][copy] for s in sorted(starts))] += 1
    assert found == want
    ends = defaultdict(int)
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 512 and sum(ends.values()) > 0.95 * 512 * len(ends)


def test_text_statistics(spark):
    docs = [(1, "a b c a b c #x\nsame line\nsame line\n\n\nÉté & co! $5"), (2, None), (3, "  "), (4, "a a a a")]
    for r in text_statistics(spark.createDataFrame(docs, "doc_id long, text string")).collect():
        text = dict(docs)[r.doc_id]
        w = words(text)
        threes = Counter(zip(w, w[1:], w[2:]))
        repeated = {i + j for i, g in enumerate(zip(w, w[1:], w[2:])) if threes[g] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert (r.n_dup_lines, r.n_symbols) == (len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text or "")))


def labelled(spark, n=400):
    """Made-up documents: a quarter are full of signs (bad), some insult the reader (toxic)."""
    rnd = random.Random(9)
    docs, labels = [], []
    for i in range(n):
        text = prose(rnd, 80)
        if i % 4 == 0:
            text = text.replace(" ", "### ")
        elif i % 10 == 1:
            text += " you idiot"
        docs.append((i, text, "abc"[i % 3]))
        labels.append((i, int(i % 4 != 0), int(i % 10 == 1 and i % 4 != 0)))
    return table(spark, docs), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_rules_hold_on_unseen_documents(spark):
    docs, labels = labelled(spark)
    got = {r.doc_id: r for r in apply_quality_rules(docs, labels.filter("doc_id < 200")).collect()}
    assert all(got[i].kept == (i % 4 != 0) and not got[i].base_failed for i in range(200, 400))
    assert all(r.kept for r in apply_quality_rules(docs, labels.limit(0)).collect())


def test_no_rule_without_bad_rows(spark):
    docs, labels = labelled(spark, 60)
    from carads.llm.decision_lists import labelled_sample

    sample = labelled_sample(text_statistics(docs), labels)
    assert learn_rules(sample[~sample["bad"]]) == [] == learn_rules(sample[:0])


def test_site_quality_on_unseen_documents(spark):
    docs, labels = labelled(spark)
    got = classify(docs, labels.filter("doc_id < 250"), F.col("source"), F.col("lang")).collect()
    assert len(got) == 400
    right = [r.kept == (r.doc_id % 4 != 0 and r.doc_id % 10 != 1) for r in got if r.doc_id >= 250]
    assert sum(right) >= 0.95 * len(right)


def test_repeated_passages(spark):
    rnd = random.Random(4)
    passage = prose(rnd, 30) + ".\n" + prose(rnd, 25)
    docs = [(3, prose(rnd, 40) + " " + passage + " " + prose(rnd, 40)), (8, prose(rnd, 9) + " é " + passage.upper() + " " + prose(rnd, 50)),
            (9, "Common line.\n" + prose(rnd, 60)), (11, "Common line.\n" + prose(rnd, 60)), (12, None), (13, ""), (None, passage), (8, "other")]
    got = {(r.doc_id, r.text): r.removed for r in remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    changed = [(key, spans) for key, spans in got.items() if spans]
    assert len(got) == len(docs) and [key[0] for key, _ in changed] == [8]
    (_, text), spans = changed[0]
    original, at, kept = docs[1][1], 0, ""
    for span in spans:
        assert span.first_doc_id == 3 and original[span.start : span.start + span.length] in passage.upper()
        kept, at = kept + original[at : span.start], span.start + span.length
    assert kept + original[at:] == text and len(words(text)) <= len(words(original)) - 33


def removed_texts(spark, docs):
    """What is removed from each of some different documents, by doc_id, with its keeper."""
    texts = dict(docs)
    got = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    return {r.doc_id: [(texts[r.doc_id][s.start : s.start + s.length], s.first_doc_id) for s in r.removed] for r in got}


def test_phrases_of_different_documents_are_no_passage(spark):
    rnd = random.Random(12)
    phrases = [prose(rnd, 12) for _ in range(10)]
    docs = [(i, f"{prose(rnd, 30)}\n{phrase}\n{prose(rnd, 30)}") for i, phrase in enumerate(phrases)] + [(50, "\n".join(phrases))]
    assert not any(removed_texts(spark, docs).values())


def test_passages_are_found_whatever_their_line_breaks(spark):
    rnd, docs = random.Random(14), []
    for i in range(0, 60, 3):
        passage = prose(rnd, 300).split()
        for k, width in enumerate((300, 8, 12)):
            lines = [" ".join(passage[at : at + width]) for at in range(0, 300, width)]
            docs.append((i + k, f"{prose(rnd, 20)} " + ("\n\n" if i % 2 else "\n").join(lines) + f" {prose(rnd, 20)}"))
    for i, spans in removed_texts(spark, docs).items():
        assert sum(len(text.split()) for text, first in spans if first == i - i % 3) >= 279 * (i % 3 > 0)
        assert all(i - i % 3 <= first < i for _, first in spans)


def test_removed_text_stands_in_its_keeper(spark):
    rnd = random.Random(13)
    sources = [prose(rnd, 150).split() for _ in range(4)]
    docs = []
    for i in range(40):
        parts = [source[(a := rnd.randrange(100)) : a + rnd.randrange(5, 90)] for source in rnd.sample(sources, 3)]
        docs.append((i, " ".join(word for part in parts for word in [*part, *prose(rnd, rnd.randrange(4)).split()])))
    docs += [(60, " ".join(["so"] * 200)), (61, " ".join(sources[0] + prose(rnd, 3).split() + sources[0]))]
    texts, found = dict(docs), removed_texts(spark, docs)
    assert sum(map(len, found.values())) > 30
    assert all(first <= i for i, spans in found.items() for _, first in spans)
    for i, spans in found.items():
        for text, first in spans:
            part, there = text.split(), f" {texts[first]} "
            assert all(f" {' '.join(part[k : k + 10])} " in there for k in range(max(1, len(part) - 9)))
    assert 25 <= 200 - sum(len(text.split()) for text, _ in found[60]) <= 60


def test_main_text():
    page = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header>
      <div class="main-menu"><a href=x>Home</a></div><div id=story><h2>Title</h2><p>First  paragraph &amp; more,<br>with enough words.
      <p>Second <a href="y">link</a> in the text of the story.<div class="ad-box">Buy now</div><ul><li>an item of the story<li>two</ul>
      <script>var a = "<p>no</p>";</script></div><div class=comments><p>A long comment by a reader of the story.</p></div>
      <form>Mail <input></form><footer>&copy;</footer></body>"""
    assert main_text(page).split("\n\n") == ["Title", "First paragraph & more, with enough words.", "Second link in the text of the story.",
                                             "an item of the story", "two"]
    assert main_text("") == "" and main_text("<p>" + "<div " * 3000) == ""


STORY = [f"Paragraph {i} of the story has enough words to be read as a part of its text." for i in range(12)]


@pytest.mark.parametrize("around", [
    "<form id=aspnetForm>{}</form>", "<div class='content has-sidebar'>{}</div>", "<div class='no-sidebar'><article>{}</article></div>",
    "<form><div class=page-widget><main>{}</main></div></form>"])
def test_marked_wrappers_keep_the_article(around):
    story = "".join(f"<p>{p}</p>" for p in STORY[:5])
    page = around.format(story + "<div class=sidebar>Read this other story too.</div>") + "<div class=comments><p>A reader's comment.</p></div>"
    assert main_text(page).split("\n\n") == STORY[:5]


def test_marks_are_weighed_against_text():
    many, few = ("".join(f"<p>{p} {p} {p}</p>" for p in part) for part in (STORY, STORY[:2]))
    article = "<article>" + many * 2 + "</article>"
    assert len(main_text(article + f"<div class=related>{many}</div>").split("\n\n")) == 36
    assert len(main_text(article + f"<div class=related>{few}</div>").split("\n\n")) == 24


@pytest.mark.parametrize("before", [
    "<head><title>T</title><meta charset=utf-8><body>", "<head><script>'</head>'</script><title>T</title>", "<title>T</title>", "<div><button>Go</div>",
    "<select><option>One", "<object data=x>", "<button>Go<p>" + STORY[0] + "</p><button>Stop</button>", "<svg><svg></svg><text>No</text></svg>"])
def test_missing_end_tags_hide_no_text(before):
    page = before + "".join(f"<p>{p}</p>" for p in STORY[1:4])
    assert main_text(page).split("\n\n") == STORY[0 if STORY[0] in before else 1 : 4]
    assert main_text(f"<p>{STORY[0]} <button>{STORY[1]}") == f"{STORY[0]} {STORY[1]}"
    assert main_text(f"<p>{STORY[0]} <button>Go</button>{STORY[1]}<p>") == f"{STORY[0]} {STORY[1]}"
    assert main_text(f"<p>{STORY[0]}</p><script>{STORY[1]}<p>{STORY[2]}") == STORY[0]


def test_pages_without_html(spark):
    got = extract_text(spark.createDataFrame([(1, None, None), (2, "u", ""), (2, "u", "<p>Some plain text on a page.")], "page_id long, url string, html string"))
    assert sorted((r.page_id, r.url or "", r.text, r.n_chars) for r in got.collect()) == [
        (1, "", "", 0), (2, "u", "", 0), (2, "u", "Some plain text on a page.", 26)]


def test_canonical_urls(spark):
    urls = {"HTTP://www.Ex.org:80/A/?b=2&utm_source=x&a=1#top": "ex.org/A?a=1&b=2", "https://ex.org/A?a=1&b=2": "ex.org/A?a=1&b=2",
            "http://ex.org/": "ex.org", "": "", "%%": "%%"}
    got = spark.createDataFrame([(u,) for u in urls], "url string").select("url", canonical_url(F.col("url")).alias("c")).collect()
    assert {r.url: r.c for r in got} == urls


def test_revisits_take_the_latest_earlier_response(spark):
    rnd, records = random.Random(6), []
    for i in range(600):  # one URL has half of all records
        url = "http://a.org/hot" if i % 2 else f"http://b.org/{rnd.randrange(40)}"
        kind = rnd.choice(["response", "revisit", "revisit"])
        headers = {"ETag": str(rnd.randrange(2)), "Content-Length": str(i), "Date": str(i)} if i % 50 else None
        records.append((i, url if i % 97 else None, rnd.randrange(300) if i % 89 else None, kind, headers, f"page {i}"))
    frame = spark.createDataFrame(records, "record_id long, url string, fetched_at long, kind string, headers map<string,string>, payload string")
    got = {r.record_id: r for r in with_payload(resolve_revisits(frame), frame).collect()}
    assert set(got) == {r[0] for r in records if r[3] == "revisit"}
    for i, url, at, kind, headers, _ in records:
        if kind == "revisit":
            known = url is not None and at is not None
            earlier = [r for r in records if known and r[1] == url and r[3] == "response" and r[2] is not None and (r[2], r[0]) < (at, i)]
            last = max(earlier, key=lambda r: (r[2], r[0]), default=None)
            assert got[i].response_id == (last and last[0])
            if not last:
                assert got[i].resolution == "no_response"
            elif headers and last[4] and headers["ETag"] != last[4]["ETag"]:
                assert got[i].resolution == "changed" and got[i].payload is None
            else:
                assert got[i].resolution == "resolved" and got[i].payload == last[5]
                if headers and last[4]:
                    assert got[i].headers == {"etag": headers["ETag"], "content-length": str(last[0]), "date": str(i)}


def test_empty_tables(spark):
    empty, labels = table(spark, []), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    records = spark.createDataFrame([], "record_id long, url string, fetched_at long, kind string, headers map<string,string>, payload string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for frame in (near_duplicates(empty), mark_copies(empty), drop_copies(empty), assign_shards(empty, 3), mix_sources(empty), remove_repeats(empty),
                  pack_documents(empty, TOKENIZER), apply_quality_rules(empty, labels), classify(empty, labels, F.col("source"), F.col("lang")),
                  resolve_revisits(records), extract_text(pages)):
        assert frame.collect() == []


def test_odd_rows_are_judged(spark, rows):
    labels = spark.createDataFrame([(4, 0, None), (6, 1, 0), (None, 1, 1), (100, None, None)], "doc_id long, quality int, toxic int")
    assert apply_quality_rules(table(spark, rows), labels).count() == len(rows)
    assert classify(table(spark, rows), labels, F.col("source"), F.col("lang")).count() == len(rows)
    assert remove_repeats(table(spark, rows)).count() == len(rows) and mix_sources(table(spark, rows)).count() == len(rows)

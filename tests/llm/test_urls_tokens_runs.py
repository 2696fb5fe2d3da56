"""URL filters, token alignment and runs of repeated words against brute-force versions on small rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from carads.llm.hot_keys import join_hot
from carads.llm.periodic_runs import Grammar, collapse_runs
from carads.llm.queries import repeated_words
from carads.llm.token_alignment import align_tokens, score_links
from carads.llm.url_filters import Rule, judge_urls, page_links

SCHEMA = "doc_id long, text string, links string, runs string, a string, at long, row string, component string"
FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
ODD_TEXTS = [None, "", " \n\t ", "one", "  two  words\n", "<|endoftext|> and </s> are <s> text", "a▁b", "<0x0A>", "été à Zürich", "😀 日本語", "a" * 500]


def table(spark, texts):
    """Documents with columns whose names clash with the operators' own; the last row has no identifier."""
    ids = [*range(1, len(texts)), None]
    return spark.createDataFrame([(i, t, "x", "y", "z", 1, "w", "c") for i, t in zip(ids, texts)], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_runs(w):
    """Every stretch with its smallest period that covers four periods and six words and can't grow."""
    found = {}
    for period in range(len(w) // 4, 0, -1):  # the smallest period is written last
        start = 0
        for i in range(len(w) - period + 1):
            if i == len(w) - period or w[i] != w[i + period]:
                if i + period - start >= max(6, 4 * period):
                    found[start, i + period - start] = period
                start = i + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force(spark):
    rnd = random.Random(4)
    texts = [*ODD_TEXTS, "na " * 5, "na " * 6, "a b " * 4, "a b " * 3 + "a", "x " * 50 + "y " * 50, "a b c d " * 2_000]
    for _ in range(300):
        unit = [rnd.choice("ab") for _ in range(rnd.randrange(1, 9))]
        rest = [rnd.choice("abc") for _ in range(rnd.randrange(60))]
        texts.append(rnd.choice([" ", "\n "]).join(rest[:20] + unit * rnd.randrange(9) + unit[:3] + rest[20:]))
    want, digests = Counter(), Counter()
    for i, text in zip([*range(1, len(texts)), None], texts):
        w, runs = words(text), brute_runs(words(text))
        drop = {k for s, n, p in runs for k in range(s + p, s + n)}
        collapsed = " ".join(x for k, x in enumerate(w) if k not in drop)
        want[i, tuple(runs), collapsed] += 1
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        digests[(i, len(runs), *(longest or (None,) * 3), longest and 1000 * longest[1] // longest[2],
                 *(hashlib.sha256(x.encode()).hexdigest() for x in (listed, collapsed)))] += 1
    docs = table(spark, texts)
    assert Counter((r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in collapse_runs(docs).collect()) == want
    assert Counter(map(tuple, repeated_words(docs).collect())) == digests
    assert collapse_runs(docs.limit(0)).count() == 0


@pytest.mark.parametrize("forward", [True, False])
def test_grammar_tells_how_far_two_places_agree(forward):
    rnd = random.Random(8)
    for _ in range(200):
        inner = [rnd.randrange(rnd.choice([1, 2, 5])) for _ in range(rnd.randrange(2, 80))]
        sequence = [100, *inner, 101]
        a, b = (np.array(x) for x in zip(*[(i, j) for i in range(len(sequence)) for j in range(len(sequence)) if i != j]))
        got = Grammar(np.array(sequence)).common(a, b, forward)
        for i, j, n in zip(a.tolist(), b.tolist(), got.tolist()):
            x, y = (sequence[i:], sequence[j:]) if forward else (sequence[i::-1], sequence[j::-1])
            assert n == next((k for k, (u, v) in enumerate(zip(x, y)) if u != v), min(len(x), len(y)))


@pytest.mark.skipif(not all(map(os.path.exists, FILES)), reason="needs the tokenizer files")
def test_token_groups_and_links_equal_brute_force(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    rnd = random.Random(6)
    texts = ODD_TEXTS + ["".join(rnd.choice("abc den é\n ñ.,12<>日") for _ in range(rnd.randrange(1, 90))) for _ in range(80)]
    side_a, side_b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    side_a.encode_special_tokens = True
    # The letter that a byte-level vocabulary has for a byte, from its own decoder.
    byte_of = {}
    for letter in {c for token in side_a.get_vocab() for c in token if token != "<|endoftext|>"}:
        text = decoders.ByteLevel().decode([letter])
        byte_of[letter] = text.encode() if text != "�" else None

    def ends(sizes):
        return np.cumsum(sizes).tolist()

    want = {}
    for i, text in zip([*range(1, len(texts)), None], texts):
        a, b = (side_a.encode(" " + text).ids, side_b.encode(text)) if text else ([], [])
        of_b = b"".join(bytes([int(p[3:5], 16)]) if side_b.is_byte(k) else p.replace("▁", " ").encode() for k in b for p in [side_b.id_to_piece(k)])
        if text and of_b != f" {text}".encode():
            a, b = [], []
        end_a = ends([len(side_a.id_to_token(k)) for k in a])  # one letter per byte
        end_b = ends([1 if side_b.is_byte(k) else len(side_b.id_to_piece(k).replace("▁", " ").encode()) for k in b])
        cuts = sorted(set(end_a) & set(end_b))
        groups = ["|".join(",".join(str(k) for k, end in zip(ids, e) if low < end <= high) for ids, e in ((a, end_a), (b, end_b)))
                  for low, high in zip([0, *cuts], cuts)]
        links = Counter((k, m) for k, s, e in zip(a, [0, *end_a], end_a) for m, u, v in zip(b, [0, *end_b], end_b) if s < v and u < e)
        want[i] = a, b, groups, links
    assert sum(map(len, byte_of)) == 256
    total, best = Counter(), Counter()
    for *_, links in want.values():
        total.update(links)
    for (_, m), n in total.items():
        best[m] = max(best[m], n)
    for frequent in (100_000, 50):  # also with most pairs rare
        got = score_links(align_tokens(table(spark, texts), *FILES), frequent).collect()
        assert len(got) == len(texts)
        for r in got:
            a, b, groups, links = want[r.doc_id]
            assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) == (len(a), len(b), len(groups), sum(links.values()), ";".join(groups))
            assert r.count_sum == sum(n * total[pair] for pair, n in links.items())
            assert r.n_best == sum(n for pair, n in links.items() if total[pair] == best[pair[1]])
    assert score_links(align_tokens(table(spark, texts).limit(0), *FILES)).count() == 0


RULES = (Rule("bad.org", "/", False), Rule("bad.org", "/press/", True), Rule("good.com", "/", True))


def test_blocks_reach_aliases_unless_one_is_allowed(spark):
    pages = {1: "https://Bad.ORG/x", 2: "http://sub.bad.org/press/1?q", 3: "http://notbad.org/", 4: "http://a.net/1", 5: "http://a.net/2#top",
             6: "http://a.net/3", 7: "http://www.a.net/3/", 8: None, 9: "no address", 10: "http://bad.org", 11: "http://a.net/5"}
    links = [("http://a.net/1", "http://middle.net/"), ("http://bad.org/y", "http://middle.net/"),  # a block two steps away
             ("http://a.net/2", "http://bad.org/z"), ("http://good.com/", "http://bad.org/z"),  # an allowed alias
             ("http://a.net/3", "http://bad.org/w"), (None, "http://bad.org/x"), ("http://a.net/5", "http://a.net/5")]
    rows = spark.createDataFrame([(i, url, "x", "y") for i, url in pages.items()] + [(4, pages[4], "x", "y")], "page_id long, url string, rule string, component string")
    got = judge_urls(rows, spark.createDataFrame(links, "a string, b string"), RULES).collect()
    assert len(got) == 12
    assert {(r.page_id, r.host, r.path, r.rule, r.verdict) for r in got} == {
        (1, "bad.org", "/x", "bad.org/", "block"), (2, "sub.bad.org", "/press/1", "bad.org/press/", "allow"), (3, "notbad.org", "/", None, "allow"),
        (4, "a.net", "/1", None, "block"), (5, "a.net", "/2", None, "allow"), (6, "a.net", "/3", None, "block"),
        (7, "www.a.net", "/3/", None, "block"), (8, "", "", None, "allow"), (9, "", "", None, "allow"), (10, "bad.org", "", None, "allow"),
        (11, "a.net", "/5", None, "allow")}
    none = spark.createDataFrame([], "a string, b string")
    assert {r.verdict for r in judge_urls(rows, none, ()).collect()} == {"allow"}
    assert judge_urls(rows.limit(0), none, RULES).count() == 0


def test_links_that_pages_name(spark):
    html = {"http://a.net/x/1": '<link href="/c" rel="canonical">', "http://a.net/2": "<LINK rel=canonical href=http://b.net/?a=1&amp;b=2>",
            "http://a.net/x/3?q": "<meta http-equiv='refresh' content='0; url=next.html'>", "https://a.net": '<link rel="canonical" href="//c.net/">',
            "http://a.net/5": '<link rel="stylesheet" href="/c">', "http://a.net/6": None}
    rows = spark.createDataFrame([*html.items(), (None, html["http://a.net/2"])], "url string, html string")
    assert {tuple(r) for r in page_links(rows).collect()} == {
        ("http://a.net/x/1", "http://a.net/c"), ("http://a.net/2", "http://b.net/?a=1&b=2"), ("http://a.net/x/3?q", "http://a.net/x/next.html"),
        ("https://a.net", "https://c.net/")}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_keys_join_like_others(spark, how):
    rows = spark.createDataFrame([(k, i) for i, k in enumerate([1] * 500 + [2] * 500 + list(range(3, 1500)) + [None])], "key long, i long")
    known = spark.createDataFrame([(k, -k) for k in range(1, 900, 3)], "key long, v long")
    assert Counter(join_hot(rows, known, "key", how).collect()) == Counter(rows.join(known, "key", how).collect())

"""Page text: the cut against all labellings, and the block classifier on pages that it has not seen."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
from conftest import data_dir

from carads.llm import html_text as H


def cost(regions, labels):
    """What a labelling costs: evidence that it goes against, and ties between unlike neighbours of a kind."""
    total = sum(max(-r.score if article else r.score, 0) for r, article in zip(regions, labels))
    for j, region in enumerate(regions):
        kind = [i for i in range(j) if regions[i].parent.boilerplate == region.parent.boilerplate]
        section = [i for i in kind if regions[i].parent.section is region.parent.section]
        total += sum(strength for near, strength in ((kind, H.NEIGHBOURS), (section, H.SIBLINGS)) if near and labels[near[-1]] != labels[j])
    return total


def test_the_cut_is_the_cheapest_labelling():
    rnd = random.Random(5)
    for _ in range(150):
        sections = [H.Element("div", boilerplate=rnd.random() < 0.3) for _ in range(3)]
        for section in sections:
            section.section = section
        regions = [H.Region(rnd.choice(sections), score=rnd.choice([0.0, rnd.uniform(-3, 3)])) for _ in range(rnd.randrange(10))]
        best = min(cost(regions, labels) for labels in product((False, True), repeat=len(regions)))
        assert abs(cost(regions, H.label(regions)) - best) < 1e-6


def test_block_classifier_on_unseen_pages(spark):
    pages = spark.read.parquet(f"{data_dir('sf0.1')}/pages.parquet").select("page_id", "url", "html")
    weights = H.learn_weights(pages.filter("page_id % 2 = 0"), 500)
    assert weights == H.learn_weights(pages.filter("page_id % 2 = 0").repartition(3), 500)
    right = {True: [], False: []}
    for row in pages.filter("page_id % 10 = 1").collect():
        for text, linked, element in H.page_blocks(row.html or ""):
            if element.article or element.boilerplate:
                article = element.article and not element.boilerplate
                right[article].append((np.dot(weights, H._features(text, linked, element)) > 0) == article)
    assert np.mean([np.mean(right[True]), np.mean(right[False])]) > 0.8


def test_weights_without_marked_pages(spark):
    """Made-up pages: none, or none that mark their boilerplate."""
    for rows in ([], [(1, "u", None), (None, None, "<article><p>Some text.</p></article>")]):
        assert H.learn_weights(spark.createDataFrame(rows, "page_id long, url string, html string"), 10) == H.WEIGHTS

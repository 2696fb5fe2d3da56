"""Reposted ads with edited text, on made-up listings whose reposts are known."""

from __future__ import annotations

import random

from carads.operators.reposts import edited_reposts

SCHEMA = """listing_id string, title string, description string, brand string, model string, year string, mileage_raw double, price_mad long,
city string, fuel string, transmission string, fiscal_power string, equipment array<string>, previous string, car string"""
WORDS = [a + b for a in ("mo", "ra", "ti", "ku", "le") for b in ("ba", "no", "si", "du", "ve", "go")]


def ad(rnd, number):
    pick = lambda prefix, n: f"{prefix}{rnd.randrange(n)}"
    return {"listing_id": str(number), "title": " ".join(rnd.sample(WORDS, 4)), "description": " ".join(rnd.choices(WORDS, k=25)),
            "brand": "fiat", "model": pick("m", 3), "year": pick("201", 3), "mileage_raw": float(rnd.randrange(1, 60)),
            "price_mad": rnd.randrange(20, 200) * 1000, "city": pick("city", 12), "fuel": pick("fuel", 3), "transmission": pick("gear", 2),
            "fiscal_power": pick("", 8), "equipment": rnd.sample(WORDS[:10], 4), "previous": "x", "car": "y"}


def edit(rnd, old, number):
    new = ad(rnd, number)
    changed = rnd.sample(["title", "description", "price_mad", "mileage_raw"], 2)
    return old | {"listing_id": new["listing_id"]} | {c: new[c] for c in changed}


def found(spark, rows):
    return {r.listing_id: r for r in edited_reposts(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_edited_reposts_are_told_from_like_cars(spark):
    rnd = random.Random(3)
    ads = [ad(rnd, 1_000 + i) for i in range(1_500)]  # about 170 cars share each model and year
    originals = rnd.sample(ads, 150)
    reposts = [edit(rnd, old, 90_000 + i) for i, old in enumerate(originals)]
    got = found(spark, ads + reposts)
    right = sum(got[new["listing_id"]].original_id == old["listing_id"] for old, new in zip(originals, reposts) if new["listing_id"] in got)
    assert right >= 0.85 * len(reposts)
    assert right >= 0.95 * len(got)
    for old, new in zip(originals, reposts):
        if (r := got.get(new["listing_id"])) and r.original_id == old["listing_id"]:
            assert set(r.edited) == {c.split("_")[0] for c in ("title", "description", "price_mad", "mileage_raw") if old[c] != new[c]}


def test_copies_gaps_and_repeated_rows(spark):
    rnd = random.Random(4)
    ads = [ad(rnd, 1_000 + i) for i in range(300)]
    copies = [ads[0] | {"listing_id": str(20_000 + i)} for i in range(200)]  # one ad posted again and again
    gaps = [ads[1] | {"listing_id": str(50_000 + i), name: None} for i, name in enumerate(("brand", "model", "year"))]
    bare = {c: None for c in ads[0]}
    got = found(spark, ads + ads[:20] + copies + gaps + [bare, bare])
    assert all(str(20_000 + i) in got and got[str(20_000 + i)].edited == [] for i in range(200))
    assert not any(g["listing_id"] in got for g in gaps) and all(r.original_id != r.listing_id for r in got.values())


def test_no_listings(spark):
    assert found(spark, []) == {}

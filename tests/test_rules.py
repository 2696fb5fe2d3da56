"""Edge cases of the extraction and merge rules on small pages built here.

All pages, listings, names and phone numbers below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from carads.functions.text import parse_distance, redact_phones
from carads.operators.detail import parse_detail_pages
from carads.operators.merge import insert_if_absent, upsert_latest
from carads.operators.pages import with_payload
from carads.operators.search import parse_search_pages
from carads.sources.page_store import cache_key
from carads.sources.url_lists import read_url_list

T0 = dt.datetime(2024, 1, 2, 9, 0, 0)
PAGE_SCHEMA = "seq bigint, url string, fetched_at timestamp, search_page int, html string"


def search_html(items, tag='<script id="__NEXT_DATA__" type="application/json">'):
    doc = {"props": {"pageProps": {"componentProps": {"ads": {"ads": items}}}}}
    return f"<html><body><h1>x</h1>{tag}{json.dumps(doc, ensure_ascii=False)}</script></body></html>"


def detail_html(apollo):
    doc = {"props": {"pageProps": {"apolloState": apollo}}}
    return f'<html><script id="__NEXT_DATA__" type="application/json">{json.dumps(doc, ensure_ascii=False)}</script></html>'


def pages_df(spark, htmls, search_page=1):
    rows = [(i, f"https://cars.example/p/{i}", T0, search_page, h) for i, h in enumerate(htmls)]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def one_col(spark, expr, values, schema="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {schema}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_url_list_lines(spark):
    lines = spark.createDataFrame(
        [("seeds.txt", 1, ""), ("seeds.txt", 2, "   \t"), ("seeds.txt", 3, "  # note"),
         ("seeds.txt", 4, "https://a.example/x#top"), ("seeds.txt", 5, " https://a.example/y  # inline "),
         ("seeds.txt", 6, "https://a.example/x#top")],
        "list_name string, line_no int, line string")
    got = [(r.line_no, r.url) for r in read_url_list(lines).orderBy("line_no").collect()]
    assert got == [(4, "https://a.example/x"), (5, "https://a.example/y"), (6, "https://a.example/x")]


def test_cache_key_of_non_ascii_url(spark):
    assert one_col(spark, cache_key, ["https://h.example/fr/v-à_vendre?o=7"]) == ["2a94c238ab0b8358"]


@pytest.mark.parametrize("text,km", [
    ("200,000 km", 200000), ("113 km", 113), ("1 500 km", 1500), ("1 500 KM", 1500),
    ("١٢٠ km", 120), ("0 km", 0), ("12.5 km", 125), ("100 000 - 109 999 km", 109999),
    ("abc km 5 km", None), ("120000", None), ("", None), (None, None), ("1 500 km", 1500),
])
def test_distance(spark, text, km):
    assert one_col(spark, parse_distance, [text]) == [km]


@pytest.mark.parametrize("text,out", [
    ("06 12 34 56 78", "[PHONE]"), ("+212 6-12.34.56.78", "[PHONE]"), ("00212612345678", "[PHONE]"),
    ("06 12 34 56 78", "[PHONE]"), ("0812345678", "0812345678"),
    ("212612345678", "212612345678"), ("06/12/34/56/78", "06/12/34/56/78"),
    ("4106123456789999", "41[PHONE]9999"), ("", None), (None, None),
    ("appelez 0612345678 ou 0712345678", "appelez [PHONE] ou [PHONE]"),
])
def test_phone_redaction(spark, text, out):
    assert one_col(spark, redact_phones, [text]) == [out]


def test_payload_forms(spark):
    payload = '{"a": 1}'
    htmls = [
        f'<script id="__NEXT_DATA__">{payload}</script>',
        f"<SCRIPT type='application/json' ID='__NEXT_DATA__'>{payload}</SCRIPT>",
        f'<script id=__NEXT_DATA__ type="x">{payload}</script>',
        f'<!-- <script id="__NEXT_DATA__">old</script> --><script id="__NEXT_DATA__">{payload}</script>',
        f'<a data-id="__NEXT_DATA__">x</a><script data-id="__NEXT_DATA__">no</script><script id="__NEXT_DATA__">{payload}</script>',
        f'<script id="__NEXT_DATA__">{payload}',
        '<script id="__NEXT_DATA__"></script><script id="__NEXT_DATA__">second</script>',
        '<script id="other">x</script>',
        None,
        '<script id="__NEXT_DATA__">&amp; kept</script>',
    ]
    df = pages_df(spark, htmls)
    got = [r.payload for r in with_payload(df).orderBy("seq").collect()]
    assert got == [payload, payload, payload, payload, payload, payload, None, None, None, "&amp; kept"]


def item(**kw):
    base = {"listId": 101, "id": "9001", "href": "https://cars.example/ad/101", "subject": "Compact",
            "price": {"value": 85000}, "isShop": False, "images": ["a.jpg", "b.jpg"],
            "seller": {"type": "PRIVATE", "name": "MADE_UP_SELLER"},
            "params": {"secondary": [{"key": "mileage_exact", "value": 120, "fullValue": "120 000 km"}]}}
    base.update(kw)
    return {k: v for k, v in base.items() if v is not ...}


def test_search_items_and_ids(spark):
    items = [
        item(), 7, None, "pub",
        item(listId=0, id="5"), item(listId="0"), item(listId=None, id=None), item(listId=...),
        item(href=...), item(price={}), item(price={"value": 0}), item(price={"value": "85000"}),
        item(params={"secondary": [{"key": "mileage_exact", "fullValue": "n/a"},
                                   {"key": "mileage_exact", "fullValue": "5 km"}]}),
        item(params=None), item(isShop="true", images=None),
    ]
    rows = parse_search_pages(pages_df(spark, [search_html(items)])).orderBy("pos").collect()
    by_pos = {r.pos: r for r in rows}
    assert sorted(by_pos) == [0, 4, 5, 7, 8, 9, 10, 11, 12, 13, 14]
    assert by_pos[7].listing_id == "9001"
    assert by_pos[4].listing_id == "5" and by_pos[5].listing_id == "0"
    assert by_pos[8].url == ""
    assert by_pos[9].price_mad is None and by_pos[9].parse_errors == ["no_price"]
    assert by_pos[10].price_mad == 0 and by_pos[10].parse_errors == []
    assert by_pos[11].price_mad is None and by_pos[11].parse_errors == []
    assert by_pos[12].mileage_km == 5 and by_pos[12].mileage_text == "5 km" and by_pos[12].parse_errors == ["bad_mileage"]
    assert by_pos[13].mileage_text is None and by_pos[13].parse_errors == []
    assert by_pos[14].is_shop is None and by_pos[14].n_photos == 0
    assert by_pos[0].n_photos == 2 and by_pos[0].seller_type == "PRIVATE"
    for r in rows:
        assert "MADE_UP_SELLER" not in json.dumps(r.asDict(), default=str)


def ad(**kw):
    base = {"listId": 101, "adId": "9001", "title": "Compact diesel", "description": "tel 06 00 00 00 00",
            "listTime": "2024-01-02T09:00:00Z", "sellerType": "PRIVATE", "isPremium": True, "isUrgent": False,
            "price": {"withoutCurrency": 85000, "withCurrency": "85 000 DH"},
            "location": {"city": {"__ref": "City:12"}, "area": {"name": "Centre"}},
            "seller": {"numberOfActiveAds": 3, "name": "MADE_UP_SELLER"},
            "media": {"images": [], "defaultImage": {"url": "a.jpg"}},
            "params": {"primary": [{"id": "mileage_exact", "textValue": None, "numericValue": 120, "unit": "km"},
                                   {"id": "fuel", "textValue": "Diesel"}],
                       "secondary": [{"id": "brand", "textValue": "Acme"}, {"id": "fuel", "textValue": None},
                                     {"id": "doors", "textValue": "", "numericValue": 5}, "junk", {"textValue": "x"}],
                       "extra": [{"id": "abs", "booleanValue": True}, {"id": "gps", "booleanValue": False},
                                 {"id": None, "booleanValue": 1}, {"id": "abs", "booleanValue": "yes"}]}}
    base.update(kw)
    return {k: v for k, v in base.items() if v is not ...}


def apollo(the_ad, root=None, **extra):
    state = {"ROOT_QUERY": root or {"getPublishedAd({\"id\":\"101\"})": {"ad": {"__ref": "Ad:101"}}},
             "City:12": {"name": "Rabat"}, "Ad:101": the_ad}
    state.update(extra)
    return state


def test_detail_rules(spark):
    pages = [
        detail_html(apollo(ad())),
        detail_html(apollo(ad(), root={"getPublishedAd(2)": {"ad": {"__ref": "Ad:missing"}},
                                       "getPublishedAd(1)": {"ad": {"__ref": "Ad:101"}}})),
        detail_html(apollo(ad(location={"city": {"__ref": "City:404"}}, media={"images": [1, 2, 3]},
                              params={"extra": [{"id": "gps", "booleanValue": False}]}))),
        detail_html(apollo(ad(listId=0, price={}, seller={"__ref": "Seller:1"}))),
        detail_html(apollo(ad(listId="0"))),
        detail_html(apollo({})),
        detail_html({"ROOT_QUERY": {"getPublishedAd(9)": {"ad": None}}}),
        search_html([item()]),
        "<html>no payload</html>",
    ]
    rows = {r.seq: r for r in parse_detail_pages(pages_df(spark, pages, None)).collect()}
    assert sorted(rows) == [0, 2, 3, 4]
    r = rows[0]
    assert (r.listing_id, r.city, r.area, r.description) == ("101", "Rabat", "Centre", "tel [PHONE]")
    assert (r.fuel, r.brand, r.doors, r.mileage_raw, r.mileage_unit) == (None, "Acme", "", 120.0, "km")
    assert r.equipment == ["abs", None, "abs"] and r.n_photos == 1 and r.parse_errors == []
    assert r.seller_active_ads == 3 and r.is_premium is True and r.price_text == "85 000 DH"
    assert rows[2].city is None and rows[2].n_photos == 3 and rows[2].equipment is None
    assert rows[2].parse_errors == ["no_mileage"]
    assert rows[3].listing_id == "9001" and rows[3].seller_active_ads is None
    assert rows[3].price_mad is None and rows[3].parse_errors == ["no_price"]
    assert rows[4].listing_id == "0"
    for row in rows.values():
        assert "MADE_UP_SELLER" not in json.dumps(row.asDict(), default=str)


def test_first_and_last_write(spark):
    schema = "listing_id string, price_mad bigint, seq bigint"
    stored = spark.createDataFrame([("s", 1, None)], schema).drop("seq")
    batch = spark.createDataFrame([("a", 100, 1), ("a", None, 2), ("s", 5, 3)], schema)
    first = {r.listing_id: r.price_mad for r in insert_if_absent(stored, batch, "listing_id", ["seq"]).collect()}
    last = {r.listing_id: r.price_mad for r in upsert_latest(stored, batch, "listing_id", ["seq"]).collect()}
    assert first == {"s": 1, "a": 100}
    assert last == {"s": 5, "a": None}


def test_url_list_files(spark, tmp_path):
    """Text files are read whole, so line numbers are exact; made-up lists."""
    (tmp_path / "a.txt").write_text("https://a.example/1\n\n# c\nhttps://a.example/2#g \r\n", encoding="utf-8")
    (tmp_path / "b.txt").write_text("  https://b.example/x", encoding="utf-8")
    from carads.sources.url_lists import read_url_files

    got = sorted((r.list_name, r.line_no, r.url) for r in read_url_list(read_url_files(spark, str(tmp_path))).collect())
    assert got == [("a.txt", 1, "https://a.example/1"), ("a.txt", 4, "https://a.example/2"),
                   ("b.txt", 1, "https://b.example/x")]

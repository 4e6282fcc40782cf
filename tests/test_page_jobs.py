"""Page-based jobs end to end on small made-up captures (all pages and links are invented for the test)."""

import datetime as dt

from pyspark.sql import functions as F
from immolake.operators.queue import Provider
from immolake.plans.changes import history_events
from immolake.plans.images import manifests
from immolake.plans.listings import current_listings
from immolake.plans.sales import discover_files

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 6, 30, 7, tzinfo=UTC)
CAPTURE_SCHEMA = "url string, html string, status int, error string, fetched_at timestamp"
SITE = "https://www.prixsuivi.example"

HEAD = "<tr><th></th><th>vue le</th><th>ville</th><th>titre</th><th>prix</th><th>piec.</th><th>m2</th><th>prix/m2</th><th>depuis</th><th>rendmt brut</th></tr>"


def row(i, ville, prix, m2="50", extra=""):
    return (
        f'<tr><td><input type="checkbox"></td><td>29/06/2024</td><td>{ville}</td>'
        f'<td><a href="/appartement,d{i}">Appartement {i}</a></td><td>{prix}</td><td>3</td><td>{m2}</td>'
        f"<td>1000</td><td>{extra}</td><td></td></tr>"
    )


def search_page(rows):
    nav = '<table class="nav"><tr><td><a href="/">Accueil</a></td></tr></table>'
    return f'<html><body>{nav}<table id="table-result"><thead>{HEAD}</thead><tbody>{"".join(rows)}</tbody></table></body></html>'


def redirect(body):
    return f'<html><head><script src="/static/app.js"></script></head><body>{body}</body></html>'


def go(url):
    return f'<script>window.location.replace("{url}");</script>'


def test_current_listings(spark):
    p1 = search_page(
        [
            row(1, "Angers (rue Haute)", "185000"),
            '<tr><td colspan="10" class="pub">Annonce sponsorisée</td></tr>',
            row(2, "Angers", "90000", m2="", extra="12.0").replace("<td>3</td>", "<td>3"),
            row(3, "Angers", "100000"),
            row(4, "Angers", "100000"),
            row(5, "Angers", "100000"),
        ]
    )
    p2 = search_page([row(1, "Angers (bis)", "1"), row(6, "Levallois-Perret", "400000")])
    captures = [
        (f"{SITE}/recherche/angers?p=1", p1, 200, None, T0),
        (f"{SITE}/recherche/angers?p=2", p2, 200, None, T0 + dt.timedelta(minutes=1)),
        (f"{SITE}/r.php?redirect=d1", redirect(go("https://a.example/1")), 200, None, T0),
        (f"{SITE}/r.php?redirect=d2", redirect("<p>gone</p>"), 200, None, T0),
        (f"{SITE}/r.php?redirect=d3", redirect("<script>x=1</script>" + go("https://a.example/3")), 200, None, T0),
        (f"{SITE}/r.php?redirect=d4", None, 503, "HTTP Error 503", T0 + dt.timedelta(hours=1)),
        (f"{SITE}/r.php?redirect=d4", redirect(go("https://a.example/4")), 200, None, T0),
        (f"{SITE}/r.php?redirect=d5", None, 503, "HTTP Error 503", T0),
        (f"{SITE}/r.php?redirect=d5", redirect(go("https://a.example/5")), 200, None, T0 + dt.timedelta(hours=1)),
        (f"{SITE}/r.php?redirect=d6", '<html><head><script>go("https://a.example/6")</script></head><body></body></html>', 200, None, T0),
    ]
    df = current_listings(spark, spark.createDataFrame(captures, CAPTURE_SCHEMA))
    got = {r["id"]: r for r in df.collect()}
    assert set(got) == {"d1", "d2", "d5", "d6"}
    assert got["d1"]["ville"] == "Angers (rue Haute)" and got["d1"]["prix"] == 185000
    assert got["d1"]["source_link"] == "https://a.example/1" and got["d1"]["link"] == f"{SITE}/appartement,d1"
    assert got["d2"]["source_link"] == "Not Found"
    assert got["d2"]["m2"] == "nan" and got["d2"]["piec"] == "3"
    assert got["d5"]["source_link"] == "https://a.example/5"
    assert got["d6"]["source_link"] == "Not Found" and got["d6"]["update_date_main_table"].replace(tzinfo=None) == (T0 + dt.timedelta(minutes=1)).replace(tzinfo=None)


def test_history_events_and_placeholders(spark):
    hist = '<table width="98%"><tr><td>6132024</td><td>Nouvelle\xa0annonce </td></tr><tr><td>6262024</td><td>Baisse de prix : 1 000 € → 900 €</td></tr></table>'
    captures = [
        ("https://s.example/a,d1", hist, 200, None, T0),
        ("https://s.example/a,d2", "<p>no table</p>", 200, None, T0),
        ("https://s.example/a,d3", None, 404, "HTTP Error 404", T0),
    ]
    queue = spark.createDataFrame([("d1", "https://s.example/a,d1"), ("d2", "https://s.example/a,d2"), ("d3", "https://s.example/a,d3"), ("d4", "https://s.example/a,d4")], "id string, link string")
    as_of = dt.datetime(2024, 7, 3, 12, tzinfo=UTC)
    got = sorted((r["id"], r["date_mddyyyy"], r["change_description"], r["link"]) for r in history_events(queue, spark.createDataFrame(captures, CAPTURE_SCHEMA), as_of).collect())
    assert got == [
        ("d1", "6132024", "Nouvelle annonce", "https://s.example/a,d1"),
        ("d1", "6262024", "Baisse de prix : 1 000 € → 900 €", "https://s.example/a,d1"),
        ("d2", "1011999", "not available", None),
        ("d3", "1011999", "not available", None),
        ("d4", "1011999", "not available", None),
    ]


def test_manifests_by_provider(spark):
    providers = [
        Provider("a", "%a.example%", 100, 7, "class", "a", "photo-link bg-cover", None, None, "a"),
        Provider("b", "%b.example%", 100, 7, "path", "img", None, "div.w > img", "src", "b"),
    ]
    pa = '<a class="photo-link bg-cover" style="background-image:url(\'https://img.example/0.jpg?x=1&amp;y=2\')"></a><a class="bg-cover photo-link" href="https://img.example/no.jpg"></a><a class="photo-link bg-cover" href="#"></a><a class="photo-link bg-cover" style="url(\'https://img.example/0.jpg?x=1&amp;y=2\')"></a>'
    pb = '<div class="w"><img src="/p/0.jpg"><p><img src="/icon.png"></p></div><div class="w z"><img src="/p/9.jpg"></div><div class="w"><img alt="no src"></div>'
    captures = [
        ("https://a.example/ad1", pa, 200, None, T0),
        ("https://b.example/ad2", pb, 200, None, T0),
        ("https://b.example/ad3", "<p>nothing</p>", 200, None, T0),
        ("https://a.example/ad4", None, 503, "HTTP Error 503", T0),
    ]
    listings = spark.createDataFrame([("d1", "https://a.example/ad1"), ("d2", "https://b.example/ad2"), ("d3", "https://b.example/ad3"), ("d4", "https://a.example/ad4")], "id string, source_link string")
    rows = manifests(listings, spark.createDataFrame(captures, CAPTURE_SCHEMA), providers, "/img")
    got = sorted((r["provider"], r["id"], r["image_link"], r["image_path"]) for r in rows.collect())
    assert got == [
        ("a", "d1", "https://img.example/0.jpg?x=1&amp;y=2')", "/img/d1_0.jpg"),
        ("a", "d1", "https://img.example/0.jpg?x=1&amp;y=2')", "/img/d1_1.jpg"),
        ("b", "d2", "https://b.example/p/0.jpg", "/img/d2_0.jpg"),
        ("b", "d3", "not available", "not available"),
    ]


def test_discover_files(spark):
    buttons = "".join(f'<a class="btn btn-sm icon-download track-dl" href="https://f.example/v/{x}">t</a>' for x in ["a", "a", "b", "c", "d", "e", "f"])
    page = f'<body>{buttons}<a class="btn icon-download" href="https://f.example/readme">x</a></body>'
    captures = [("https://o.example/datasets/vf/", page, 200, None, T0), ("https://o.example/datasets/vf/", None, 503, "x", T0 + dt.timedelta(hours=1))]
    got = sorted(tuple(r) for r in discover_files(spark.createDataFrame(captures, CAPTURE_SCHEMA)).collect())
    assert got == [(i, f"https://f.example/v/{x}", f"{x}.txt") for i, x in enumerate("abcde")]

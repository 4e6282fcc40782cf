"""Fetching and downloading with file:// URLs and an unreachable made-up host."""

import os

from pyspark.sql import functions as F
from immolake.sources.fetch import download_files, fetch_pages


def local(path):
    return path[5:] if path.startswith("file:") else path


def test_fetch_and_download(spark, work_dir):
    root = local(work_dir)
    os.makedirs(root + "/src", exist_ok=True)
    with open(root + "/src/a.html", "w", encoding="utf-8") as f:
        f.write("<p>bonjour</p>")
    ok = f"file://{root}/src/a.html"
    # Made-up hostnames that cannot resolve in the test environment.
    dead = [f"http://unreachable.invalid/p{i}" for i in range(6)]
    urls = spark.createDataFrame([(u,) for u in [ok, ok, f"file://{root}/src/missing.html", *dead]], "url string")
    pages = {r["url"]: r for r in fetch_pages(urls, min_interval=0.0).collect()}
    assert pages[ok]["html"] == "<p>bonjour</p>" and pages[ok]["status"] == 200
    assert pages[f"file://{root}/src/missing.html"]["status"] is None
    assert all(pages[u]["status"] is None and pages[u]["error"] for u in dead)
    manifest = spark.createDataFrame([(ok, "/img/d1_0.jpg"), ("not available", "not available"), (dead[0], "/img/d2_0.jpg")], "url string, path string")
    status = {r["path"]: r for r in download_files(manifest, root + "/media").collect()}
    assert status["/img/d1_0.jpg"]["status"] == "ok" and status["/img/d1_0.jpg"]["n_bytes"] == 14
    assert open(root + "/media/img/d1_0.jpg", encoding="utf-8").read() == "<p>bonjour</p>"
    assert status["not available"]["status"] == "skipped"
    assert status["/img/d2_0.jpg"]["status"] == "error"


class FailsThreeTimes:
    """A made-up host whose first three requests get no answer."""

    def __init__(self, folder):
        self.folder = folder

    def get(self, url):
        tried = len(os.listdir(self.folder))
        open(f"{self.folder}/{tried}", "w").close()
        return (None, None, "no answer") if tried < 3 else (200, url.encode(), None)


def test_every_url_of_a_failing_host_is_tried(spark, work_dir):
    folder = local(work_dir)
    os.makedirs(folder)
    urls = spark.createDataFrame([(f"http://flaky.invalid/{i}",) for i in range(9)], "url string")
    pages = fetch_pages(urls, FailsThreeTimes(folder), min_interval=0.0).collect()
    assert sum(p["status"] == 200 for p in pages) == 6 and len(os.listdir(folder)) == 9


def test_hosts_are_spread_over_tasks(spark, work_dir):
    from pyspark.sql import functions as F

    folder = local(work_dir)
    os.makedirs(folder)
    urls = spark.createDataFrame([(f"http://h{i}.invalid/",) for i in range(40)], "url string")
    assert fetch_pages(urls, FailsThreeTimes(folder), min_interval=0.0).select(F.spark_partition_id()).distinct().count() > 1

"""Vector groups and web archives against plain Python models."""

import base64
import hashlib
import tempfile

import numpy as np

from alertsmith.llm import vector_copies, web_archive


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_copies, "BUCKET_ROWS", 40)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[i % 12] + rng.normal(scale=0.12, size=16)).tolist() for i in range(400)]
    vectors += [vectors[0]] * 30 + [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in vector_copies.vector_groups(rows).collect()}
    units = np.array(vectors[:430]) / np.linalg.norm(vectors[:430], axis=1)[:, None]
    links = units @ units.T >= 0.95
    np.fill_diagonal(links, False)
    true = links.sum(axis=1)
    found = np.array([got[i]["n_links"] for i in range(430)])
    assert (found <= true).all() and found.sum() >= 0.9 * true.sum()
    assert all(got[i]["component_id"] == i and got[i]["n_links"] == 0 and got[i]["kept"] for i in range(430, 436))
    assert all(got[i]["component_id"] == 0 for i in range(400, 430))
    assert vector_copies.vector_groups(rows.where("vec_id < 0")).count() == 0


def test_archives_return_what_was_written(spark):
    # Invented pages: equal, empty and missing ones, a negative id, and a URL that would break a header.
    pages = [(5, "http://a/?q=x", "<p>é</p>"), (2, None, "<p>é</p>"), (-3, "http://b/ \r\nX: y", "\r\n\r\n"), (7, "", None), (8, "u", ""), (9, "u", "z" * 70000)]
    folder = tempfile.mkdtemp(dir=spark.conf.get("spark.checkpoint.dir"))
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "'x' as digest")
    index = web_archive.write_archives(rows, folder, file_bytes=400)
    got = {r["page_id"]: r for r in web_archive.read_archives(index, folder, gap=0).collect()}
    assert len(got) == len(pages)
    holder = {}
    for page, _, html in sorted(pages, key=lambda p: p[0]):
        holder[html or ""] = page
    for page, _, html in pages:
        payload, row, of = (html or "").encode(), got[page], holder[html or ""]
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row["record_type"], row["refers_to"]) == (("response", None) if of == page else ("revisit", of))
        assert of != page or bytes(row["payload"]) == payload
    assert web_archive.read_archives(index.where("page_id = 9"), folder).count() == 1
    assert web_archive.read_archives(index, folder).rdd.getNumPartitions() > 1
    none = web_archive.write_archives(rows.where("page_id = 0"), folder)
    assert none.count() == 0 and web_archive.read_archives(none, folder).count() == 0

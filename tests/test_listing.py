"""File-name rules, class folders and the CSV round trip."""

from __future__ import annotations

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from foldlab.functions import paths as P
from foldlab.operators import listing as L
from foldlab.sources import manifests as IO
from foldlab.sources.tables import MANIFEST_ENTRIES


def test_suffix_and_index(spark):
    names = ["a.jpg", "a.JPG", "a.jpeg", ".jpg", "x_007.jpg", "x (1).jpg", "x_1.JPG", "x_1a.jpg", "x_99999999999999999999.jpg", "a_b_12.jpg"]
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    out = {r.file_name: (r.keep, r.idx) for r in df.select(
        "file_name", P.has_suffix("file_name").alias("keep"), P.extract_file_index("file_name").alias("idx")).collect()}
    assert [n for n in names if out[n][0]] == ["a.jpg", ".jpg", "x_007.jpg", "x (1).jpg", "x_1a.jpg", "x_99999999999999999999.jpg", "a_b_12.jpg"]
    assert out["x_007.jpg"][1] == 7 and out["a_b_12.jpg"][1] == 12
    assert all(out[n][1] is None for n in ["x (1).jpg", "x_1.JPG", "x_1a.jpg", "x_99999999999999999999.jpg", "a.jpg"])


def _listing(spark):
    ts = datetime.datetime(2024, 1, 1)
    rows = [
        (1, ts, "/s/a/0_No", "x (1).jpg", "/s/a/0_No/x%20(1).jpg", "aa"),
        (2, ts + datetime.timedelta(days=1), "/s/a/0_No", "x (1).jpg", "/s/a/0_No/x (1).jpg", None),
        (3, ts, "/s/a/0_no", "y.jpg", "/s/a/0_no/y.jpg", "bb"),
        (4, ts, "/s/a/0_No ", "z.jpg", "/s/a/0_No /z.jpg", "cc"),
        (5, ts, "/s/b/1_Yes", "T1+T2_5.jpg", "/s/b/1_Yes/T1+T2_5.jpg", "dd"),
        (6, ts, "/s/b/1_Yes", "w.png", "/s/b/1_Yes/w.png", "ee"),
    ]
    return spark.createDataFrame(
        rows, "file_id long, listed_at timestamp, folder string, file_name string, path string, content_hash string"
    )


def test_labelled_files_and_manifest(spark):
    cm = spark.createDataFrame([("0_No", 0, ""), ("1_Yes", 1, "")], "category string, target int, description string")
    lab = {r.path: r for r in L.scan_labelled_files(_listing(spark), cm).collect()}
    assert set(lab) == {"/s/a/0_No/x (1).jpg", "/s/b/1_Yes/T1+T2_5.jpg", "/s/b/1_Yes/w.png"}
    assert lab["/s/a/0_No/x (1).jpg"].file_id == 2
    man = L.build_manifest(_listing(spark), cm).orderBy("sample_id").collect()
    assert [(r.sample_id, r.path, r.file_index) for r in man] == [(0, "/s/a/0_No/x (1).jpg", None), (1, "/s/b/1_Yes/T1+T2_5.jpg", 5)]


def test_csv_round_trip_is_exact(spark):
    ts = datetime.datetime(2024, 5, 6, 7, 8, 9, 123456)
    # Made-up text with the characters a CSV writer must protect.
    rows = [
        (1, "d", None, ' lead, "quoted"\ttab ', "Ångström", ts),
        (2, "d", 9007199254740993, "", None, None),
        (3, None, 0, "line\nbreak", "  ", ts),
    ]
    df = spark.createDataFrame(rows, MANIFEST_ENTRIES)
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "m")
    IO.write_manifest(df, out)
    IO.write_manifest(df.filter("sample_id < 3"), out)
    back = IO.read_manifest(spark, out)
    assert sorted(back.collect()) == sorted(df.filter("sample_id < 3").collect())
    IO.write_manifest(df, out)
    assert sorted(IO.read_manifest(spark, out).collect()) == sorted(df.collect())


def test_repeated_listings(spark):
    out = L.repeated_listings(_listing(spark)).collect()
    assert [(r.path, r.n_listings, r.n_hashes) for r in out] == [("/s/a/0_No/x (1).jpg", 2, 1)]


def test_plain_path_keeps_text(spark):
    df = spark.createDataFrame([(" a ", "b%20c")], "folder string, name string")
    assert df.select(P.build_path("folder", "name").alias("p")).first().p == " a /b%20c"
    assert df.select(F.lit(1)).count() == 1

"""Line parsers: accepted rows, rejected rows and their edge cases, on lines built here."""

import math
import random
import struct

import pytest
from pyspark.sql import functions as F
from tablelearn.functions.hashing import keyed_uniform
from tablelearn.operators import ingest as ing
from tablelearn.sources.tables import read_text_lines


def lines(spark, values, file="f.txt"):
    rows = [(v, file, i + 1) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value string, file string, line_no bigint")


def accepted_values(parsed):
    return sorted(r["line_no"] for r in parsed.accepted.collect())


def test_ratings_rules(spark):
    # made-up rating lines covering every accepted and rejected form
    values = [
        "1 10 5",        # 1 ok
        "2 20 4.0",      # 2 ok
        "3 30 3  ",      # 3 ok: trailing spaces dropped
        "4 40 2\r",      # 4 ok: white space around the rating
        "5 50 6",        # 5 ok: no range check
        "6\t60\t1",      # 6 tab separated
        "7 70",          # 7 two fields
        "8 80 1 1700000000",  # 8 four fields
        "",              # 9 empty
        " 9 90 1",       # 10 leading space
        "10  100 1",     # 11 double space
        "11 110 NA",     # 12 not a number
        "99999999999 1 1",  # 13 id beyond 32 bits
        "12 120 NaN",    # 14 NaN is not a decimal
        "-3 5 1",        # 15 ok: signed id fits
    ]
    parsed = ing.ingest_ratings(lines(spark, values))
    assert accepted_values(parsed) == [1, 2, 3, 4, 5, 15]
    rej = {r["line_no"]: r["reason"] for r in parsed.rejected.collect()}
    assert set(rej) == {6, 7, 8, 9, 10, 11, 12, 13, 14}
    assert all(rej.values())
    row = {r["line_no"]: r for r in parsed.accepted.collect()}
    assert row[4]["rating"] == 2.0 and row[2]["rating"] == 4.0


def test_repeated_lines_count_once(spark):
    df = lines(spark, ["1 2 3", "bad"]).unionByName(lines(spark, ["1 2 3", "bad"]))
    parsed = ing.ingest_ratings(df)
    assert parsed.accepted.count() == 1
    assert parsed.rejected.count() == 1


def test_colon_ratings_rules(spark):
    # made-up second-export lines
    values = ["1::2::4::1700000000", "1::2::3.5", "1::2::4::1::web", "1:2:4:1", "1::2", "1::2::::1",
              " 1::2::3", "1::2:: 4::1", "1::2::five::1", ""]
    df = lines(spark, values).withColumn("received_at", F.lit(None).cast("timestamp"))
    parsed = ing.ingest_colon_ratings(df)
    assert accepted_values(parsed) == [1, 2, 3, 8]


def test_count_vectors_rules(spark):
    # made-up labeled count vectors
    values = ["0,5 2 1", "0, 5 2 1", "0,5 2 1 ", "0,5 2 1,src=7", "1.0,2.0 3.0 4.0", "0,5 -2 3", "1,2 6",
              "2 1 3 2", "0,3 x 0", "2,0  3 5", "", "5,0 0 0"]
    parsed = ing.ingest_count_vectors(lines(spark, values))
    assert accepted_values(parsed) == [1, 2, 3, 4, 5, 12]
    feats = {r["line_no"]: r["features"] for r in parsed.accepted.collect()}
    assert feats[5] == [2.0, 3.0, 4.0]


def test_regression_rules(spark):
    good = "1.5,0.1 0.2 0.3 0.4 0.5 0.6 0.7 0.8"
    values = [good, "1.5, 0.1 0.2 0.3 0.4 0.5 0.6 0.7 0.8", good + " ", good + ",extra",
              "1.5,0.1 0.2 0.3 0.4 0.5 0.6 0.7", "1.5,0.1 ? 0.3 0.4 0.5 0.6 0.7 0.8", "2.7",
              "1.5,0.1  0.2 0.3 0.4 0.5 0.6 0.7 0.8", ""]
    parsed = ing.ingest_regression_points(lines(spark, values))
    assert accepted_values(parsed) == [1, 2, 3, 4]


def test_libsvm_rules(spark):
    # made-up sparse vectors; comment and blank lines are skipped, not rejected
    values = ["# comment", "", "1 1:2 4:1", "0 2:1", "1 3:2 1:1", "0 0:5", "0 781:1", "1.0 5:3 ",
              "0 4: 5", "0 2:1 2:3", "1"]
    parsed = ing.ingest_libsvm(lines(spark, values))
    assert accepted_values(parsed) == [3, 4, 8, 11]
    rejected = sorted(r["line_no"] for r in parsed.rejected.collect())
    assert rejected == [5, 6, 7, 9, 10]
    rows = {r["line_no"]: r for r in parsed.accepted.collect()}
    assert rows[3]["indices"] == [0, 3] and rows[3]["values"] == [2.0, 1.0]
    assert rows[11]["indices"] == []


def test_qualitative_kept_verbatim(spark):
    values = ["P,A,N,P,A,A,NB", "p, N,X,A,A,A,NB\r", "P,A,N,P,A,A", "P,A,N,P,A,A,B,2024,ok", ""]
    parsed = ing.ingest_qualitative(lines(spark, values))
    rows = {r["line_no"]: r for r in parsed.accepted.collect()}
    assert sorted(rows) == [1, 2, 4]
    assert rows[2]["industrial_risk"] == "p" and rows[2]["management_risk"] == " N" and rows[2]["outcome"] == "NB\r"


def test_points_rules(spark):
    values = ["1.0 2.0 3.0", "1 2 3 ", "1 2", "1 2 3 4", "1  2 3", "1 NaN 3", "1 2 Infinity", "1,2,3", "", "1 2 3000.0"]
    parsed = ing.ingest_points(lines(spark, values))
    assert accepted_values(parsed) == [1, 2, 10]


def test_baskets_sets(spark):
    # made-up baskets with a repeat, case and two Unicode forms of one word
    values = ["b a a", "", "Pelzu pelzu", "café café", "x  y "]
    rows = {r["line_no"]: r for r in ing.ingest_baskets(lines(spark, values)).collect()}
    assert rows[1]["items"] == ["a", "b"] and rows[1]["n_items"] == 2
    assert rows[2]["items"] == [] and rows[2]["n_items"] == 0
    assert rows[3]["items"] == ["Pelzu", "pelzu"]
    assert len(rows[4]["items"]) == 2
    assert rows[5]["items"] == ["x", "y"]


def test_probes_rules(spark):
    rows = [(1, "naive_bayes", "3, 5.0, 1"), (2, "kmeans", "1,2,3,"), (3, "linear", "1,2,3,4,5,6,7,8"),
            (4, "KMeans", "1,2,3"), (5, None, "1,2,3"), (6, "kmeans", "1,2"), (7, "kmeans", "1, abc, 3"),
            (8, "ridge", ""), (9, "svm", "1,2,3"), (10, "kmeans", " 1, 2, 3")]
    df = spark.createDataFrame(rows, "request_id bigint, model string, value string").withColumn(
        "requested_at", F.current_timestamp()
    )
    parsed = ing.ingest_probes(df)
    assert sorted(r["request_id"] for r in parsed.accepted.collect()) == [1, 2, 3, 10]
    assert parsed.rejected.count() == 6


def test_keyed_uniform_matches_md5(spark):
    import hashlib

    df = spark.createDataFrame([("nb/counts-00000000.txt", 17), ("a", 1)], "file string, line_no bigint")
    got = {r["file"]: r["u"] for r in df.select("file", keyed_uniform(11, "file", "line_no").alias("u")).collect()}
    for f, n in [("nb/counts-00000000.txt", 17), ("a", 1)]:
        want = int(hashlib.md5(f"11:{f}:{n}".encode()).hexdigest()[:8], 16) / 2**32
        assert got[f] == pytest.approx(want, abs=0)


def _plain(x: float) -> str:
    """Shortest round-trip digits of x in plain notation with at least one fractional digit."""
    r = repr(x)
    if "e" not in r and "inf" not in r and "nan" not in r:
        return r if "." in r else r + ".0"
    from decimal import Decimal

    s = format(Decimal(r), "f")
    return s if "." in s else s + ".0"


def test_filters_on_the_reason_do_not_repeat_the_parse(spark):
    lines = spark.createDataFrame([("1 2 3.5", "f", 1), ("1 2", "f", 2)], "value string, file string, line_no bigint")
    parsed = ing.ingest_ratings(lines)
    assert [tuple(r) for r in parsed.accepted.collect()] == [(1, 2, 3.5, "f", 1)]
    assert [r["line_no"] for r in parsed.rejected.collect()] == [2]
    plan = parsed.accepted._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") == 1 and plan.count("as double") == 1


def test_text_files_get_exact_line_numbers(spark, tmp_path):
    # made-up rating lines, including an empty line and a carriage return
    rnd = random.Random(3)
    files = {}
    for f in range(3):
        lines = [f"{rnd.randint(1, 99)} {rnd.randint(1, 9)} {rnd.randint(1, 5)}" for _ in range(400 + 97 * f)]
        lines[5] = ""
        lines[7] = lines[7] + "\r"
        files[str(tmp_path / f"part-{f}.txt")] = lines
        (tmp_path / f"part-{f}.txt").write_text("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        got = read_text_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = {(path, i + 1): v for path, lines in files.items() for i, v in enumerate(lines)}
    assert len(got) == len(want)
    for r in got:
        assert want[(r["file"].replace("file://", ""), r["line_no"])] == r["value"]


def test_a_carriage_return_is_part_of_the_line(spark):
    """A trailing carriage return is a piece of its own or part of one, never dropped."""
    cases = [
        ("rating_lines", "1 2 3 \r", False),
        ("rating_lines", "1 2\r 3", False),
        ("colon_rating_lines", "1::2\r::3", False),
        ("count_vector_lines", "0,5 2 1 \r", False),
        ("regression_lines", "1,1 2 3 4 5 6 7 8 \r", False),
        ("point_lines", "1 2 3 \r", False),
        ("qualitative_lines", "A,A,N,P,A,A,\r", True),
    ]
    for table, value, accepted in cases:
        lines = spark.createDataFrame([(value, "f", 1)], "value string, file string, line_no long")
        assert (ing.PARSERS[table](lines).first()["reason"] is None) == accepted, (table, value)
    probe = spark.createDataFrame([(1, "kmeans", "1,2,3,\r")], "request_id long, model string, value string")
    assert ing.parse_probes(probe).first()["reason"] is not None


def test_valid_ratings_are_the_accepted_rows_without_a_sort(spark):
    # Made-up lines, some of them malformed or delivered twice.
    lines = [("1 2 3.5", "a", 1), ("1 2 3.5", "a", 1), ("1 2 3.5", "a", 2), ("1 2", "a", 3), ("", "b", 1), ("x 2 3", "b", 2), ("7 8 NaN", "b", 3), ("-7 8 1e2", "b", 4), ("7 8 4", "b", 5), ("7 8 4", "b", 5)]
    table = spark.createDataFrame(lines, "value string, file string, line_no long")
    found = ing.valid_ratings(table)
    assert found.columns == ing.RATING_COLUMNS
    want = sorted(map(tuple, ing.ingest_ratings(table).accepted.collect()))
    assert sorted(map(tuple, found.collect())) == want and len(want) >= 3
    assert "Sort" not in found._jdf.queryExecution().executedPlan().toString()

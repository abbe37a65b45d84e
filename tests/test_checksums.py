"""Tests for checksums, verified against hashlib, and for the drilldown into mismatched key ranges."""

import hashlib
from functools import reduce
from operator import xor

from tablerecon import checksum_buckets, checksum_sum, checksum_xor, compare_checksums
from tablerecon.operators.checksums import checksum_sum_nullsafe
from tablerecon.operators.pruning import checksum_drilldown
from tests.support import EDGE_CASE_TEXTS, to_multiset, make_df

ROWS = list(enumerate([*EDGE_CASE_TEXTS, None], start=-3))


def expected_signature(algorithm: str, texts: list[str]) -> str:
    digests = [hashlib.new(algorithm, text.encode()).digest() for text in texts]
    words = [
        [int.from_bytes(digest[n : n + 4]) for n in (0, 4, 8, 12)] for digest in digests
    ]
    return "".join(str(sum(column)) for column in zip(*words))


def join_non_null(separator: str, *values) -> str:
    return separator.join(str(value) for value in values if value is not None)


def test_sum_checksums_match_hashlib(spark):
    df = make_df(spark, "id int, text string", ROWS).repartition(3)
    plain_texts = [join_non_null("/##/", *row) for row in ROWS]
    nullsafe_texts = [
        join_non_null("/##/", key, "#NULL#" if text is None else text)
        for key, text in ROWS
    ]
    assert tuple(checksum_sum(df).first()) == (
        len(ROWS),
        expected_signature("sha1", plain_texts),
    )
    assert tuple(checksum_sum_nullsafe(df).first()) == (
        len(ROWS),
        expected_signature("md5", nullsafe_texts),
    )
    assert tuple(checksum_sum(df.limit(0)).first()) == (0, "0000")


def test_bucket_checksums_match_hashlib(spark):
    buckets = {"-000": ROWS[:3], "+000": ROWS[3:]}
    expected = [
        (
            label,
            expected_signature("md5", [join_non_null(",", *row) for row in rows]),
            len(rows),
            rows[0][0],
        )
        for label, rows in buckets.items()
    ]
    assert to_multiset(
        checksum_buckets(make_df(spark, "id int, text string", ROWS), "id")
    ) == to_multiset(expected)


def test_xor_checksum_matches_hashlib(spark):
    texts = [join_non_null("#", key, text, int(text is None)) for key, text in ROWS]
    expected = reduce(
        xor, (int.from_bytes(hashlib.md5(text.encode()).digest()) for text in texts)
    )
    actual = checksum_xor(make_df(spark, "id int, text string", ROWS), required=["id"])
    assert tuple(actual.first()) == (0, len(ROWS), f"{expected:032x}")


def test_compare_checksums_detects_value_moved_between_columns(spark):
    source = make_df(spark, "id int, a string, b string", [(1, "x", None)])
    target = make_df(spark, "id int, a string, b string", [(1, None, "x")])
    assert checksum_sum(source).first() == checksum_sum(target).first()
    assert not compare_checksums(source, target).first().in_sync
    assert compare_checksums(source, target.toDF("ID", "B", "A")).first().in_sync


def test_drilldown_descends_only_into_mismatched_ranges(spark):
    source = spark.range(-16, 32)
    target = source.filter("id != 21")
    actual = checksum_drilldown(source, target, "id", fan_out=2, levels=4, leaf_rows=4)
    assert to_multiset(actual) == to_multiset(
        [(16, 1, 16, 15, False), (8, 2, 8, 7, False), (4, 5, 4, 3, True)]
    )

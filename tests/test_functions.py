"""Tests for canonical text, SQL literals, hashing, equality rules and key ranges."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tablerecon.functions.columns import all_of, get_typed_columns, constant_array
from tablerecon.functions.equality import within, within_share
from tablerecon.functions.hashing import digest, fingerprint_as_longs
from tablerecon.functions.literals import (
    LITERAL_PATTERN,
    parse_value_strict,
    escape_string,
    quote_identifier,
    to_sql_literal,
    literal_text,
    unescape_string,
)
from tablerecon.functions.ranges import key_bucket, key_range_id
from tablerecon.functions.text import (
    null_bitmap_encoding,
    null_marker_encoding,
    plain_encoding,
    unambiguous,
)
from tablerecon.operators.fingerprints import (
    to_canonical_text,
    inspect_rows,
    to_sql_literals,
)
from tests.support import EDGE_CASE_TEXTS, make_df

# Each case is (data type, value, canonical text, SQL literal).
SERIALIZATION_CASES = [
    ("string", "a'b\\\n", "a'b\\\n", "'a\\'b\\\\\\n'"),
    ("tinyint", -3, "-3", "-3"),
    ("decimal(12,2)", Decimal("-0.50"), "-0.50", "-0.50"),
    ("decimal(20,10)", Decimal("0.0000000001"), "0.0000000001", "0.0000000001"),
    ("double", -0.0, "0.0", "0.0"),
    ("double", 1e-7, "1.0E-7", "1.0E-7"),
    ("float", 0.1, "0.1", "0.1"),
    ("boolean", True, "1", "1"),
    ("binary", b"\x00\xab", "00AB", "X'00AB'"),
    ("binary", b"", "", "X''"),
    ("date", date(987, 6, 5), "0987-06-05", "'0987-06-05'"),
    (
        "timestamp_ntz",
        datetime(2024, 3, 10, 2, 30),
        "2024-03-10 02:30:00.000000",
        "'2024-03-10 02:30:00.000000'",
    ),
    (
        "timestamp",
        datetime(2024, 11, 3, 6, 30, 0, 250_000, UTC),
        "2024-11-03 06:30:00.250000",
        "'2024-11-03 06:30:00.250000'",
    ),
    ("array<double>", [-0.0, None], "[0.0,null]", "'[0.0,null]'"),
    ("struct<`a b`: int>", {"a b": None}, '{"a b":null}', "'{\\\"a b\\\":null}'"),
    (
        "map<string, int>",
        [("b", 1), ("a", 2)],
        '{"a":2,"b":1}',
        '\'{\\"a\\":2,\\"b\\":1}\'',
    ),
]

AMBIGUOUS_ROWS = [
    ("a", None),
    (None, "a"),
    ("a-b", "c"),
    ("a", "b-c"),
    ("a", "#~NULL~#"),
    ("a", "N"),
    ("a", ""),
    ("", "a"),
    ("1:a", None),
    (None, None),
]


@pytest.fixture
def spelled(spark):
    schema = ", ".join(
        f"c{index} {case[0]}" for index, case in enumerate(SERIALIZATION_CASES)
    )
    return make_df(
        spark,
        schema,
        [
            tuple(case[1] for case in SERIALIZATION_CASES),
            (None,) * len(SERIALIZATION_CASES),
        ],
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_sql_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def test_serializes_each_type_to_canonical_text_and_sql_literal(
    spelled, either_sql_mode
):
    texts, null_texts = to_canonical_text(spelled).collect()
    literals, null_literals = to_sql_literals(spelled).collect()
    assert list(texts) == [case[2] for case in SERIALIZATION_CASES]
    assert list(literals) == [case[3] for case in SERIALIZATION_CASES]
    assert set(null_texts) == {None} and set(null_literals) == {"NULL"}


@pytest.mark.parametrize("quote_all", [False, True])
def test_sql_literals_round_trip(spelled, quote_all):
    literals_df = to_sql_literals(spelled, quote_all=quote_all)
    is_literal = all_of(
        F.col(name).rlike(rf"\A{LITERAL_PATTERN}\z") for name in literals_df.columns
    )
    assert literals_df.filter(is_literal).count() == 2
    parsed_df = literals_df.select(
        *(
            parse_value_strict(literal_text(F.col(field.name)), field)
            for field in spelled.schema
        )
    )
    assert parsed_df.collect() == spelled.collect()


@pytest.mark.parametrize("number", [float("nan"), float("inf"), float("-inf")])
def test_sql_literal_rejects_non_finite_numbers(spark, number):
    df = make_df(spark, "x double", [(number,)])
    with pytest.raises(PySparkException, match="NaN or infinity"):
        df.select(to_sql_literal(get_typed_columns(df)[0])).collect()


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text("\\'\"\0\n\r\x1a0nrZ/é", max_size=8), min_size=50, max_size=50))
def test_string_escaping_round_trips(spark, texts):
    df = make_df(spark, "text string", [(text,) for text in texts + EDGE_CASE_TEXTS])
    for row in df.select(
        "text", escape_string(df.text), unescape_string(escape_string(df.text))
    ).collect():
        assert row[2] == row[0]
        assert not set(row[1]) & set("\0\n\r\x1a")


def test_constant_array_preserves_edge_case_strings(spark):
    (texts,) = spark.range(1).select(constant_array(EDGE_CASE_TEXTS, "string")).first()
    assert texts == EDGE_CASE_TEXTS


def test_quoting_is_optional_only_for_simple_identifiers():
    assert quote_identifier("name") == "`name`"
    assert quote_identifier("name", always_quote=False) == "name"
    assert quote_identifier("a`b c", always_quote=False) == "`a``b c`"


def test_row_encodings(spark):
    df = make_df(spark, "id int, a string, b string", [(1, None, ""), (2, "x", "y")])
    encodings = [
        plain_encoding(),
        null_marker_encoding(),
        null_bitmap_encoding(required=["ID"]),
        unambiguous,
    ]
    encoding_specs = {
        f"text{index}": (df.columns, encode) for index, encode in enumerate(encodings)
    }
    (row,) = inspect_rows(df, encoding_specs, where="id = 1").collect()
    assert row[3:] == ("1-", "1-#~NULL~#-", "1##10", "1:1N0:")


def test_only_unambiguous_encoding_and_fingerprints_avoid_collisions(spark):
    df = make_df(spark, "a string, b string", AMBIGUOUS_ROWS)
    typed_cols = get_typed_columns(df)
    encoded_cols = [
        encode(typed_cols)
        for encode in (plain_encoding(), null_marker_encoding(), unambiguous)
    ]
    distinct_counts = df.agg(
        *map(F.count_distinct, encoded_cols + fingerprint_as_longs(typed_cols))
    ).first()
    assert [count == len(AMBIGUOUS_ROWS) for count in distinct_counts] == [
        False,
        False,
        True,
        True,
        True,
    ]


def test_fingerprints_distinguish_values_that_collide_under_xxhash(spark):
    # Synthetic collision: the second delta cancels the first in the hash state, for any seed.
    first_prime = 0x9E3779B185EBCA87
    second_prime = 0xC2B2AE3D27D4EB4F
    delta = pow(second_prime, -1, 2**64)
    cancelling_delta = -(2**31) * first_prime * delta % 2**64
    colliding_blob = b"".join(
        word.to_bytes(32, "little") for word in (delta, cancelling_delta)
    )
    df = make_df(spark, "blob binary", [(bytes(64),), (colliding_blob,)])
    hashes = [F.xxhash64("blob"), *fingerprint_as_longs(get_typed_columns(df))]
    assert tuple(df.agg(*map(F.count_distinct, hashes)).first()) == (1, 2, 2)


def test_fingerprints_ignore_integer_width(spark):
    df = make_df(spark, "narrow int, wide bigint", [(7, 7)])
    int_hash, bigint_hash = (
        fingerprint_as_longs([typed_col])[0] for typed_col in get_typed_columns(df)
    )
    assert df.select(int_hash == bigint_hash).first()[0]


def test_digest_rejects_unknown_algorithm(spark):
    with pytest.raises(ValueError, match="crc32"):
        digest(F.col("text"), "crc32")


def test_key_buckets_and_ranges(spark):
    expected_buckets = {
        0: "+000",
        999_999: "+000",
        1_000_000: "+001",
        -1: "-000",
        1_234_567_890: "+123",
    }
    expected_buckets |= {
        -(2**63): "-922",
        2**63 - 1: "+922",
        -1000: "-000",
        -1001: "-000",
    }
    keys_df = make_df(spark, "id bigint", [(key,) for key in expected_buckets])
    bucketed_df = keys_df.select("id", key_bucket("id"), key_range_id("id", 1000))
    for key, bucket, range_id in bucketed_df.collect():
        assert (bucket, range_id) == (expected_buckets[key], key // 1000)


@pytest.mark.parametrize(
    ("data_type", "rule", "new", "old", "forgiven"),
    [
        ("date", within(timedelta(days=1)), date(2024, 3, 1), date(2024, 2, 29), True),
        ("date", within(timedelta(days=1)), date(2024, 3, 1), date(2024, 2, 28), False),
        ("bigint", within(5), 2**63 - 1, -5, False),
        ("bigint", within(5), -(2**63), 0, False),
        ("double", within_share(1e-6), 1e9, 1e9 + 1, True),
        ("double", within_share(1e-6), float("inf"), 1.0, False),
        ("double", within_share(1e-6), float("nan"), 1.0, False),
        ("double", within_share(1e-6), None, 0.0, False),
    ],
)
def test_tolerances(spark, data_type, rule, new, old, forgiven):
    df = make_df(spark, f"new {data_type}, old {data_type}", [(new, old), (old, new)])
    results = df.select(rule(F.col("new"), F.col("old"))).collect()
    assert [bool(is_within_tolerance) for (is_within_tolerance,) in results] == [
        forgiven,
        forgiven,
    ]

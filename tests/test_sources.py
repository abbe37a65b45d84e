"""Tests for data sources: delimited text exports, versioned directories and scratch storage."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from tablerecon import Table
from tablerecon.errors import LocationError, SchemaMismatch
from tablerecon.sources.delimited import read_export, write_export
from tablerecon.sources.scratch import materialize
from tablerecon.sources.versions import VersionedDirectory
from tests.support import EDGE_CASE_TEXTS, to_multiset, make_df

PERSON_SCHEMA = (
    StructType().add("id", "integer").add("name", "string").add("born", "date")
)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text('\\",\0\n\r\t N#é', max_size=6), min_size=100, max_size=100))
def test_export_round_trips_strings(spark, tmp_path_factory, texts):
    rows = [(text,) for text in [*texts, *EDGE_CASE_TEXTS, None, "text", "x" * 70_000]]
    df = make_df(spark, "text string", rows)
    path = f"{tmp_path_factory.mktemp('export')}/out"
    write_export(df, path)
    assert to_multiset(read_export(spark, path, df.schema)) == to_multiset(rows)


def test_read_export_resolves_columns_by_name(spark, tmp_path):
    (tmp_path / "people.csv").write_text(
        '"BORN","extra","NAME","ID"\n"2001-02-03","x","\\N","7"\n'
    )
    assert to_multiset(read_export(spark, str(tmp_path), PERSON_SCHEMA)) == to_multiset(
        [(7, None, date(2001, 2, 3))]
    )
    with pytest.raises(SchemaMismatch, match="height"):
        read_export(spark, str(tmp_path), StructType().add("height", "integer"))


# These records are intentionally malformed.
@pytest.mark.parametrize(
    "record",
    [
        '"1","too few"',
        '"1","too","\\N","many"',
        '"one","not a number","\\N"',
        '"","no number","\\N"',
        '"1","unknown \\q escape","\\N"',
        '"1","stray " quote","\\N"',
        '"1","no such day","2001-02-30"',
        '"1","trailing text","2001-02-03 and more"',
    ],
)
def test_read_export_fails_on_malformed_record(spark, tmp_path, record):
    (tmp_path / "people.csv").write_text(f'"id","name","born"\n{record}\n')
    with pytest.raises((PySparkException, Py4JError), match="(?i)malformed|unreadable"):
        read_export(spark, str(tmp_path), PERSON_SCHEMA).collect()


def test_concurrent_writers_cannot_publish_the_same_version(spark, tmp_path):
    first_writer = VersionedDirectory(spark, str(tmp_path))
    second_writer = VersionedDirectory(spark, str(tmp_path))
    first_writer.publish({"by": "first"})
    with pytest.raises(LocationError):
        second_writer.publish({"by": "second"})
    assert VersionedDirectory(spark, str(tmp_path)).latest == {"by": "first"}


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )

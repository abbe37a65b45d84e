from contextlib import contextmanager

import pytest

from tablerecon.operators import ordering, skew
from tablerecon.session import build_session
from tests.made_up_listings import write_edge_case_listings, write_one_sided_listings
from tests.support import Listings, get_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST, to catch results that depend on the time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def split_early():
    with _lower_split_thresholds():
        yield


@pytest.fixture
def no_broadcasts(spark):
    with _disable_broadcast_joins(spark):
        yield


@pytest.fixture(scope="module", params=["sf0.01", "awkward", "one_sided"])
def listings(request, spark, tmp_path_factory):
    """Yield each dataset; the edge-case dataset also exercises the large-input code paths."""
    data_dir = tmp_path_factory.mktemp("listings")
    if request.param == "awkward":
        write_edge_case_listings(data_dir)
        with _lower_split_thresholds(), _disable_broadcast_joins(spark):
            yield Listings.open(data_dir)
    elif request.param == "one_sided":
        write_one_sided_listings(data_dir)
        yield Listings.open(data_dir)
    else:
        yield Listings.open(get_data_dir(request.param))


@contextmanager
def _lower_split_thresholds():
    """Lower the slice and skew thresholds so small inputs exercise the large-input code paths."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordering, "MIN_SLICE_ROWS", 7)
        patch.setattr(skew, "HOT_GROUP_ROWS", 10)
        yield


@contextmanager
def _disable_broadcast_joins(spark):
    """Disable automatic broadcast joins so Spark plans joins as if both sides were large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter

from tests.awkward_shop import build_edge_case_shop
from tests.helpers import explain_plan
from tests.shop import Shop
from tests.town import build_household_shop
from tillhouse.session import build_session
from tillhouse.sources.extracts import Extracts
from tillhouse.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The suite runs thousands of small queries, so minimize the unused Spark UI history.
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_scale_spark(spark):
    """Return a session with automatic broadcast joins disabled and a time zone with DST."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def folders(data_dir, tmp_path_factory):
    """Map dataset names to extract directories: two samples and three synthetic datasets."""
    synthetic_shops = {
        "awkward": build_edge_case_shop(),
        "town": build_household_shop(),
        "empty": Shop(),
    }
    paths = {
        name: shop.write(tmp_path_factory.mktemp(name))
        for name, shop in synthetic_shops.items()
    }
    return {
        "sample": f"{data_dir}/sf0.01",
        "large_sample": f"{data_dir}/sf0.1",
        **paths,
    }


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark, str(tmp_path / "ware house"), catalog_prefix=f"{tmp_path.name}_"
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Record the query plan of every DataFrame the test writes as Parquet, in order."""
    plans = []
    original_write = DataFrameWriter.parquet

    def recording_write(writer, *args, **kwargs):
        plans.append(explain_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    return plans


@pytest.fixture
def collected_plans(spark, monkeypatch):
    """Record the query plan of every DataFrame the test collects, in order."""
    df_class = type(spark.range(0))
    plans, original_collect = [], df_class.collect

    def recording_collect(df):
        plans.append(explain_plan(df))
        return original_collect(df)

    monkeypatch.setattr(df_class, "collect", recording_collect)
    return plans


@pytest.fixture
def written_counts(spark, monkeypatch):
    """Record the row count of every DataFrame the test writes as Parquet."""
    counts = []
    original_write = DataFrameWriter.parquet

    def counting_write(writer, path, **kwargs):
        original_write(writer, path, **kwargs)
        counts.append(spark.read.schema(writer._df.schema).parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", counting_write)
    return counts


@pytest.fixture
def shop():
    return Shop()


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends a shop's rows to the test extracts, one new file per table."""

    def append_extracts(shop: Shop) -> Extracts:
        return Extracts(spark, shop.write(tmp_path / "extracts"))

    return append_extracts

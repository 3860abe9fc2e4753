import random

import pytest

from paysieve.models.training import training_set
from paysieve.operators import running
from paysieve.operators.selection import select_features
from paysieve.session import build_session
from tests.awkward_tables import build_edge_case_tables, write_tables
from tests.support import create_df


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+ExitOnOutOfMemoryError",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure, monkeypatch):
    """Make small shuffles use all their partitions, as large shuffles do."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(running, "MIN_ROWS_PER_BLOCK", 1)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    tables = {
        name: table.slice(0, 0) for name, table in build_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="module")
def random_payments(spark):
    """Yield a synthetic payment training set with duplicates, large enough for multiple tasks and sampled binning."""
    rng, payments = random.Random(2), []
    for key in range(16_000):
        is_fraud = int(rng.random() < 0.3)
        amount = rng.gauss(is_fraud, 1)
        visits = rng.choice([0, 0, 1, 2 + is_fraud, 3, 300])
        age = rng.choice([0.0, amount + rng.gauss(is_fraud, 2)])
        shop = rng.choice("abcde" + "ab" * is_fraud)
        payments.append(
            (key, is_fraud, amount, visits, age, 0.1, shop, rng.choice([1, 1, 1, 4]))
        )
    feature_schema = "amount double, visits int, age double, fee double, shop string"
    payments_df = create_df(
        spark,
        f"transactionid long, isfraud int, {feature_schema}, _copies long",
        payments,
    )
    with training_set(
        payments_df, select_features(payments_df.schema)
    ) as training_data:
        yield training_data

import os
import random
import time

import pytest

from lendscope.session import build_session
from tests.helpers import read_table_rows, write_table

# Collected timestamps are converted to the process's time zone.
os.environ["TZ"] = "UTC"
time.tzset()

HOT_ID = 10_000_000_000

OPTIONAL_COLUMNS = {
    "listing_pages": ["http_status", "body"],
    "detail_pages": ["http_status", "body"],
    "loan_exports": ["content"],
    "loans": [
        "loan_date",
        "amount",
        "open_amount",
        "rate",
        "months",
        "title",
        "purpose",
    ],
    "tenders": ["investor_id", "addtime", "account", "channel"],
    "interbank_rates": ["m1", "m3", "m6", "y1"],
    "rate_series": ["rate"],
    "announcement_pages": ["body"],
    "announcement_files": ["content"],
    "place_names": ["short_name", "full_name"],
    "lookup_terms": ["term"],
    "network_pages": ["keywords", "html"],
    "pages": ["html"],
    "documents": ["text"],
}


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The tests run many tiny queries, so favor fast JIT compilation over full optimization.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the medium-sized sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def data_dir(tmp_path):
    """Create an empty directory for the test's input tables."""
    path = tmp_path / "data"
    path.mkdir()
    return str(path)


@pytest.fixture(scope="session")
def dirty_dir(spark, sample_dir, tmp_path_factory):
    """Copy the sample tables, adding nulls, duplicates and skew (one loan and one investor each get 1/3 of tenders)."""
    target_dir = str(tmp_path_factory.mktemp("dirty"))
    for table_name, nullable_columns in OPTIONAL_COLUMNS.items():
        rows = []
        for row in read_table_rows(sample_dir, table_name):
            # Seed by row key so that existing duplicates stay identical.
            rand = random.Random(
                f"{table_name} {next(iter(row.values()))} {row.get('rate_date')}"
            ).random
            for column in ("loan_id", "investor_id") if table_name == "tenders" else ():
                row[column] = HOT_ID if rand() < 1 / 3 else row[column]
            row |= {column: None for column in nullable_columns if rand() < 0.02}
            rows += [row] * (
                3
                if table_name in ("loans", "tenders", "rate_series") and rand() < 0.03
                else 1
            )
        random.Random(table_name).shuffle(rows)
        write_table(target_dir, table_name, rows)
    return target_dir

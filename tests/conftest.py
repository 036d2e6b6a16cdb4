import os
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import udf

from lastleg.schema import TABLE_SCHEMAS
from lastleg.session import build_session
from lastleg.sources.stored import StoredTable
from tests.awkward import make_edge_case_tables
from tests.builders import write_tables

# The tests run thousands of tiny jobs, so runtime is dominated by compilation, plan descriptions and file creation.
LOW_OVERHEAD_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.default.parallelism": "2",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Use a time zone with daylight saving time to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", {**LOW_OVERHEAD_SETTINGS, **settings})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def set_conf(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def apply_overrides(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(set_conf, monkeypatch):
    """Force the large-table code paths by disabling partition coalescing, broadcasts and the single-task fast path."""
    monkeypatch.setattr("lastleg.operators.ranking.SINGLE_TASK_ROWS", -1)
    monkeypatch.setattr("lastleg.operators.staging.BROADCAST_LIMIT_BYTES", -1)
    set_conf(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def stored_writes(monkeypatch):
    """Capture every DataFrame passed to ``StoredTable.replace`` during one test."""
    writes, original_replace = [], StoredTable.replace

    def spy_replace(table, df, *args, **kwargs):
        writes.append(df)
        original_replace(table, df, *args, **kwargs)

    monkeypatch.setattr(StoredTable, "replace", spy_replace)
    return writes


@pytest.fixture
def counted(spark):
    """Return a helper that instruments a DataFrame to increment an accumulator each time a row is read."""

    def track_row_reads(accumulator, df):
        return df.filter(
            udf(lambda: accumulator.add(1) or True, "boolean").asNondeterministic()()
        )

    return track_row_reads


@pytest.fixture
def shuffles_above(capsys, set_conf):
    """Return a helper that counts the shuffles between the scan of ``column`` and the root of the physical plan."""
    set_conf({"spark.sql.debug.maxToStringFields": "100"})

    def count_shuffles(df, column):
        df.explain()
        node_path = []
        for indent, node in re.findall(
            r"^([ :+-]*)(\w.*)", capsys.readouterr().out, re.MULTILINE
        ):
            node_path = [
                (depth, ancestor)
                for depth, ancestor in node_path
                if depth < len(indent)
            ] + [(len(indent), node)]
            if re.match(rf"FileScan parquet \[[^\]]*\b{column}#", node):
                return sum(ancestor.startswith("Exchange") for _, ancestor in node_path)
        raise AssertionError(f"no scan of {column}")

    return count_shuffles


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLE_SCHEMAS, [])
    )

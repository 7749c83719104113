"""Test helpers for building small inputs and comparing results."""

import itertools
import math
import re
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from dipwatch.runtime import create_local_df
from dipwatch.sources import files
from dipwatch.sql_specs import build_spec_sql

_INT = pa.int32()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TEXT = pa.string()
_FLAG = pa.bool_()
_DAY, _TIME = pa.date32(), pa.timestamp("us")
_TREE_TYPE = pa.struct(
    {"slots": pa.list_(_INT), "cuts": pa.list_(_DOUBLE), "leaves": pa.list_(_DOUBLE)}
)


def _trend_feed_columns(*value_columns):
    value_types = dict.fromkeys(value_columns, _INT)
    return dict(
        entity_id=_LONG,
        trend_date=_DAY,
        **value_types,
        is_partial=_FLAG,
        fetched_at=_TIME,
    )


# Landing table schemas, as written by the collectors.
COLUMNS = {
    "entities": dict(
        entity_id=_LONG,
        company=_TEXT,
        ticker=_TEXT,
        app_id=_TEXT,
        en_brand=_TEXT,
        ko_brand=_TEXT,
        tz=_TEXT,
        launch_date=_TEXT,
        market_cap=_DOUBLE,
        hotfix_answers=pa.list_(_TEXT),
    ),
    "price_bars": dict(
        ticker=_TEXT, bar_date=_DAY, close_price=_DOUBLE, volume=_LONG, fetched_at=_TIME
    ),
    "reviews": dict(
        review_id=_LONG,
        entity_id=_LONG,
        author_id=_LONG,
        lang=_TEXT,
        timestamp_created=_LONG,
        playtime=_LONG,
        voted_up=_FLAG,
        landed_at=_TIME,
    ),
    "review_pages": dict(
        page_id=_LONG,
        crawl_id=_LONG,
        entity_id=_LONG,
        lang=_TEXT,
        request_cursor=_TEXT,
        http_status=_INT,
        body=_TEXT,
        fetched_at=_TIME,
    ),
    "patches": dict(
        entity_id=_LONG,
        patch_date=_TEXT,
        patch_day=_TEXT,
        patch_time=_TEXT,
        patch_title=_TEXT,
        build_id=_TEXT,
        patch_link=_TEXT,
    ),
    "patch_pages": dict(
        page_id=_LONG, entity_id=_LONG, url=_TEXT, html=_TEXT, fetched_at=_TIME
    ),
    "trend_en": _trend_feed_columns(
        "en_crash", "en_bug", "en_optimization", "en_patch"
    ),
    "trend_ko": _trend_feed_columns(
        "ko_optimization", "ko_bug", "ko_patch", "ko_update"
    ),
    "trend_phrases": dict(
        entity_id=_LONG,
        raw_keyword=_TEXT,
        trend_date=_DAY,
        interest=_INT,
        fetched_at=_TIME,
    ),
    "term_taxonomy": dict(term=_TEXT, lang=_TEXT, category=_TEXT, keyword=_TEXT),
    "signal_history": dict(
        game_id=_LONG,
        company=_TEXT,
        obs_date=_DAY,
        close_price=_DOUBLE,
        volume=_LONG,
        negative_pct=_DOUBLE,
        trend_value=_DOUBLE,
        hotfix_count=_LONG,
        market_cap=_DOUBLE,
    ),
    "model_bundles": dict(
        bundle_name=_TEXT,
        features=pa.list_(_TEXT),
        threshold=_DOUBLE,
        metrics=pa.struct(
            dict.fromkeys(("precision_rate", "recall_rate", "pr_auc"), _DOUBLE)
        ),
        meta_bias=_DOUBLE,
        learners=pa.list_(
            pa.struct({"weight": _DOUBLE, "trees": pa.list_(_TREE_TYPE)})
        ),
    ),
}


def make_arrow_table(name, rows):
    """Build an Arrow landing table from dicts (missing columns become null) or from tuples in column order."""
    records = [
        row if isinstance(row, dict) else dict(zip(COLUMNS[name], row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(COLUMNS[name]))


def make_landing_df(spark, name, rows):
    """Build a DataFrame with the schema of the named landing table."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_df(spark, schema, rows):
    """Build a DataFrame from tuples and a flat DDL schema string."""
    names = [field.split()[0] for field in schema.split(",")]
    return create_local_df(
        spark, [dict(zip(names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder, **tables):
    """Write each table as a single Parquet file and return the input directory."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), Path(folder) / f"{name}.parquet")
    return str(folder)


def append_table_file(folder, name, rows):
    """Append a Parquet part file to a table directory."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet",
    )


def read_table(folder, name):
    """Read a landing table as a list of dicts."""
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def run_sql(folder, sql):
    """Run a DuckDB query over the tables in an input directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        return connection.sql(sql).to_arrow_table()


def run_spec_sql(folder, job):
    """Run a job's SQL spec against an input directory."""
    return run_sql(folder, build_spec_sql(job))


def records(result):
    """Convert a DataFrame or Arrow table to a list of dicts. Lists are returned unchanged."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.to_pylist() if isinstance(table, pa.Table) else table


def sorted_tuples(result, *columns):
    """Return the given columns (all by default) as a sorted list of tuples, nulls first."""
    rows = (tuple(row[column] for column in columns or row) for row in records(result))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual, expected):
    """Assert that columns and rows match, ignoring row order and comparing doubles to about nine decimal places."""
    actual_rows, expected_rows = (
        sorted(records(result), key=_order) for result in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert list(left) == list(right)
        assert all(
            _is_close(left[column], right[column]) for column in left
        ), f"\n{left}\n{right}"
    assert len(actual_rows) == len(expected_rows)


def _order(row):
    values = [row[column] for column in sorted(row)]
    non_floats = [value for value in values if not isinstance(value, float)]
    return repr(non_floats), [value for value in values if isinstance(value, float)]


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return type(left) is type(right) and left == right


@contextmanager
def crash_at_commit(table_name, skip=0, after=False):
    """Simulate a crash once a table's data files are written, either just before or just after the commit."""
    create_marker = files.create_marker
    commit_counter = itertools.count()

    def create_marker_or_fail(spark, path):
        should_fail = (
            f"/{table_name}/_commits/" in path and next(commit_counter) >= skip
        )
        if after or not should_fail:
            create_marker(spark, path)
        if should_fail:
            raise OSError("simulated crash")

    with mock.patch.object(
        files, "create_marker", create_marker_or_fail
    ), pytest.raises(Exception, match="simulated crash"):
        yield


@contextmanager
def session_settings(spark, settings):
    """Override Spark session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)


def list_commits(folder):
    """Return the sorted relative paths of the commit markers of all tables under a directory."""
    return sorted(
        str(path.relative_to(folder)) for path in Path(folder).rglob("_commits/[0-9]*")
    )


@contextmanager
def executed_plans(spark):
    """Yield a list that is filled on exit with each Spark action's final physical plan, as text with full paths."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def list_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
            status_store.executionsList()
        )

    last_id = max(
        (execution.executionId() for execution in list_executions()), default=-1
    )
    with session_settings(
        spark,
        {
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        yield plans
    descriptions = (
        e.physicalPlanDescription()
        for e in list_executions()
        if e.executionId() > last_id
    )
    # Spark may lose the plan description when actions run concurrently.
    plans.extend(
        text.partition("== Initial Plan ==")[0] for text in descriptions if text
    )


def count_scans(plans, path):
    """Count the FileScan nodes in the plans whose location contains the given path."""
    return sum(
        len(re.findall(rf"FileScan .*Location: [^\]]*{re.escape(path)}", plan))
        for plan in plans
    )

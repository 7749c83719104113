"""Tests for resolving Hadoop URIs for executor tasks and writing named files. No network access is required."""

import os
import pickle

import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from dipwatch.errors import UnsupportedLocationError
from dipwatch.plans.exchange import data_folder_export
from dipwatch.plans.folder_merge import merge_data_folder
from dipwatch.sources import named_csv
from dipwatch.sources.task_files import FolderSpec, resolve_uri, get_folder_spec
from tests.support import session_settings


@pytest.mark.parametrize(
    ("address", "kind", "path", "options"),
    [
        ("file:/data/a b%20#?", "LocalFileSystem", "/data/a b%20#?", {}),
        ("file:///data/", "LocalFileSystem", "/data", {}),
        (
            "hdfs://namenode:8020/data",
            "HadoopFileSystem",
            "/data",
            {"host": "hdfs://namenode", "port": 8020},
        ),
        (
            "viewfs://cluster/data",
            "HadoopFileSystem",
            "/data",
            {"host": "viewfs://cluster", "port": 0},
        ),
        *(
            (f"{scheme}://bucket/a b/별", "S3FileSystem", "bucket/a b/별", {})
            for scheme in ("s3", "s3a", "S3N")
        ),
        ("s3a://bucket", "S3FileSystem", "bucket", {}),
        ("gs://bucket/data", "GcsFileSystem", "bucket/data", {}),
        (
            "abfss://box@account.dfs.core.windows.net/data",
            "AzureFileSystem",
            "box/data",
            {"account_name": "account"},
        ),
    ],
)
def test_resolves_hadoop_uri_schemes(address, kind, path, options):
    assert resolve_uri(address, {}.get) == FolderSpec(kind, path, options)


def test_s3_uses_session_conf_with_per_bucket_overrides(spark):
    # The credentials and hosts are dummy test values.
    session = spark.newSession()
    conf = {
        "fs.s3a.endpoint": "general.invalid",
        "fs.s3a.bucket.risk.endpoint": "http://own.invalid:9000",
        "fs.s3a.endpoint.region": "eu-west-1",
        "fs.s3a.path.style.access": "true",
        "fs.s3a.access.key": "made-up-id",
        "fs.s3a.secret.key": "made-up-secret",
    }
    for name, value in conf.items():
        session.conf.set(name, value)
    folder_spec = get_folder_spec(session, "s3a://risk/data")
    connection = pickle.loads(pickle.dumps(folder_spec)).connect()
    assert (connection.path, connection.is_object_store) == ("risk/data", True)
    assert connection.file_system == fs.S3FileSystem(
        region="eu-west-1",
        endpoint_override="own.invalid:9000",
        scheme="http",
        access_key="made-up-id",
        secret_key="made-up-secret",
    )
    assert "secret" not in repr(folder_spec)
    assert (
        get_folder_spec(session, "s3a://other/data").options["endpoint_override"]
        == "general.invalid"
    )


def test_rejects_unsupported_location_before_reading_input(spark, tmp_path):
    with pytest.raises(UnsupportedLocationError, match="ftp://host.invalid/data.*s3a"):
        data_folder_export(spark, str(tmp_path), "ftp://host.invalid/data")
    with pytest.raises(UnsupportedLocationError, match="container@account"):
        merge_data_folder(spark, str(tmp_path), "abfs://no-account/data", "history.csv")


def test_failed_write_preserves_existing_file_and_leaves_no_temp_file(spark, tmp_path):
    connection = get_folder_spec(spark, str(tmp_path)).connect()
    with connection.publish("a.csv") as stream:
        stream.write(b"old")
    with pytest.raises(OSError, match="simulated"), connection.publish(
        "a.csv"
    ) as stream:
        stream.write(b"half")
        raise OSError("simulated")
    assert os.listdir(tmp_path) == ["a.csv"]
    assert [connection.open_if_present(name).read() for name in ("a.csv", "b.csv")] == [
        b"old",
        b"",
    ]


def test_file_spanning_multiple_arrow_batches_is_complete_and_ordered(spark, tmp_path):
    df = spark.range(1000).select(
        F.expr("least(id % 9, 3) || '.csv' AS file_name"),
        F.lpad("id", 4, "0").alias("n"),
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}
    ):
        named_csv.write_lines(
            named_csv.to_csv_lines(df, {"n": "N"}, ["n"]), str(tmp_path)
        )
    for file_index in range(4):
        expected_lines = [
            f"{n:04d}\n" for n in range(1000) if min(n % 9, 3) == file_index
        ]
        assert (tmp_path / f"{file_index}.csv").read_text() == "".join(
            ["\ufeffN\n", *expected_lines]
        )

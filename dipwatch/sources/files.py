"""File system helpers for operations the DataFrame API lacks, on any file system that Spark supports."""

import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def entries(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield the entry names in ``folder``, in no particular order."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        yield statuses.next().getPath().getName()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_to_regex(spark: SparkSession, pattern: str) -> str:
    """Convert a glob to a regular expression that matches the same names as Spark's readers."""
    return rf"(?s)\A(?:{spark._jvm.org.apache.hadoop.fs.GlobPattern.compile(pattern).pattern()})\z"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with its scheme, in the form Spark uses to report file paths."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def iter_names_descending(
    spark: SparkSession, folder: str, pattern: str
) -> Iterator[str]:
    """Iterate in descending order over the names in ``folder`` that match a glob, fetching each name lazily."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    return (
        status.getPath().getName()
        for status in reversed(fs.globStatus(hadoop_path) or ())
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it exists. It has no content, so readers never see a partial write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def get_hadoop_conf_lookup(spark: SparkSession) -> Callable[[str], str | None]:
    """Return a function that looks up keys in the session's Hadoop configuration."""
    return spark._jsparkSession.sessionState().newHadoopConf().get


def get_min_split_bytes(spark: SparkSession) -> int:
    """Return the size in bytes up to which Spark never splits a file across tasks."""
    sql_conf = spark._jsparkSession.sessionState().conf()
    return min(sql_conf.filesMaxPartitionBytes(), sql_conf.filesOpenCostInBytes())


def count_listed_files(df: DataFrame) -> int:
    """Count the input files of a scan without fetching their names. Includes empty files that Spark will not open."""
    return len(df._jdf.inputFiles())

"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _to_scala_seq(spark: SparkSession, array: JavaObject) -> JavaObject:
    return spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(array)


def list_names_descending(
    spark: SparkSession, folder: str, pattern: str
) -> Iterator[str]:
    """List the names in a folder that match a glob, in descending order; empty if the folder does not exist."""
    file_system, path = resolve_hadoop_path(spark, f"{folder}/{pattern}")
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.globStatus(path)
    )
    # Fetch all paths as one string to avoid several Py4J calls per name.
    listing = _to_scala_seq(spark, paths).mkString("\n")
    return (line.rpartition("/")[2] for line in reversed(listing.splitlines()))


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file of a scan, including empty files that Spark skips."""
    spark = df.sparkSession
    uris = _to_scala_seq(spark, df._jdf.inputFiles())
    uri_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


def get_folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, path = resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file, failing if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()

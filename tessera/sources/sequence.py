"""SequenceFile records: ``LongWritable`` key → ``Text`` line of numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.operators.numbering import number_as_read
from tessera.sources.files import data_files

SEQUENCE_SCHEMA = T.StructType(
    [
        T.StructField("rec_key", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("seq", T.LongType()),
    ]
)


def read_sequence_records(spark: SparkSession, path: str) -> DataFrame:
    """Read ``SequenceFile<LongWritable, Text>`` files as ``(rec_key, line, seq)``.

    ``seq`` is the record's position in read order: files by name, then the
    order within each file. A later record of the same key wins when the
    points table is loaded. SequenceFiles have no DataFrame reader, so this is
    the one RDD step; rows become a DataFrame at once. The files are read once:
    the records are checkpointed, and whatever is built from them starts there.
    """
    paths = data_files(spark, path)
    if not paths:
        return spark.createDataFrame([], SEQUENCE_SCHEMA)
    rdd = spark.sparkContext.sequenceFile(",".join(p.replace(",", "\\,") for p in paths), "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text")
    records = spark.createDataFrame(rdd.map(lambda kv: (int(kv[0]), kv[1])), SEQUENCE_SCHEMA[:2])
    return number_as_read(records, "seq")

"""Hadoop SequenceFiles: a splittable binary key/value format that Spark only supports via RDDs.

Reads and writes go through Spark's Java API to avoid serializing records to Python. This also
preserves their types, whereas Python would infer a number's width from its magnitude.
"""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.functions.text import to_hex
from batchyard.runtime.storage import require_input_exists, require_output_absent
from batchyard.runtime.workspace import new_scratch_path

# Hadoop class names and configuration keys for SequenceFile I/O.
WRITABLES = {
    "binary": "org.apache.hadoop.io.BytesWritable",
    "string": "org.apache.hadoop.io.Text",
    "boolean": "org.apache.hadoop.io.BooleanWritable",
    "int": "org.apache.hadoop.io.IntWritable",
    "bigint": "org.apache.hadoop.io.LongWritable",
    "float": "org.apache.hadoop.io.FloatWritable",
    "double": "org.apache.hadoop.io.DoubleWritable",
}
INPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.input.SequenceFileInputFormat"
OUTPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
LAZY_OUTPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.output.LazyOutputFormat"
LAZY_FORMAT_SETTING = "mapreduce.output.lazyoutputformat.outputformat"
COMPRESS_SETTING = "mapreduce.output.fileoutputformat.compress"
COMPRESS_TYPE_SETTING = "mapreduce.output.fileoutputformat.compress.type"
RECURSIVE_SETTING = "mapreduce.input.fileinputformat.input.dir.recursive"
COMPRESSIONS = ("none", "record", "block")
BYTE_TYPES = ("binary", "string")


def write_sequence(pairs: DataFrame, path: str, compression: str = "none") -> None:
    """Write ``rec_key`` and ``rec_value`` to one ``part-r-N`` file per non-empty partition N."""
    if compression not in COMPRESSIONS:
        raise ValueError(
            f"unknown compression {compression!r}; choose from {COMPRESSIONS}"
        )
    pairs = pairs.select("rec_key", "rec_value")
    types = [data_type for _, data_type in pairs.dtypes]
    if not set(types) <= WRITABLES.keys():
        raise ValueError(f"cannot write {types}; cast to one of {list(WRITABLES)}")
    spark = pairs.sparkSession
    require_output_absent(spark, path)
    settings = {
        LAZY_FORMAT_SETTING: OUTPUT_FORMAT,
        COMPRESS_SETTING: str(compression != "none").lower(),
        COMPRESS_TYPE_SETTING: compression.upper(),
    }
    api = spark._jvm.org.apache.spark.api
    pair_rdd = getattr(pairs._jdf, "as")(_pair_encoder(spark, *types)).rdd()
    writable_rdd = _convert_rdd(spark, pair_rdd, api.python.JavaToWritableConverter())
    api.java.JavaPairRDD.fromJavaRDD(writable_rdd.toJavaRDD()).saveAsNewAPIHadoopFile(
        path,
        *_load_java_classes(spark, *map(WRITABLES.get, types), LAZY_OUTPUT_FORMAT),
        _build_hadoop_conf(spark, settings),
    )


def export_pairs(pairs: DataFrame, compression: str = "none") -> str:
    """Export pairs as SequenceFiles for a file-based job and return the new scratch directory."""
    path = new_scratch_path(pairs.sparkSession, "pairs")
    write_sequence(pairs, path, compression)
    return path


def read_sequence(
    spark: SparkSession, path: str, key_type: str = "binary", value_type: str = "binary"
) -> DataFrame:
    """Recursively read 'binary' or 'string' pairs from ``path`` as ``rec_key`` and ``rec_value``.

    As with text lines, ``file_path``, ``split_start`` and ``read_no`` define the record order.
    """
    if not {key_type, value_type} <= set(BYTE_TYPES):
        raise ValueError(f"use read_typed_sequence for types other than {BYTE_TYPES}")
    require_input_exists(spark, path)

    def decode_writable(name: str, data_type: str) -> Column:
        """Trim the buffer to the current record's length, since the reader reuses it, and cast."""
        return (
            F.substr(f"{name}.bytes", F.lit(1), f"{name}.length")
            .cast(data_type)
            .alias(name)
        )

    encoders = spark._jvm.org.apache.spark.sql.Encoders
    classes = _load_java_classes(spark, WRITABLES[key_type], WRITABLES[value_type])
    writable_rdd = _read_hadoop_rdd(spark, path, key_type, value_type)
    buffers = _rdd_to_df(
        spark, writable_rdd, encoders.tuple(*map(encoders.bean, classes))
    )
    pairs = buffers.select(
        decode_writable("rec_key", key_type), decode_writable("rec_value", value_type)
    )
    return with_source_metadata(pairs)


def read_typed_sequence(
    spark: SparkSession, path: str, key_type: str, value_type: str
) -> DataFrame:
    """Read ``rec_key`` and ``rec_value``, with added support for numeric, boolean and map types.

    Only maps are serialized through Python. For other types, use ``with_source_metadata`` to add
    the ordering columns.
    """
    require_input_exists(spark, path)
    if not {key_type, value_type} <= WRITABLES.keys():
        python_rdd = spark.sparkContext.sequenceFile(path)
        return spark.createDataFrame(
            python_rdd, f"rec_key {key_type}, rec_value {value_type}"
        )
    converter = spark._jvm.org.apache.spark.api.python.WritableToJavaConverter(None)
    pair_rdd = _convert_rdd(
        spark, _read_hadoop_rdd(spark, path, key_type, value_type), converter
    )
    return _rdd_to_df(spark, pair_rdd, _pair_encoder(spark, key_type, value_type))


def with_source_metadata(pairs: DataFrame) -> DataFrame:
    """Prepend ``file_path``, ``split_start`` and ``read_no``. Call directly after reading."""
    return pairs.select(
        F.input_file_name().alias("file_path"),
        F.input_file_block_start().alias("split_start"),
        F.monotonically_increasing_id().alias("read_no"),
        "*",
    )


def _load_java_classes(spark: SparkSession, *names: str) -> list[JavaObject]:
    return list(map(spark._jvm.java.lang.Class.forName, names))


def _build_hadoop_conf(spark: SparkSession, settings: dict[str, str]) -> JavaObject:
    conf = spark._jvm.org.apache.hadoop.conf.Configuration(
        spark._jsc.hadoopConfiguration()
    )
    for key, value in settings.items():
        conf.set(key, value)
    return conf


def _read_hadoop_rdd(spark: SparkSession, path: str, *types: str) -> JavaObject:
    classes = _load_java_classes(spark, INPUT_FORMAT, *map(WRITABLES.get, types))
    conf = _build_hadoop_conf(spark, {RECURSIVE_SETTING: "true"})
    return spark._jsc.newAPIHadoopFile(path, *classes, conf).rdd()


def _convert_rdd(
    spark: SparkSession, pair_rdd: JavaObject, converter: JavaObject
) -> JavaObject:
    hadoop_util = spark._jvm.org.apache.spark.api.python.PythonHadoopUtil
    return hadoop_util.convertRDD(pair_rdd, converter, converter)


def _pair_encoder(spark: SparkSession, *types: str) -> JavaObject:
    encoders = spark._jvm.org.apache.spark.sql.Encoders
    encoder_names = ["LONG" if name == "bigint" else name.upper() for name in types]
    return encoders.tuple(*(getattr(encoders, name)() for name in encoder_names))


def _rdd_to_df(
    spark: SparkSession, pair_rdd: JavaObject, encoder: JavaObject
) -> DataFrame:
    dataset = spark._jsparkSession.createDataset(pair_rdd, encoder)
    return DataFrame(dataset.toDF(), spark).toDF("rec_key", "rec_value")


def as_text(pairs: DataFrame) -> DataFrame:
    """Convert keys and values to strings, hex-encoding binary columns."""
    types = dict(pairs.dtypes)
    return pairs.withColumns(
        {
            name: (
                to_hex(F.col(name))
                if types[name] == "binary"
                else F.col(name).cast("string")
            )
            for name in ("rec_key", "rec_value")
        }
    )


def as_bytes(pairs: DataFrame) -> DataFrame:
    """Convert keys and values to raw bytes: UTF-8 for strings and big-endian for numbers."""
    types = dict(pairs.dtypes)
    return pairs.withColumns(
        {
            name: _to_raw_bytes(F.col(name), types[name])
            for name in ("rec_key", "rec_value")
        }
    )


def _to_raw_bytes(value: Column, data_type: str) -> Column:
    if data_type in ("binary", "string"):
        return value.cast("binary")
    if data_type == "double":
        value = F.reflect(F.lit("java.lang.Double"), F.lit("doubleToLongBits"), value)
    elif data_type == "float":
        value = F.reflect(F.lit("java.lang.Float"), F.lit("floatToIntBits"), value)
    width = {"boolean": 1, "int": 4, "float": 4, "bigint": 8, "double": 8}[data_type]
    return F.substring(
        F.unhex(F.lpad(F.hex(value.cast("bigint")), 16, "0")), -width, width
    )

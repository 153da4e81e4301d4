"""Container formats: Avro, SequenceFile, Parquet and schema evolution.

Avro is addressed by its file-format class, which works whether or not the
``avro`` short name is registered in a deployment.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

# Hadoop class names used by SequenceFile reads and writes.
SEQUENCE_OUTPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
WRITABLES = {
    "int": "org.apache.hadoop.io.IntWritable",
    "bigint": "org.apache.hadoop.io.LongWritable",
    "string": "org.apache.hadoop.io.Text",
    "double": "org.apache.hadoop.io.DoubleWritable",
    "binary": "org.apache.hadoop.io.BytesWritable",
}
CODECS = {
    "deflate": "org.apache.hadoop.io.compress.DefaultCodec",
    "gzip": "org.apache.hadoop.io.compress.GzipCodec",
    "bzip2": "org.apache.hadoop.io.compress.BZip2Codec",
}


def write_avro(df: DataFrame, path: str, codec: str = "snappy", schema: str | None = None, record_name: str | None = None, mode: str = "errorifexists") -> None:
    """Write Avro data files with ``codec`` (snappy, deflate, bzip2, xz, zstandard or uncompressed).

    ``schema`` is an Avro schema in JSON; it is stored in every file.
    """
    writer = df.write.format(AVRO).mode(mode).option("compression", codec)
    if schema:
        writer = writer.option("avroSchema", schema)
    if record_name:
        writer = writer.option("recordName", record_name)
    writer.save(path)


def read_avro(spark: SparkSession, path: str, reader_schema: str | None = None) -> DataFrame:
    """Read Avro files with their own schema, or resolved against ``reader_schema`` (JSON)."""
    reader = spark.read.format(AVRO)
    if reader_schema:
        reader = reader.option("avroSchema", reader_schema)
    return reader.load(path)


def avro_schema_of(df_schema: T.StructType, name: str, renames: dict[str, str] | None = None) -> dict:
    """An Avro record schema (as a dict) for a Spark schema; all fields nullable."""
    renames = renames or {}

    def avro_type(dt: T.DataType):
        if isinstance(dt, T.LongType):
            return "long"
        if isinstance(dt, T.IntegerType):
            return "int"
        if isinstance(dt, T.StringType):
            return "string"
        if isinstance(dt, T.DoubleType):
            return "double"
        if isinstance(dt, T.FloatType):
            return "float"
        if isinstance(dt, T.BooleanType):
            return "boolean"
        if isinstance(dt, T.BinaryType):
            return "bytes"
        if isinstance(dt, T.DateType):
            return {"type": "int", "logicalType": "date"}
        if isinstance(dt, T.DecimalType):
            return {"type": "bytes", "logicalType": "decimal", "precision": dt.precision, "scale": dt.scale}
        if isinstance(dt, T.ArrayType):
            return {"type": "array", "items": ["null", avro_type(dt.elementType)]}
        raise TypeError(f"no Avro mapping for {dt}")

    fields = [{"name": renames.get(f.name, f.name), "type": ["null", avro_type(f.dataType)]} for f in df_schema.fields]
    return {"type": "record", "name": name, "fields": fields}


def evolve_avro_schema(stored: dict, renames: dict[str, str], added: list[dict]) -> str:
    """A reader schema: ``renames`` maps a new field name to its old one (kept as an alias);
    ``added`` lists new Avro fields, with a ``default`` where one applies."""
    fields = []
    for field in stored["fields"]:
        new_name = next((new for new, old in renames.items() if old == field["name"]), field["name"])
        entry = dict(field, name=new_name)
        if new_name != field["name"]:
            entry["aliases"] = [field["name"]]
        fields.append(entry)
    return json.dumps({**stored, "fields": fields + list(added)})


def read_evolved_parquet(spark: SparkSession, path: str, schema: T.StructType, renames: dict[str, str], defaults: dict) -> DataFrame:
    """Read Parquet written under an older schema into ``schema``.

    A renamed field is read from its old name; an added field takes its
    default (or null). Stored nulls stay null. A stored field whose type
    cannot be read as the new type raises ``TypeError``.
    """
    stored = spark.read.parquet(path)
    stored_types = {f.name: f.dataType for f in stored.schema.fields}
    cols = []
    for field in schema.fields:
        source = renames.get(field.name, field.name)
        if source in stored_types:
            if not _can_read(stored_types[source], field.dataType):
                raise TypeError(f"field {field.name}: stored {stored_types[source]} cannot be read as {field.dataType}")
            cols.append(F.col(source).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return stored.select(*cols)


def _can_read(stored: T.DataType, wanted: T.DataType) -> bool:
    if stored == wanted:
        return True
    widening = {
        T.IntegerType: (T.LongType, T.FloatType, T.DoubleType),
        T.LongType: (T.FloatType, T.DoubleType),
        T.FloatType: (T.DoubleType,),
    }
    return isinstance(wanted, widening.get(type(stored), ()))


def project_to_schema(df: DataFrame, schema: T.StructType | str) -> DataFrame:
    """Keep only the fields of ``schema``, in its order; a field the source lacks raises."""
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"fields not in the source: {missing}")
    return df.to(schema)


def write_sequence_file(df: DataFrame, path: str, key: str, value: str, codec: str | None = "deflate", block: bool = True) -> None:
    """Write (key, value) records to a Hadoop SequenceFile, block-compressed by default.

    PySpark reaches Hadoop output formats only through an RDD of pairs, so
    this is the one writer here that hands rows to Python.
    """
    key_type = df.schema[key].dataType.simpleString()
    value_type = df.schema[value].dataType.simpleString()
    conf = {}
    if codec:
        conf = {
            "mapreduce.output.fileoutputformat.compress": "true",
            "mapreduce.output.fileoutputformat.compress.type": "BLOCK" if block else "RECORD",
            "mapreduce.output.fileoutputformat.compress.codec": CODECS[codec],
        }
    pairs = df.select(key, value).rdd.map(tuple)
    pairs.saveAsNewAPIHadoopFile(path, SEQUENCE_OUTPUT_FORMAT, WRITABLES[key_type], WRITABLES[value_type], conf=conf)


def read_sequence_file(spark: SparkSession, path: str, key_type: str = "int", value_type: str = "string") -> DataFrame:
    """Key/value rows of a SequenceFile with the stored Writable types."""
    rdd = spark.sparkContext.sequenceFile(path, WRITABLES[key_type], WRITABLES[value_type])
    return spark.createDataFrame(rdd, f"key {key_type}, value {value_type}")

"""Interchange with Hadoop's own SequenceFile reader and writer (the jars that
ship with Spark), so that a mistake shared by our writer and reader cannot
hide behind a round trip through our code alone."""

import pyarrow.fs as pafs
import pytest
from pairflow.sources import seqfile as sq


def _hadoop(spark):
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    io = jvm.org.apache.hadoop.io
    # Read typed-bytes records as raw bytes: the class name maps to BytesWritable.
    io.WritableName.addName(jvm.java.lang.Class.forName("org.apache.hadoop.io.BytesWritable"),
                            sq.TYPED_BYTES_CLASS)
    return jvm, conf, io


def test_standard_classes_become_typed_columns(spark, tmp_path):
    jvm, conf, io = _hadoop(spark)
    kinds = io.SequenceFile.CompressionType
    cases = {"Text": ("string", "é x"), "BytesWritable": ("binary", b"\x00\xff"), "BooleanWritable": ("boolean", True), "ByteWritable": ("tinyint", -3),
             "IntWritable": ("int", -70000), "LongWritable": ("bigint", 2**40), "FloatWritable": ("float", 0.5), "DoubleWritable": ("double", -0.0),
             "VIntWritable": ("int", -70000), "VLongWritable": ("bigint", 2**40)}
    name = lambda x: jvm.java.lang.Class.forName("org.apache.hadoop.io." + x)
    for n, (kind, (ddl, value)) in enumerate(cases.items()):
        p = jvm.org.apache.hadoop.fs.Path(f"file://{tmp_path}/{kind}/f")
        writer = io.SequenceFile.createWriter(p.getFileSystem(conf), conf, p, name("LongWritable"), name(kind), [kinds.NONE, kinds.RECORD, kinds.BLOCK][n % 3])
        given = getattr(io, kind)(bytearray(value) if kind == "BytesWritable" else value)
        for key in range(100):
            writer.append(io.LongWritable(key), given)
        writer.close()
        rows = sq.read_pairs(spark, f"{tmp_path}/{kind}", split_size=300, schema=f"key long, value {ddl}").collect()
        assert sorted(r.key for r in rows) == list(range(100))
        assert {repr(r.value) for r in rows} == {repr(b"\x00\x00\x00\x00\x02" + value if ddl == "binary" else value)}
    p = jvm.org.apache.hadoop.fs.Path(f"file://{tmp_path}/other/f")
    io.SequenceFile.createWriter(p.getFileSystem(conf), conf, p, name("LongWritable"), name("MD5Hash"), kinds.NONE).close()
    with pytest.raises(Exception, match="MD5Hash"):
        sq.read_pairs(spark, f"{tmp_path}/other").collect()

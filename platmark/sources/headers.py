"""CSV header detection, so that each file can be read with its own column layout."""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from pyspark.sql import SparkSession

Paths = str | list[str]
Header = tuple[str, ...]

_HEADER_READ_BYTES = 2**14
_MAX_OPEN_FILES = 16


def group_files_by_header(spark: SparkSession, paths: Paths) -> dict[Header, Paths]:
    """Group CSV files by header, reading only the first bytes of each file.

    Unlike Spark's header handling, this preserves column names verbatim, apart from dropping invalid
    UTF-8 bytes. Empty files are skipped; if every file is empty, the header is an empty tuple.
    """
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    codec_factory = getattr(
        jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(hadoop_conf)

    def read_header(uri: str) -> tuple[Header, str]:
        path = getattr(jvm, "org.apache.hadoop.fs.Path")(
            getattr(jvm, "java.net.URI")(uri)
        )
        raw_stream = path.getFileSystem(hadoop_conf).open(path)
        codec = codec_factory.getCodec(path)
        with closing(
            codec.createInputStream(raw_stream) if codec else raw_stream
        ) as stream:
            buffer, records = b"", []
            while len(records) < 2 and (
                chunk := stream.readNBytes(max(len(buffer), _HEADER_READ_BYTES))
            ):
                buffer += chunk
                text = io.StringIO(buffer.decode("utf-8-sig", "ignore"), newline="")
                records = [record for record in csv.reader(text) if record]
        return tuple(records[0]) if records else (), re.sub(
            r"[\\*?{}[\]]", r"\\\g<0>", str(path)
        )

    files_by_header = defaultdict(list)
    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        for header, file in pool.map(
            read_header, sorted(spark.read.text(paths).inputFiles())
        ):
            if header:
                files_by_header[header].append(file)
    return (
        dict(files_by_header)
        if len(files_by_header) > 1
        else {next(iter(files_by_header), ()): paths}
    )

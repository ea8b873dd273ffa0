"""The `warc` Python data source for reading and writing WARC archives.

Each row is one record: the `HEADER_COLUMNS`, an `other_headers` map, and the content block, which is split into
`http_headers` and `payload` for HTTP messages. Payloads are returned as stored. Missing headers are null.

Files are opened through PyArrow filesystems, so the given URI must be accessible from the executors.
"""

import io
import operator
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanloom.llm.warc_format import encode_record, read_records

# Maps each column name to its WARC header.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
OTHER_COLUMNS = ("other_headers", "http_headers", "payload", "file")
FILE_EXTENSIONS = (".warc", ".warc.gz", ".wet", ".wet.gz", ".wat", ".wat.gz")
PUSHDOWN_SETTING = "spark.sql.python.filterPushdown.enabled"

PARTITION_BYTES = 128 << 20
BATCH_BYTES = 4 << 20

_COLUMN_TYPES = {
    "content_length": "long",
    "other_headers": "map<string, string>",
    "payload": "binary",
}
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
_NULL_PREDICATES = {
    datasource.IsNull: lambda value, _: value is None,
    datasource.IsNotNull: lambda value, _: value is not None,
    datasource.EqualNullSafe: lambda value, predicate: value == predicate.value,
}


class WarcSource(datasource.DataSource):
    """Data source for WARC archives. Supports these options in addition to `path`:

    - `header.<column>`: name of an extra header to read and write as that string column.
    - `partitionBytes`: target input partition size when reading, and the size at which to roll over to a new file
      when writing. Files are not splittable, since gzip member boundaries can't be found from an arbitrary offset.
    - `compressionLevel`: 0 to 9, or `none`. Defaults to 1.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _schema([*_header_columns(self.options), *OTHER_COLUMNS])

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("Archives are only added to; use the mode `append`.")
        return WarcWriter(self.options)


class WarcReader(datasource.DataSourceReader):
    """Applies pushed-down filters to headers, reading a block only if the record matches and the schema needs it."""

    def __init__(self, options: Mapping[str, str], schema: StructType):
        self._path = _resolve_path(options["path"])
        self._partition_bytes = int(options.get("partitionbytes", PARTITION_BYTES))
        self._headers = {
            column: header.lower()
            for column, header in _header_columns(options).items()
        }
        self._schema = to_arrow_schema(schema)
        self._predicates: list[datasource.Filter] = []
        if unknown_columns := set(schema.names) - {*self._headers, *OTHER_COLUMNS}:
            raise ValueError(f"WARC records have no columns {sorted(unknown_columns)}.")

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterator[datasource.Filter]:
        for predicate in filters:
            condition = (
                predicate.child if isinstance(predicate, datasource.Not) else predicate
            )
            if (
                type(condition) in _COMPARISONS | _NULL_PREDICATES
                and ".".join(condition.attribute) in self._headers
            ):
                self._predicates.append(predicate)
            else:
                yield predicate

    def partitions(self) -> list[datasource.InputPartition]:
        file_groups, group_bytes = [[]], 0
        for file in sorted(
            _list_archives(self._path), key=lambda file: (-file.size, file.path)
        ):
            if file_groups[-1] and group_bytes + file.size > self._partition_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(file.path)
            group_bytes += file.size
        return [datasource.InputPartition(paths) for paths in file_groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in partition.value:
            for headers, block in self._records(path):
                rows.append(self._row(headers, block) | {"file": path})
                buffered_bytes += len(block or b"") + sum(map(len, headers.values()))
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, self._schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _records(self, path: str) -> Iterator[tuple]:
        def matches_filters(headers: dict[str, str]) -> bool:
            return all(
                self._holds(predicate, headers) for predicate in self._predicates
            )

        filesystem, _ = fs.FileSystem.from_uri(self._path)
        with io.BufferedReader(filesystem.open_input_file(path), 1 << 20) as file:
            try:
                yield from read_records(
                    file,
                    matches_filters,
                    bool({"payload", "http_headers"} & set(self._schema.names)),
                )
            except (ValueError, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error

    def _holds(
        self, predicate: datasource.Filter, headers: dict[str, str]
    ) -> bool | None:
        """Evaluate a predicate with SQL three-valued logic: comparing a missing header gives None, even if negated."""
        if isinstance(predicate, datasource.Not):
            child_result = self._holds(predicate.child, headers)
            return None if child_result is None else not child_result
        value = self._value(predicate.attribute[0], headers)
        if type(predicate) in _NULL_PREDICATES:
            return _NULL_PREDICATES[type(predicate)](value, predicate)
        return (
            None
            if value is None
            else _COMPARISONS[type(predicate)](value, predicate.value)
        )

    def _value(self, column: str, headers: dict[str, str]) -> str | int | None:
        value = headers.get(self._headers[column])
        return int(value) if column == "content_length" else value

    def _row(self, headers: dict[str, str], block: bytes | None) -> dict:
        row = {column: self._value(column, headers) for column in self._headers} | {
            "payload": block
        }
        row["other_headers"] = [
            field for field in headers.items() if field[0] not in self._headers.values()
        ]
        if block is not None and (row["content_type"] or "").lower().startswith(
            "application/http"
        ):
            end_offsets = [
                index + len(sep)
                for sep in (b"\r\n\r\n", b"\n\n")
                if (index := block.find(sep)) >= 0
            ]
            header_end = min(end_offsets, default=len(block))
            row |= {
                "http_headers": block[:header_end].decode("latin-1"),
                "payload": block[header_end:],
            }
        return row


@dataclass
class WarcCommitMessage(datasource.WriterCommitMessage):
    names: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes hidden staging files and, on commit, renames only those from the task attempts that Spark accepts.

    Failed or repeated attempts therefore add no extra records. `http_headers` must include the trailing blank line.
    """

    def __init__(self, options: Mapping[str, str]):
        self._path = _resolve_path(options["path"])
        self._file_bytes = int(options.get("partitionbytes", PARTITION_BYTES))
        self._headers = _header_columns(options)
        level = options.get("compressionlevel", "1")
        self._level = None if level == "none" else int(level)

    def write(self, batches: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, folder = fs.FileSystem.from_uri(self._path)
        filesystem.create_dir(folder)
        rows = (
            row
            for batch in batches
            for i in range(0, len(batch), 64)
            for row in batch[i : i + 64].to_pylist()
        )
        records = map(self._encode, rows)
        attempt_id = uuid.uuid4().hex
        names = []
        for file_index, first_record in enumerate(records):
            names.append(
                f"{attempt_id}-{file_index:05}.warc{'' if self._level is None else '.gz'}"
            )
            with filesystem.open_output_stream(
                f"{folder}/_{names[-1]}", compression=None, buffer_size=1 << 20
            ) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self._file_bytes:
                        break
        return WarcCommitMessage(names)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, folder = fs.FileSystem.from_uri(self._path)
        filesystem.create_dir(folder)
        for name in chain.from_iterable(message.names for message in messages):
            filesystem.move(f"{folder}/_{name}", f"{folder}/{name}")

    def _encode(self, row: dict) -> bytes:
        mapped_headers = {
            header: row.get(column) for column, header in self._headers.items()
        }
        fields = {**mapped_headers, **dict(row.get("other_headers") or ())}.items()
        headers = {
            name: value
            for name, value in fields
            if value is not None and name.lower() != "content-length"
        }
        block = (row.get("http_headers") or "").encode("latin-1", "replace") + (
            row.get("payload") or b""
        )
        return encode_record(headers, block, self._level)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    where: Column | str = "true",
    headers: Mapping[str, str] | None = None,
    **options: object,
) -> DataFrame:
    """Read records from a WARC file or all archives under a directory, skipping paths hidden by a leading `_` or `.`.

    Predicates in `where` on header columns are pushed down, and `headers` maps extra columns to header names. Spark
    doesn't push column pruning into Python sources, so list the required `columns`; blocks are decoded only if
    `http_headers` or `payload` is selected. A directory without archives gives no rows; a corrupt file fails the job.

    Spark 4.1 keeps only the latest filters pushed into a loaded Python source and applies them to every query on it.
    With `spark.read.format("warc")`, reload for each filter. The DataFrame returned here is safe to filter and reuse.
    """
    register(spark)
    reader = spark.read.format("warc").options(**options, **_header_options(headers))
    records_df = (reader if columns is None else reader.schema(_schema(columns))).load(
        path
    )
    # This always-true nondeterministic filter prevents later filters from being pushed down.
    return records_df.where(where).where("spark_partition_id() >= 0")


def write_warc(
    df: DataFrame,
    path: str,
    headers: Mapping[str, str] | None = None,
    **options: object,
) -> None:
    """Append one record per row under `path`. Missing and null columns are omitted; unknown columns are ignored."""
    register(df.sparkSession)
    df.write.format("warc").options(**options, **_header_options(headers)).mode(
        "append"
    ).save(path)


def register(spark: SparkSession) -> None:
    """Register the `warc` format with the session and enable filter pushdown for Python data sources."""
    spark.conf.set(PUSHDOWN_SETTING, "true")
    spark.dataSource.register(WarcSource)
    # Spark resolves Python data sources through the thread's active session, which is unset in a new thread.
    spark._jsparkSession.setActiveSession(spark._jsparkSession)


def _header_options(headers: Mapping[str, str] | None) -> dict[str, str]:
    return {f"header.{column}": header for column, header in (headers or {}).items()}


def _header_columns(options: Mapping[str, str]) -> dict[str, str]:
    extra_columns = {
        key.removeprefix("header."): options[key]
        for key in sorted(options)
        if key.startswith("header.")
    }
    return HEADER_COLUMNS | extra_columns


def _schema(columns: Iterable[str]) -> str:
    return ", ".join(
        f"`{column}` {_COLUMN_TYPES.get(column, 'string')}" for column in columns
    )


def _resolve_path(path: str) -> str:
    """Normalize a path for PyArrow: rewrite Hadoop's `s3a:` scheme to `s3:` and make local paths absolute."""
    return (
        re.sub(r"\As3a:", "s3:", path)
        if urlsplit(path).scheme
        else str(Path(path).absolute())
    )


def _list_archives(path: str) -> list[fs.FileInfo]:
    filesystem, root = fs.FileSystem.from_uri(path)
    if (root_info := filesystem.get_file_info(root)).is_file:
        return [root_info]

    def is_archive(file: fs.FileInfo) -> bool:
        is_hidden = any(
            part.startswith(("_", "."))
            for part in file.path.removeprefix(root).split("/")
        )
        return file.is_file and file.path.endswith(FILE_EXTENSIONS) and not is_hidden

    return list(
        filter(
            is_archive, filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        )
    )

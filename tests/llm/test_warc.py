"""All test pages and archives are synthetic, and some are intentionally corrupted."""

import gzip
import io
import random
import re

import duckdb
import pytest
from pyspark.sql import datasource
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from loanloom.llm.corpus import archived_pages
from loanloom.llm.warc_format import encode_record, read_records
from loanloom.llm.warc_source import WarcReader, WarcWriter, read_warc, write_warc
from loanloom.llm.web_archive import archive_inventory, archive_pages
from loanloom.runtime import create_small_df
from tests.llm.support import with_conflicting_columns
from tests.plain_sql import SqlCatalog
from tests.support import assert_same_rows, physical_plan

PAGES_SCHEMA = "page_id long, url string, html string"
BLOCKS = [
    b"",
    random.Random(1).randbytes(100_000),
    b"\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    b"last",
]


def encode_blocks(compression_level: int | None) -> list[bytes]:
    return [
        encode_record({"Number": str(number)}, block, compression_level)
        for number, block in enumerate(BLOCKS)
    ]


ARCHIVES = {
    "plain": b"".join(encode_blocks(None)),
    "members_with_lengths": b"".join(encode_blocks(1)),
    "other_members": b"".join(map(gzip.compress, encode_blocks(None))),
    "one_member": gzip.compress(b"".join(encode_blocks(None))),
}


def read_blocks(
    archive: bytes, record_numbers: str = "0123", with_blocks: bool = True
) -> list:
    records = read_records(
        io.BufferedReader(io.BytesIO(archive)),
        lambda headers: headers["number"] in record_numbers,
        with_blocks,
    )
    return [block for _, block in records]


@pytest.mark.parametrize("kind", ARCHIVES)
def test_reads_and_skips_records_in_every_archive_format(kind):
    assert read_blocks(ARCHIVES[kind]) == BLOCKS
    assert read_blocks(ARCHIVES[kind], "3") == [b"last"]
    assert read_blocks(ARCHIVES[kind], with_blocks=False) == [None] * 4


@pytest.mark.parametrize("kind", ARCHIVES)
@pytest.mark.parametrize("with_blocks", [True, False])
def test_truncated_archive_raises_error(kind, with_blocks):
    with pytest.raises(ValueError):
        read_blocks(ARCHIVES[kind][:50_000], with_blocks=with_blocks)


def test_members_are_standard_gzip_and_skipped_without_decompression():
    archive = ARCHIVES["members_with_lengths"]
    assert gzip.decompress(archive) == ARCHIVES["plain"]
    assert read_blocks(archive[:20_000] + bytes(60_000) + archive[80_000:], "023") == [
        BLOCKS[0],
        *BLOCKS[2:],
    ]


def test_folded_and_repeated_headers():
    archive = b"WARC/1.0\nA: one\n two\nB: 1\nb: 2\ncontent-length: 2\n\nok\n\n"
    records = list(read_records(io.BufferedReader(io.BytesIO(archive)), bool, True))
    assert records == [({"a": "one two", "b": "1, 2", "content-length": "2"}, b"ok")]


def test_reader_partitions_files_by_size_and_pushes_down_only_header_predicates(
    tmp_path,
):
    for name, size in {
        "a.warc": 150,
        "b.warc.gz": 60,
        "c.warc": 30,
        "_d.warc": 9,
        "e.txt": 9,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    reader = WarcReader({"path": str(tmp_path), "partitionbytes": "100"}, StructType())
    names = [
        [path.rpartition("/")[2] for path in partition.value]
        for partition in reader.partitions()
    ]
    assert names == [["a.warc"], ["b.warc.gz", "c.warc"]]
    payload_filter = datasource.IsNull(("payload",))
    assert list(
        reader.pushFilters(
            [datasource.EqualTo(("record_type",), "revisit"), payload_filter]
        )
    ) == [payload_filter]


def test_only_committed_task_attempts_add_records(spark, tmp_path):
    writer = WarcWriter({"path": str(tmp_path), "partitionbytes": "1"})
    batches = (
        create_small_df(spark, [("resource",), ("metadata",)], "record_type string")
        .toArrow()
        .to_batches()
    )
    writer.write(batches)
    writer.commit([writer.write(batches)])
    records = read_warc(spark, str(tmp_path), ["record_type", "file"]).collect()
    assert sorted(row.record_type for row in records) == ["metadata", "resource"]
    assert len({row.file for row in records}) == 2


def test_predicate_pushdown_matches_spark_filtering(spark, tmp_path):
    rows = [
        (
            "response",
            "http://a.example/é",
            "x",
            "application/http",
            "HTTP/1.1 200 OK\r\n\r\n",
            b"one\r\n\r\ntwo",
        ),
        ("revisit", "http://b.example/", None, None, None, b""),
        ("metadata", None, "y", "text/plain", None, b"a\n\nb"),
    ]
    string_columns = (
        "record_type",
        "target_uri",
        "tag",
        "content_type",
        "http_headers",
    )
    records = create_small_df(
        spark,
        rows,
        ", ".join(f"{name} string" for name in string_columns) + ", payload binary",
    )
    write_warc(records.coalesce(1), str(tmp_path), {"tag": "X-Tag"})
    for condition in (
        "tag != 'x' AND target_uri IS NULL",
        "record_type IN ('revisit', 'a') AND target_uri LIKE 'h%'",
    ):
        filtered = read_warc(
            spark, str(tmp_path), records.columns, condition, {"tag": "X-Tag"}
        )
        assert re.search(
            r"Filter \(SPARK_PARTITION_ID\(\) >= 0\)\n", physical_plan(filtered)
        )
        assert "PushedFilters: []" not in physical_plan(filtered)
        assert_same_rows(filtered, records.filter(condition))

    stored = read_warc(spark, str(tmp_path), headers={"tag": "X-Tag"}).select(
        *records.columns
    )
    assert_same_rows(
        stored.filter("tag IS NULL").union(stored.filter("tag IS NOT NULL")), records
    )


def test_archived_pages_match_reference_sql(salted, tmp_path):
    large = "<p>é</p>" * 200_000
    at_limit = "é" * 500
    small = "x" * 999
    rows = [(page_id, f"http://a.example/{page_id}", at_limit) for page_id in range(15)]
    rows += [
        (20, None, large),
        (-3, "http://a.example/\r\nWARC-Type: fake", large),
        (21, "", large + " "),
    ]
    rows += [(30, "u", small), (31, "u", small), (32, "u", None), (33, "u", "")]
    pages = with_conflicting_columns(
        create_small_df(salted, rows, PAGES_SCHEMA),
        ["sha1", "payload", "record_type", "count"],
    )
    pages.coalesce(2).write.parquet(str(tmp_path / "pages.parquet"))
    with duckdb.connect() as connection:
        connection.register("pages", pages.toArrow())
        expected = connection.sql(SqlCatalog().statement("archived_pages")).fetchall()
    assert_same_rows(
        archived_pages(salted, str(tmp_path), str(tmp_path / "archive")), expected
    )
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "archive").iterdir()
    )
    assert archive_bytes.count(at_limit.encode()) == 1 and archive_bytes.count(
        b"\r\nWARC-Type: "
    ) == len(rows)


def test_duplicate_rows_and_null_ids(spark, tmp_path):
    rows = (
        [(2, "u", "x" * 1000)] * 2
        + [(1, "u", "x" * 1000)] * 2
        + [(None, "u", "x" * 1000)]
    )
    archive_pages(create_small_df(spark, rows, PAGES_SCHEMA).coalesce(1), str(tmp_path))
    inventory = archive_inventory(spark, str(tmp_path)).filter(
        col("payload_bytes") == 1000
    )
    expected = (
        [(2, "response", None)] * 2 + [(1, "revisit", 2)] * 2 + [(None, "revisit", 2)]
    )
    assert_same_rows(inventory.select("page_id", "record_type", "refers_to"), expected)


def test_empty_input(spark, tmp_path):
    archive_pages(create_small_df(spark, [], PAGES_SCHEMA), str(tmp_path / "archive"))
    assert archive_inventory(spark, str(tmp_path / "archive")).collect() == []

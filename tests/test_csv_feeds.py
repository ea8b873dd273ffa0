"""Tests for reading CSV feeds and branch files. The malformed files are synthetic."""

import pytest

from loanloom.branch_files.snapshots import (
    QUARANTINE_REASONS,
    backfill_branch_files,
    quarantine_table,
)
from loanloom.feeds import ATTRIBUTES, CLICKSTREAM, FEEDS, LOANS
from loanloom.plans.bronze import ingest_feed, to_bronze
from loanloom.plans.silver import refine_feed
from loanloom.sources.csv_files import MalformedCsvError
from loanloom.sources.inputs import CsvFeeds
from tests.support import assert_same_rows, month


@pytest.fixture
def feeds(spark, tmp_path):
    """Return a factory that writes CSV files and builds a `CsvFeeds` with every feed pointing to them."""

    def make_feeds(*contents: str, **options) -> CsvFeeds:
        (tmp_path / "feed").mkdir(exist_ok=True)
        for index, text in enumerate(contents):
            (tmp_path / "feed" / f"{index}.csv").write_bytes(text.encode())
        return CsvFeeds(
            spark, {feed.name: str(tmp_path / "feed") for feed in FEEDS}, **options
        )

    return make_feeds


def make_csv_with_stray_quote(line: str) -> str:
    return "\n".join(
        [
            "customer_id,snapshot_date,remarks",
            *["a,2023-01-01,x"] * 10,
            line,
            *["b,2023-01-01,y"] * 989,
        ]
    )


@pytest.mark.parametrize(("infer_types", "extra"), [(False, "2.5"), (True, 2.5)])
@pytest.mark.parametrize("multi_line", [[], ["clickstream"]])
def test_resolves_column_types_by_header(feeds, infer_types, extra, multi_line):
    text = "\ufefffe_2,fe_99,Snapshot_Date,CUSTOMER__ID\r\n4,2.5,2023-1-1,007\r\n"
    row = to_bronze(
        feeds(text, infer_types=infer_types, multi_line=multi_line).feed(CLICKSTREAM),
        CLICKSTREAM,
    ).first()
    assert row.asDict() == {
        "fe_2": 4,
        "fe_99": extra,
        "snapshot_date": month(1),
        "Customer_ID": "007",
    }


def test_reads_unnamed_column(feeds):
    df = feeds(",customerid,snapshot_date\n0,a,2023-01-01\n").feed(CLICKSTREAM)
    assert df.collect() == [("0", "a", "2023-01-01")]


@pytest.mark.parametrize("first", ["customerid", ""])
@pytest.mark.parametrize("feed", [CLICKSTREAM, ATTRIBUTES], ids=lambda feed: feed.name)
def test_rejects_files_with_mismatched_headers(feeds, feed, first):
    with pytest.raises(
        Exception, match="header does not conform|headers of these files differ"
    ):
        feeds(f"{first},fe_1,fe_2\na,1,2\n", f"{first},fe_2,fe_1\nb,2,1\n").feed(
            feed
        ).collect()


@pytest.mark.parametrize(
    ("feed", "line"), [(LOANS, '"c,2023-01-01,z'), (ATTRIBUTES, 'c,2023-01-01,"z')]
)
def test_stray_quote_raises_malformed_csv_error(feeds, feed, line):
    with pytest.raises(MalformedCsvError):
        feeds(make_csv_with_stray_quote(line)).feed(feed)


def test_two_stray_quotes_are_not_parsed_as_multiline_field(feeds):
    with pytest.raises(Exception, match="Unescaped quote"):
        feeds(
            make_csv_with_stray_quote(
                'c,2023-01-01,"z\nd,2023-01-01,v\ne,2023-01-01,"w'
            )
        ).feed(ATTRIBUTES)


def test_keep_malformed_isolates_stray_quote_to_one_row(feeds, caplog):
    assert (
        len(
            feeds(make_csv_with_stray_quote('"c,2023-01-01,z'), keep_malformed=True)
            .feed(LOANS)
            .collect()
        )
        == 1000
    )
    assert "1 malformed records" in caplog.text


def test_preserves_quoted_line_breaks_in_crlf_file(feeds):
    text = 'full_name,remarks\r\n"x\r\ny",plain\r\n\r\nempty,\r\n"a\nb","c\r\nd"\r\n'
    assert feeds(text).feed(ATTRIBUTES).collect() == [
        ("x\r\ny", "plain"),
        ("empty", None),
        ("a\nb", "c\r\nd"),
    ]


def test_large_file_is_split_into_multiple_partitions(feeds):
    loans_df = feeds(
        "loan_id,snapshot_date\n" + f"{'x' * 90},2023-01-01\n" * 100_000
    ).feed(LOANS)
    assert loans_df.rdd.getNumPartitions() > 1


def test_dirty_numbers_reach_silver_despite_schema_drift(feeds, mart):
    header = "customerid,snapshot_date,fe_1,fe_2,fe_3,fe_4\n"
    months = [month(1), month(2)]
    ingest_feed(feeds(header + "a,2023-01-01,1,2,3,4"), CLICKSTREAM, mart, [month(1)])
    ingest_feed(
        feeds(header + "a,2023-02-01,23_,2.5,3000000000,5"),
        CLICKSTREAM,
        mart,
        [month(2)],
    )
    refine_feed(CLICKSTREAM, mart, months)
    assert [
        dtype
        for _, dtype in mart.table(CLICKSTREAM.bronze_table).read(months).dtypes[2:]
    ] == ["string"] * 3 + ["int"]
    expected = [
        ("a", month(1), 1.0, 2.0, 3.0, 4.0),
        ("a", month(2), 23.0, 2.5, 3e9, 5.0),
    ]
    assert_same_rows(mart.table(CLICKSTREAM.silver_table).read(months), expected)


def test_reads_labels_from_directory_of_monthly_datasets(spark, tmp_path):
    for month_num in (1, 2):
        spark.range(month_num).write.parquet(
            str(tmp_path / f"labels_2023_0{month_num}.parquet")
        )
    assert CsvFeeds(spark, {}, label_store=str(tmp_path)).labels().count() == 3


def test_branch_files_align_columns_by_exact_name_and_quarantine_invalid_rows(
    spark, tmp_path, mart
):
    files = {
        1: 'customerid,Date,fe_1\na,2023-01-01,1\n"b,2023-01-01,2\nb,2023-02-01,23_\n',
        2: "fe_2,Customer_ID,customer_id,snapshot_date,,fe_2\n5,a_,old,1/1/2023,nameless,6\n",
        3: "fe_1,fe_2\n7,8\n",
    }
    inbox = tmp_path / "inbox"
    (inbox / "clickstream").mkdir(parents=True)
    for file_id, text in files.items():
        (inbox / "clickstream" / f"{file_id}.csv").write_text(text)
    january_row = (
        "clickstream",
        "a",
        month(1),
        2,
        2,
        ["fe_2"],
        [5.0],
        ["customer_id"],
        ["old"],
    )
    february_row = ("clickstream", "b", month(2), 1, 1, ["fe_1"], [23.0], [], [])
    for row in (january_row, february_row):
        assert_same_rows(
            backfill_branch_files(spark, str(inbox), [row[2]], mart.root), [row]
        )

    assert (
        mart.table("silver_branch_clickstream").read([month(1), month(2)]).count() == 2
    )
    assert mart.table("bronze_branch_clickstream").read([month(2)]).first().fields == {
        "fe_1": "23_"
    }
    expected_quarantined = [
        (1, 2, '"b,2023-01-01,2', "bad_quoting"),
        (3, 1, "7,8", "no_key_columns"),
    ]
    assert_same_rows(
        quarantine_table(mart, CLICKSTREAM).read(QUARANTINE_REASONS),
        expected_quarantined,
    )

"""Parse delivered CSV files into records and fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, get

from loanloom.feeds import BRANCH_FILES
from loanloom.functions.csv_text import split_fields, split_lines
from loanloom.operators.reshape import prevent_filter_pushdown
from loanloom.sources.inputs import Deliveries

CHUNK_LINES = 1_000


def read_branch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the branch files from a deliveries folder and parse them with `parse_valid_files`."""
    return parse_valid_files(Deliveries(spark, folder).table(BRANCH_FILES))


def parse_valid_files(files_df: DataFrame) -> DataFrame:
    """Apply `split_header` and keep only files with a valid header."""
    return split_header(files_df).filter("headers IS NOT NULL")


def split_header(files_df: DataFrame) -> DataFrame:
    """Return one row per file with `file_id`, `feed`, `headers` (null if missing or badly quoted) and data `lines`."""
    return (
        files_df.withColumn("lines", split_lines("csv_text"))
        .withColumn("header_line", get("lines", 0))
        .withColumn("headers", prevent_filter_pushdown(split_fields("header_line")))
        .selectExpr(
            "file_id", "feed", "headers", "slice(lines, 2, size(lines)) AS lines"
        )
    )


def split_records(files_df: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Explode parsed files into one row per `line`, with `record_no` and `fields` (null if badly quoted).

    Lines are rebalanced in chunks before parsing, so a very large file doesn't create a straggler
    task, and file-level columns are shuffled once per chunk rather than once per line.
    """
    chunk_starts = f"sequence(1, greatest(size(lines), 1), {chunk_lines})"
    chunks = f"transform({chunk_starts}, first -> (first, slice(lines, first, {chunk_lines})))"
    return (
        files_df.selectExpr(
            "* EXCEPT (lines)", f"inline({chunks}) AS (first_no, chunk)"
        )
        .hint("rebalance")
        .selectExpr("*", "posexplode(chunk) AS (index, line)")
        .withColumns(
            {"record_no": expr("first_no + index"), "fields": split_fields("line")}
        )
        .drop("first_no", "chunk", "index")
    )


def csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return all branch file records with a parse status of `ok`, `short`, `long` or `broken`.

    Unless a record is `broken`, its fields are null-padded or truncated to the header's column count.
    """
    files_df = read_branch_files(spark, folder).selectExpr(
        "file_id", "size(headers) AS width", "lines"
    )
    return split_records(files_df).selectExpr(
        "file_id",
        "record_no",
        """CASE WHEN fields IS NULL THEN 'broken'
                WHEN size(fields) < width THEN 'short'
                WHEN size(fields) > width THEN 'long'
                ELSE 'ok'
           END AS status""",
        "slice(concat(fields, array_repeat(string(NULL), width - size(fields))), 1, width) AS fields",
    )

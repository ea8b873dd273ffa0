"""Archive web pages as WARC, deduplicating large payloads with revisit records."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    format_string,
    length,
    lit,
    md5,
    regexp_replace,
    sha1,
    struct,
    to_json,
    when,
)

from loanloom.llm.documents import skew_join_totals
from loanloom.llm.warc_source import read_warc, write_warc
from loanloom.runtime import materialize

MIN_REVISIT_BYTES = 1000

# Values defined by the WARC 1.1 standard for HTTP responses and identical-payload revisits.
HTTP_RESPONSE = "application/http; msgtype=response"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PAGE_HEADER = {"page_id": "WARC-Page-ID"}


def archive_pages(
    pages_df: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Append one WARC record per (`page_id`, `url`, `html`) row under `path`, dated `captured_at` (default: now).

    The payload is the full page in UTF-8, or empty if `html` is null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the row with the highest `page_id` (nulls sort lowest) becomes the response
    and the rest become revisits of it. Smaller payloads are always responses. Rows that match on all three columns
    produce identical records; other `page_id` ties are broken by record ID. A null `page_id` or `url` omits the
    corresponding header. Other columns are ignored.
    """
    payload = coalesce(col("html"), lit("")).cast("binary")
    captures_df = (
        pages_df.select(
            col("page_id").cast("long"),
            col("url").alias("target_uri"),
            payload.alias("payload"),
        )
        .withColumns({"sha1": sha1("payload"), "bytes": length("payload")})
        .withColumn(
            "record_id", _record_id(to_json(struct("page_id", "target_uri", "sha1")))
        )
    )
    originals_df = (
        captures_df.filter(col("bytes") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(
            count("*").alias("count"),
            F.max(struct("page_id", "record_id")).record_id.alias("original"),
        )
        .filter("count > 1")
    )
    is_revisit = col("original") != col("record_id")
    records_df = skew_join_totals(
        captures_df, originals_df, "sha1", spread_by="record_id"
    ).select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "record_id",
        lit(
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ).alias("date"),
        "target_uri",
        concat(lit("sha1:"), "sha1").alias("payload_digest"),
        when(is_revisit, col("original")).alias("refers_to"),
        when(is_revisit, REVISIT_PROFILE).alias("profile"),
        lit(HTTP_RESPONSE).alias("content_type"),
        "page_id",
        format_string(_HTTP_HEADERS, "bytes").alias("http_headers"),
        when(is_revisit, None).otherwise(col("payload")).alias("payload"),
    )
    write_warc(records_df, path, _PAGE_HEADER)


def archive_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per response or revisit record under `path`, with statistics computed from the stored payloads.

    The columns are `page_id`, `payload_bytes`, `payload_digest` (hex SHA-1), `record_type` and `refers_to`. For a
    revisit, the size and digest come from the referenced response, and `refers_to` is that response's page ID. All
    three are null if the response is missing.
    """
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )

    def read_by_type(record_type: str, *columns: str) -> DataFrame:
        required_columns = ["page_id", "record_type", *columns]
        type_filter = col("record_type") == record_type
        df = read_warc(
            spark,
            path,
            required_columns,
            type_filter,
            _PAGE_HEADER,
            partitionBytes=max_partition_bytes,
        )
        return df.withColumn("page_id", col("page_id").try_cast("long"))

    stats = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    responses_df = materialize(
        read_by_type("response", "record_id", "payload")
        .withColumns(stats)
        .drop("payload")
    )
    revisits_df = materialize(
        read_by_type("revisit", "refers_to").withColumnRenamed("refers_to", "record_id")
    )
    originals_df = responses_df.select(
        "record_id", *stats, col("page_id").alias("refers_to")
    )
    originals_df = originals_df.dropDuplicates(["record_id"]).join(
        revisits_df.groupBy("record_id").count(), "record_id"
    )
    resolved_df = skew_join_totals(
        revisits_df, originals_df, "record_id", spread_by="page_id"
    )
    inventory_df = responses_df.unionByName(resolved_df, allowMissingColumns=True)
    return inventory_df.select("page_id", *stats, "record_type", "refers_to")


def _record_id(name: Column) -> Column:
    """Build a deterministic name-based UUID, so task retries and revisit references get the same ID."""
    return regexp_replace(
        md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )

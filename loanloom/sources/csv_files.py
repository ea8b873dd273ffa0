"""Read CSV files with a common header without silently dropping rows or changing values.

Spark's reader pads short records, nulls values that fail to cast and reads past the end of a record on an unclosed
quote. Files are therefore read as strings and validated first, and a column is cast only if all its values can be.
"""

import csv
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_count,
    regexp_replace,
    struct,
    substring,
)

from loanloom.functions.fragments import quoted
from loanloom.operators.columns import schema_ddl

log = logging.getLogger(__name__)

# Headers may vary in quoting, byte order mark or line ending. More variants than this count as a header mismatch.
MAX_HEADER_SPELLINGS = 100

_MALFORMED = "_malformed_record"


class MalformedCsvError(ValueError):
    """Raised when CSV files can't be read without dropping rows or misaligning values."""


@dataclass(frozen=True)
class CsvFiles:
    """A validating CSV reader for a file, folder or glob.

    Attributes:
        multi_line: Allow line breaks in quoted fields. Each file is then read by one task instead of being split.
        escape: The character that escapes a quote inside a quoted field.
        keep_malformed: Pad or truncate records with the wrong number of fields and log a count, instead of failing.
    """

    spark: SparkSession
    path: str
    multi_line: bool = False
    escape: str = '"'
    keep_malformed: bool = False

    def column_types(self, infer_schema: bool) -> dict[str, str]:
        """Return each header column's type: string, or inferred in an extra pass if `infer_schema` is set."""
        return dict(
            self.spark.read.csv(
                self.path, inferSchema=infer_schema, **self._options()
            ).dtypes
        )

    def read(self, types: Mapping[str, str]) -> DataFrame:
        """Read all records using the header columns in `types`. A column stays a string if any value fails to cast."""
        df = self._as_text(list(types))
        casts = {
            name: col(quoted(name)).try_cast(dtype)
            for name, dtype in types.items()
            if dtype != "string"
        }
        cast_failures = [
            F.count(quoted(name)) - F.count(casts.get(name, col(quoted(name))))
            for name in types
        ]
        sample_expr = F.min(substring(_MALFORMED, 1, 200))
        malformed_count, sample, *failure_counts = df.agg(
            F.count(_MALFORMED), sample_expr, *cast_failures
        ).first()
        if malformed_count:
            message = f"{self.path} has {malformed_count} malformed records, such as {sample!r}."
            if not self.keep_malformed:
                raise MalformedCsvError(
                    f"{message} If its fields hold line breaks, declare the feed multi-line."
                )
            log.warning(
                "%s They are kept, padded or cut to the header's width.", message
            )
        for name, count in zip(types, failure_counts, strict=True):
            if count:
                log.info(
                    "%s of %s stays text: %d values are not %s.",
                    name,
                    self.path,
                    count,
                    types[name],
                )
                del casts[name]
        return df.drop(_MALFORMED).withColumns(casts)

    def _options(self) -> dict[str, object]:
        return {"header": True, "multiLine": self.multi_line, "escape": self.escape}

    def _as_text(self, columns: Sequence[str]) -> DataFrame:
        # Spark validates each file's header against the schema, but can't if it generated a name for a blank column.
        check_headers = self.multi_line or any(
            name == f"_c{position}" for position, name in enumerate(columns)
        )
        has_crlf = check_headers and any(
            line.endswith("\r") for line in self._checked_header_lines()
        )
        reader = self.spark.read.options(**self._options(), enforceSchema=check_headers)
        reader = reader.schema(
            schema_ddl(dict.fromkeys([*columns, _MALFORMED], "string"))
        )
        if self.multi_line:
            # If the parser auto-detected CRLF, it would also convert it to LF inside fields.
            reader = reader.options(lineSep="\n", unescapedQuoteHandling="RAISE_ERROR")
        df = reader.csv(self.path, columnNameOfCorruptRecord=_MALFORMED)
        if self.multi_line and has_crlf:
            last_col = nullif(regexp_replace(quoted(columns[-1]), r"\r\z", ""), lit(""))
            return df.filter(~col(quoted(columns[0])).eqNullSafe("\r")).withColumn(
                columns[-1], last_col
            )
        return df

    def _checked_header_lines(self) -> list[str]:
        """Return the distinct header lines. Raise on mismatched columns or, in multi-line mode, an unclosed quote."""
        lines = self.spark.read.text(self.path, lineSep="\n").filter(
            col("value").rlike(r"\S")
        )
        unescaped = (
            col("value")
            if self.escape == '"'
            else regexp_replace("value", rf"\Q{self.escape}\E.", "")
        )
        files = (
            lines.select(
                "*", "_metadata.file_path", monotonically_increasing_id().alias("place")
            )
            .groupBy("file_path")
            .agg(
                min_by("value", struct("_metadata.file_block_start", "place")).alias(
                    "header"
                ),
                F.sum(regexp_count(unescaped, lit('"'))).alias("quotes"),
            )
        )
        headers = files.groupBy("header").agg(
            F.min("file_path"), expr("min(if(quotes % 2 = 1, file_path, NULL))")
        )
        variants = headers.take(MAX_HEADER_SPELLINGS + 1)
        file_by_columns = {}
        for header, file, unclosed_quote_file in variants:
            if unclosed_quote_file and self.multi_line:
                raise MalformedCsvError(
                    f"{unclosed_quote_file} has a quote that is never closed."
                )
            file_by_columns[
                tuple(next(csv.reader([header.strip("\ufeff\r").lower()])))
            ] = file
        if len(file_by_columns) > 1 or len(variants) > MAX_HEADER_SPELLINGS:
            raise MalformedCsvError(
                f"The headers of these files differ: {', '.join(file_by_columns.values())}."
            )
        return [variant.header for variant in variants]

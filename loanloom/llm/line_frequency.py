"""Line-frequency quality rules: remove lines repeated within a host and flag documents with too little text left."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    inline,
    least,
    lit,
    size,
    when,
    xxhash64,
)

from loanloom.llm.arrays import (
    to_list_array,
    to_struct_array,
    positions_in_row,
    row_sums,
)
from loanloom.llm.documents import (
    DOC_KEY_COLUMNS,
    doc_key_exprs,
    skew_join_totals,
    join_doc_results,
    remove_lines,
)
from loanloom.llm.texts import apply_text_udf, split_lines, split_words
from loanloom.operators.reshape import union_all
from loanloom.runtime import materialize

# Characters removed when normalising a lowercased line: ASCII whitespace, punctuation and digits.
IGNORED_CHARS = (string.whitespace + string.punctuation + string.digits).encode()


@dataclass(frozen=True)
class LineLimits:
    """Thresholds for removing frequent lines and flagging documents as depleted.

    Attributes:
        max_documents: Remove a line if it appears in more than this many of its host's documents.
        max_share: Also remove it if it appears in more than this fraction of them, which matters on small hosts.
        always_allowed: Number of documents that may share a line regardless of `max_share`, for very small hosts.
        min_words: Flag a document as depleted if fewer than this many words remain.
        min_share_left: Also flag it if less than this fraction of its words remains.
    """

    max_documents: int = 10
    max_share: float = 0.05
    always_allowed: int = 2
    min_words: int = 20
    min_share_left: float = 0.5


def strip_frequent_lines(
    docs: DataFrame, host: str, limits: LineLimits = LineLimits()
) -> DataFrame:
    """Remove lines from `text` that appear in too many documents with the same value in the `host` column.

    Lines are compared after lowercasing and removing `IGNORED_CHARS`; a line of only those characters is compared
    verbatim. Adds or overwrites `n_lines_removed`, `n_words_left` and `depleted`. Other columns pass through.

    No rows are dropped and texts are not truncated. Null and empty texts are unchanged, with `n_words_left` of 0.
    Blank lines are preserved. Null hosts form one group. Within a host, rows with the same id (or a null id) and the
    same text count as one document.
    """
    hashed = apply_text_udf(
        _hash_lines,
        "n_words long, lines array<struct<number int, hash long, words long>>",
    )
    texts = docs.select(
        *doc_key_exprs(host), xxhash64(host).alias("host"), hashed.alias("hashed")
    )
    texts = materialize(texts.select(*DOC_KEY_COLUMNS, "host", "hashed.*"))

    frequent_lines = _find_frequent_lines(texts, limits).select(
        *DOC_KEY_COLUMNS, "number", "words"
    )
    removals = (
        union_all([frequent_lines, texts.select(*DOC_KEY_COLUMNS, "n_words")])
        .distinct()
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            collect_list("number").alias("numbers"),
            F.max("n_words").alias("words"),
            expr("max(n_words) - coalesce(sum(words), 0) AS words_left"),
        )
    )
    joined, result_col = join_doc_results(docs, removals, host)
    result = col(result_col)
    metrics = {
        "n_lines_removed": size(result.numbers).cast("long"),
        "n_words_left": result.words_left,
        "depleted": (result.words_left < limits.min_words)
        | (result.words_left < limits.min_share_left * result.words),
    }
    return (
        remove_lines(joined, when(result.words_left < result.words, result.numbers))
        .withColumns(metrics)
        .drop(result_col)
    )


def _hash_lines(texts: pa.Array) -> dict:
    lines, line_counts = split_lines(texts)
    _, word_counts = split_words(lines)
    has_words = word_counts > 0
    lowercased = (
        pc.utf8_lower(lines.filter(has_words))
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
    )
    hashes = (
        xxhash.xxh3_64_intdigest(line.translate(None, IGNORED_CHARS) or line.strip())
        for line in lowercased
    )
    hashed = to_struct_array(
        number=positions_in_row(line_counts)[has_words].astype(np.int32),
        hash=np.fromiter(hashes, np.uint64, len(lowercased)).view(np.int64),
        words=word_counts[has_words],
    )
    return {
        "n_words": row_sums(word_counts, line_counts),
        "lines": to_list_array(hashed, row_sums(has_words, line_counts)),
    }


def _find_frequent_lines(texts: DataFrame, limits: LineLimits) -> DataFrame:
    """Return every occurrence of lines whose document frequency exceeds their host's threshold."""
    lines = texts.select(*DOC_KEY_COLUMNS, "host", inline("lines")).withColumn(
        "line", xxhash64("host", "hash")
    )
    candidates = materialize(
        lines.groupBy("host", "line")
        .agg(count_distinct("doc_key").alias("documents"), count("*").alias("count"))
        .filter(col("documents") > min(limits.always_allowed, limits.max_documents))
    )
    host_counts = texts.groupBy("host").agg(
        count_distinct("doc_key").alias("host_documents")
    )
    host_counts = host_counts.join(candidates.groupBy("host").count(), "host")
    threshold = least(
        lit(limits.max_documents), limits.max_share * col("host_documents")
    )
    frequent = skew_join_totals(
        candidates, host_counts, "host", spread_by="line"
    ).filter(col("documents") > threshold)
    joined = skew_join_totals(
        lines,
        frequent.select("line", "documents", "count"),
        "line",
        spread_by="doc_key",
    )
    return joined.filter("documents IS NOT NULL")

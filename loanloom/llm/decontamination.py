"""Benchmark decontamination: find documents that contain exact or approximate matches of benchmark items."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from loanloom.llm.arrays import row_starts
from loanloom.llm.documents import DOC_KEY_COLUMNS, doc_key_exprs, join_doc_results
from loanloom.llm.qgram_filter import PassageIndex
from loanloom.llm.texts import to_valid_utf8, split_batches
from loanloom.operators.reshape import union_all
from loanloom.runtime import materialize, create_small_df

_SPACE = ord(" ")
_MATCH_SCHEMA = "doc_id long, doc_key long, item_id long, is_excerpt boolean, edits long, start long, end long"


@dataclass(frozen=True)
class MatchConfig:
    """Settings for approximate matching.

    Documents and benchmark items are lower-cased, and runs of non-alphanumeric characters become single spaces.

    Attributes:
        error_rate: Edits allowed per passage character. For very short items, the number of edits is capped so
            that at least one q-gram stays intact.
        passage_chars: Minimum length of the evenly sized passages an item is split into. Extra passages span the
            boundaries, so a copy of the whole item within the error rate is always found. If no passage matches,
            every excerpt (sliding window) of this length is tried.
        min_chars: Minimum item length. Shorter items are skipped because they would match ordinary prose.
        q: Characters per q-gram; must be less than 1 / `error_rate`. A large benchmark is searched much faster
            with a lower error rate and longer q-grams, such as 0.05 and 14.
        block_chars: Approximate number of passage characters to index and broadcast per block, at up to 70 bytes
            per character. Each block requires one scan of the documents. Does not affect results.
    """

    error_rate: float = 0.1
    passage_chars: int = 100
    min_chars: int = 20
    q: int = 8
    block_chars: int = 2_000_000

    def __post_init__(self) -> None:
        if (
            not 0 <= self.error_rate * self.q < 1
            or not 1 <= self.q <= self.min_chars <= self.passage_chars
        ):
            raise ValueError(f"Settings out of range: {self}")

    def passages(self, length: int) -> list[slice]:
        """Return the passage slices for a normalised item of the given length."""
        if length < self.min_chars:
            return []
        bounds = (
            np.linspace(0, length, 2 * max(length // self.passage_chars, 1) + 1)
            .astype(int)
            .tolist()
        )
        return [
            slice(start, stop)
            for start, stop in (*pairwise(bounds[::2]), *pairwise(bounds[1::2]))
        ]

    def stretches(self, length: int) -> list[slice]:
        """Return overlapping slices of a normalised item, with each `passage_chars` window in exactly one slice."""
        size = self.passage_chars
        if length <= size:
            return []
        return [
            slice(start, min(start + 2 * size - 1, length))
            for start in range(0, length - size + 1, size)
        ]

    def budgets(self, lengths: np.ndarray) -> np.ndarray:
        return np.minimum(
            np.round(lengths * self.error_rate, 9).astype(np.int64),
            lengths // self.q - 1,
        )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per matching (`doc_id`, `item_id`), with the closest passage's `edits` and match offsets.

    `benchmark` must have an integer `item_id` and a `text` column. `start` (inclusive) and `end` (exclusive) are
    zero-based code point offsets into the original text. Ties go to the earliest match. If no full passage matches,
    the closest excerpt is returned instead.

    Texts are searched in full, and null or empty texts never match. Duplicate rows in either input count once.
    Null ids are treated like any other id, and other columns are ignored.
    """
    return _find_closest_matches(docs, benchmark, config).drop("doc_key")


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a summary of `find_benchmark_matches` to each row of `docs`, overwriting columns with the same names.

    Adds `contaminated` and `n_items`, plus `closest_item`, `edits`, `start` and `end` from the closest match (null
    if there is none).
    """
    summary = (
        _find_closest_matches(docs, benchmark, config)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            count("*").alias("n_items"),
            F.min(struct("edits", "item_id", "start", "end")).alias("closest"),
        )
    )
    joined, result_col = join_doc_results(docs, summary)
    closest = col(result_col).closest
    columns = {
        "contaminated": col(result_col).isNotNull(),
        "n_items": coalesce(col(result_col).n_items, lit(0)),
        "closest_item": closest.item_id,
        **{field: closest[field] for field in ("edits", "start", "end")},
    }
    return joined.withColumns(columns).drop(result_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of `docs` that match a benchmark item, leaving the rest unchanged."""
    joined, result_col = join_doc_results(
        docs,
        _find_closest_matches(docs, benchmark, config)
        .select(*DOC_KEY_COLUMNS)
        .distinct(),
    )
    return joined.filter(col(result_col).isNull()).drop(result_col)


def _find_closest_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select(*doc_key_exprs(), to_valid_utf8("text").alias("text"))
    match_dfs = [create_small_df(spark, [], _MATCH_SCHEMA)]
    for passages, excerpt_spans in _iter_passage_blocks(benchmark, config):
        index_specs = (passages, None), (excerpt_spans, config.passage_chars)
        indexes = [
            _build_index(segments, config, window)
            for segments, window in index_specs
            if segments
        ]
        block = spark.sparkContext.broadcast((indexes, _build_case_fold_table()))
        match_dfs.append(
            materialize(
                texts.mapInArrow(partial(_search_batches, block=block), _MATCH_SCHEMA)
            )
        )
        block.destroy()
    closest = F.min(struct("is_excerpt", "edits", "start", "end")).alias("closest")
    closest_per_item = (
        union_all(match_dfs).groupBy(*DOC_KEY_COLUMNS, "item_id").agg(closest)
    )
    return closest_per_item.select(*DOC_KEY_COLUMNS, "item_id", "closest.*").drop(
        "is_excerpt"
    )


def _iter_passage_blocks(
    benchmark: DataFrame, config: MatchConfig
) -> Iterator[tuple[list, list]]:
    """Yield size-bounded blocks of normalised passages and excerpt spans, each paired with its item id.

    The benchmark is fetched to the driver one partition at a time.
    """
    block, n_chars = ([], []), 0
    for item_id, text in (
        benchmark.select(col("item_id").cast("long"), to_valid_utf8("text"))
        .distinct()
        .toLocalIterator()
    ):
        code_points, _ = _normalise(f"{text} ", _build_case_fold_table())
        for segment_type, get_slices in enumerate((config.passages, config.stretches)):
            for span in get_slices(len(code_points) - 1):
                block[segment_type].append((item_id, code_points[span]))
                n_chars += span.stop - span.start
                if n_chars >= config.block_chars:
                    yield block
                    block, n_chars = ([], []), 0
    if n_chars:
        yield block


def _build_index(
    segments: list[tuple], config: MatchConfig, window: int | None
) -> tuple[dict, pa.Array]:
    """Build a `PassageIndex` over `segments` and return its fields with the item id of each segment."""
    item_ids, code_points = zip(*segments, strict=True)
    lengths = np.array([len(segment) for segment in code_points])
    max_edits = config.budgets(
        lengths if window is None else np.full_like(lengths, window)
    )
    index = PassageIndex.build(
        np.concatenate(code_points), lengths, max_edits, config.q, window
    )
    return vars(index), pa.array(item_ids, pa.int64())


def _search_batches(
    batches: Iterator[pa.RecordBatch], block: Broadcast
) -> Iterator[pa.RecordBatch]:
    indexes, fold_table = block.value
    for batch in split_batches(batches):
        code_points, offsets = _normalise(
            " ".join(batch["text"].to_numpy(zero_copy_only=False)), fold_table
        )
        text_starts = row_starts(pc.utf8_length(batch["text"]).to_numpy() + 1)
        lengths = np.diff(np.searchsorted(offsets, text_starts), append=len(offsets))
        matched_pairs = set()
        for index_fields, item_ids in indexes:
            index = PassageIndex(**index_fields)
            hits = index.search(
                code_points,
                lengths,
                partial(_is_already_matched, matched_pairs, item_ids),
            )
            matched_pairs.update(
                zip(
                    hits["text"].tolist(),
                    item_ids.take(hits["passage"]).to_pylist(),
                    strict=True,
                )
            )
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(hits["text"]) for name in DOC_KEY_COLUMNS
                    },
                    "item_id": item_ids.take(hits["passage"]),
                    "is_excerpt": np.full(len(hits["text"]), index.window is not None),
                    "edits": hits["edits"],
                    "start": offsets[hits["start"]] - text_starts[hits["text"]],
                    "end": offsets[hits["end"] - 1] + 1 - text_starts[hits["text"]],
                }
            )


def _is_already_matched(
    quoted: set[tuple], items: pa.Array, text: np.ndarray, passage: np.ndarray
) -> np.ndarray:
    return np.array(
        [
            pair in quoted
            for pair in zip(text.tolist(), items.take(passage).to_pylist(), strict=True)
        ],
        bool,
    )


def _normalise(text: str, fold_table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the case-folded code points, without leading or repeated spaces, and their offsets in `text`."""
    folded = fold_table.take(np.frombuffer(text.encode("utf-32-le"), np.uint32))
    keep_mask = folded != _SPACE
    keep_mask[1:] |= folded[:-1] != _SPACE
    offsets = np.flatnonzero(keep_mask)
    return folded.take(offsets), offsets


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a lookup table that maps alphanumeric code points to lower case and all others to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalnum() else _SPACE for char in characters),
        np.uint32,
    )

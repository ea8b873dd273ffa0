"""Chat formatting: convert JSON records in any supported layout to training text with a loss mask."""

import hashlib
import json
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from loanloom.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    choose_layout,
    field_paths,
    fingerprint,
)
from loanloom.llm.chat_template import ChatTemplate
from loanloom.llm.documents import skew_join_totals, with_derived_columns
from loanloom.llm.texts import apply_text_udf, to_valid_utf8, split_batches

TURNS_PER_PART = 256

_FORMATTED_SCHEMA = pa.schema(
    {
        "schema_fingerprint": pa.string(),
        "layout": pa.string(),
        "formatted": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "layout": pa.string(),
    }
)


def format_chats(
    records: DataFrame,
    column: str,
    layouts: Sequence[Layout] = LAYOUTS,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Format the JSON conversation in `column` of every row, without a shuffle.

    Adds `schema_fingerprint` (a hash of the record's field paths), the matching `layout`, the `formatted` text
    and its `loss_spans`. Existing columns with those names are overwritten, and others pass through.

    All rows are kept, including duplicates, and text is never truncated. Null text is treated as empty. A record
    that matches no layout keeps its fingerprint and has nulls in the other three columns, so group by fingerprint
    to find missing mappings. For null, empty or invalid JSON records, all four columns are null.
    """
    format_batch = partial(_format_records, layouts=layouts, template=template)
    formatted = apply_text_udf(
        format_batch, from_arrow_schema(_FORMATTED_SCHEMA), column, filters_pass=True
    )
    return with_derived_columns(
        records,
        formatted,
        lambda fields: {name: fields[name] for name in _FORMATTED_SCHEMA.names},
    )


def collect_turns(df: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Aggregate rows of `conv_id`, `turn`, `role` and `text` into ordered `messages` arrays by `conv_id`.

    Each range of `turns_per_part` turn numbers forms a separate `part`, which bounds task memory for very long
    conversations; `in_parts` flags those with multiple parts. Concatenating the formatted parts in order gives
    the full formatted conversation.

    Each message has a `role` and `content`, with nulls replaced by empty strings. Duplicate rows are kept. Null
    turn numbers sort first, and ties are broken by role and text. Null ids are grouped as one conversation.
    """
    part = floor(greatest("turn", lit(0)) / turns_per_part).alias("part")
    role = coalesce("role", lit("")).alias("role")
    content = coalesce("text", lit("")).alias("content")
    turns_df = df.select(
        "conv_id", xxhash64("conv_id").alias("key"), part, "turn", role, content
    )
    key_stats_df = turns_df.groupBy("key").agg(
        count("*").alias("count"), expr("min(part) < max(part) AS in_parts")
    )
    sorted_turns = sort_array(
        collect_list(struct("turn", struct("role", "content").alias("message")))
    )
    return (
        skew_join_totals(
            turns_df, key_stats_df.where("in_parts"), "key", spread_by="part"
        )
        .groupBy("conv_id", "part", isnotnull("in_parts").alias("in_parts"))
        .agg(sorted_turns.message.alias("messages"))
    )


def compute_chat_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute digests of the training text in formatted `collect_turns` output, to reconcile with the source.

    Returns per `conv_id`: `n_turns`; `turns_sha256`, over each turn's role and text, both followed by a line feed;
    `loss_chars` and `loss_sha256`, over the unescaped text in the loss spans; `formatted_chars`; and the `layout` of
    the last part. Unformatted rows add nothing to the digests. Hashing is sequential, so all parts of a
    conversation stream through one task; single-part conversations aren't shuffled.
    """
    text = to_valid_utf8("formatted").alias("text")
    df = formatted_df.select(
        col("conv_id").cast("long"), "part", "in_parts", text, "loss_spans", "layout"
    )
    multipart_df = (
        df.where("in_parts")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    digest_fn = partial(_digest_batches, template=template)
    schema = from_arrow_schema(_DIGEST_SCHEMA)
    return (
        df.where("NOT in_parts")
        .mapInArrow(digest_fn, schema)
        .union(multipart_df.mapInArrow(digest_fn, schema))
    )


def _format_records(
    records: pa.Array, layouts: Sequence[Layout], template: ChatTemplate
) -> dict[str, pa.Array]:
    layout_cache: dict[str, Layout | None] = {}

    def format_record(raw_json: str) -> dict:
        try:
            record = json.loads(raw_json)
            paths = field_paths(record)
        except (ValueError, RecursionError):
            return {}
        if (key := fingerprint(paths)) not in layout_cache:
            layout_cache[key] = choose_layout(paths, layouts)
        if (layout := layout_cache[key]) is None:
            return {"schema_fingerprint": key}
        return dict(
            zip(
                _FORMATTED_SCHEMA.names,
                (key, layout.name, *template.render(layout.turns(record))),
                strict=True,
            )
        )

    batch = pa.RecordBatch.from_pylist(
        [format_record(raw_json) for raw_json in records.to_pylist()], _FORMATTED_SCHEMA
    )
    return dict(zip(_FORMATTED_SCHEMA.names, batch.columns, strict=True))


def _digest_batches(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    def digest_conversation(parts: Iterator[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = Counter()
        for part in parts:
            text, turns = part["text"], template.parse(part["text"])
            loss_text = "".join(
                template.unescape(text[span["start"] : span["end"]])
                for span in part["loss_spans"] or ()
            )
            turns_hash.update(
                "".join(f"{role}\n{content}\n" for role, content in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            counts.update(
                n_turns=len(turns), loss_chars=len(loss_text), formatted_chars=len(text)
            )
        hashes = {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
        return {
            "conv_id": part["conv_id"],
            "layout": part["layout"],
            **counts,
            **hashes,
        }

    rows = (row for batch in split_batches(batches) for row in batch.to_pylist())
    digests = (
        digest_conversation(parts) for _, parts in groupby(rows, itemgetter("conv_id"))
    )
    while chunk := list(islice(digests, 1000)):
        yield pa.RecordBatch.from_pylist(chunk, _DIGEST_SCHEMA)

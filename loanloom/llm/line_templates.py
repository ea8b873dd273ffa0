"""Line deduplication by log templates, which also catches boilerplate whose names, dates or counts vary.

Lines are parsed with the fixed-depth tree of He et al., "Drain: An Online Log Parsing Approach with Fixed Depth
Tree" (2017). Variable tokens are masked, and a line's path is its word count followed by its leading words. The
paper merges a leaf's lines sequentially, in arrival order. This module uses frequency voting instead: a line keeps
the fields that are most frequent at their position in its leaf, and the others become wildcards. This needs only
counts, so the result is independent of ordering and partitioning, and no leaf has to fit in a single task.

In a large leaf, voting can't distinguish a match between two lines from coincidental matches. Long lines count as
recurring in as few as two documents, so they are compared word by word instead and assigned the template of the
earliest sufficiently similar line in their leaf.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_except,
    array_join,
    array_prepend,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode_outer,
    expr,
    flatten,
    forall,
    get,
    greatest,
    inline,
    lag,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from loanloom.llm.arrays import (
    to_list_array,
    to_struct_array,
    combine_hashes,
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
from loanloom.llm.simhash import SimHash
from loanloom.llm.similar_lines import find_earliest_similar
from loanloom.llm.texts import (
    WORD_PATTERN,
    Words,
    hash_strings,
    apply_text_udf,
    split_lines,
)
from loanloom.operators.components import find_connected_components
from loanloom.operators.reshape import prevent_filter_pushdown
from loanloom.runtime import IterationCheckpointer, materialize

WILDCARD = "<*>"

# Matches tokens treated as variables at any position: numbers, dates, codes, email addresses and URLs.
VARIABLE_TOKEN_PATTERN = "[0-9@]|://"


@dataclass(frozen=True)
class TemplateTree:
    """Settings for parsing lines into templates.

    Attributes:
        depth: Number of leading words in a line's path. Each remaining word is a field.
        similarity: Minimum fraction of a line's words that its template must keep, or that two passages must share.
        min_documents: Minimum number of documents a template must appear in to count as recurring.
        passage_words: A line, or a run of consecutive lines, with more words than this is a passage. Passages don't
            repeat by chance, so two documents are enough to count as recurring. None disables passage detection.
    """

    depth: int = 2
    similarity: float = 0.6
    min_documents: int = 5
    passage_words: int | None = 50

    def __post_init__(self) -> None:
        if self.depth < 1 or self.min_documents < 2 or not 0 < self.similarity <= 1:
            raise ValueError(f"Settings out of range: {self}")

    def parse(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return each text's non-blank lines with their number, rank among non-blank lines, hashes and word count."""
        lines, lines_per_text = split_lines(texts)
        words = Words.of(lines)
        has_words = words.counts > 0
        lengths = words.counts[has_words]
        hashes = _masked_hashes(words)
        positions = positions_in_row(lengths)
        positional_hashes = combine_hashes(hashes, positions)
        is_field = positions >= self.depth
        prefix_lengths = np.minimum(lengths, self.depth)
        nonblank_per_text = row_sums(has_words, lines_per_text)
        parsed = to_struct_array(
            number=positions_in_row(lines_per_text)[has_words].astype(np.int32),
            rank=positions_in_row(nonblank_per_text).astype(np.int32),
            leaf=combine_hashes(
                lengths,
                row_sums(positional_hashes[~is_field], prefix_lengths, np.uint64),
            ).view(np.int64),
            fields=to_list_array(
                hashes[is_field].astype(np.int32), lengths - prefix_lengths
            ),
            wording=row_sums(positional_hashes, lengths, np.uint64).view(np.int64),
            n_words=lengths.astype(np.int32),
        )
        return {"lines": to_list_array(parsed, nonblank_per_text)}


def drop_recurring_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    keep_first: bool = False,
    copies: SimHash | None = None,
) -> DataFrame:
    """Remove lines from `text` whose template recurs across documents, and count them in `n_lines_dropped`.

    With `keep_first`, a template's lines are kept in the document with the smallest id (nulls first), preserving one
    copy of heavily duplicated content. A passage shared by fewer than `tree.min_documents` documents is treated as
    content rather than boilerplate, and is always kept in that first document.

    If near-duplicate removal runs next, pass its settings as `copies`, since a duplicate stripped of its passages
    could no longer be matched. A document then keeps the lines retained by the source of one of its passages, but
    only if the two are near duplicates after all other removals in both. Identical texts all get the same removals
    as the first of them.

    No rows are dropped and other columns pass through; an existing `n_lines_dropped` is overwritten. Null texts,
    empty texts and blank lines are unchanged, and long texts and lines are not truncated. A line of only variable
    tokens is compared verbatim. Rows with the same id (or a null id) and the same text count as one document.
    """
    lines = _parse_lines(docs, tree)
    is_content = col("n_documents") < tree.min_documents
    should_keep_first = lit(keep_first) | is_content
    source = when(
        should_keep_first & expr("example.doc_id < doc_id"), col("example.doc_key")
    )
    duplicate_lines = (
        _find_recurring_lines(_find_shared_lines(lines, tree), tree)
        .filter(~should_keep_first | expr("doc_key != example.doc_key"))
        .select(
            *DOC_KEY_COLUMNS,
            "number",
            source.alias("source"),
            is_content.alias("is_content"),
        )
    )
    if copies is None:
        removals = duplicate_lines.groupBy(*DOC_KEY_COLUMNS).agg(
            collect_set("number").alias("numbers")
        )
    else:
        removals = _removals_per_distinct_text(docs, duplicate_lines, copies)
    joined, result_col = join_doc_results(docs, removals)
    line_numbers = col(result_col).numbers
    n_dropped = coalesce(array_size(line_numbers), lit(0)).cast("long")
    return (
        remove_lines(joined, line_numbers)
        .withColumn("n_lines_dropped", n_dropped)
        .drop(result_col)
    )


def recurring_templates(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each `template` that `drop_recurring_lines` removes, rendered with wildcards, and its `n_documents`."""
    parsed_lines = _parse_lines(docs, tree)
    shared_lines = _find_shared_lines(parsed_lines, tree)
    constant_positions = (
        shared_lines.filter("constants IS NULL")
        .join(parsed_lines.select("line", "fields"), "line")
        .select(
            "template", posexplode(array_prepend("fields", 0)).alias("place", "value")
        )
        .groupBy("template", "place")
        .agg(expr("min(value) = max(value) AS agreed"))
        .groupBy("template")
        .agg(collect_list(when(col("agreed"), col("place"))).alias("unanimous"))
    )
    examples = (
        _find_recurring_lines(shared_lines, tree)
        .select("example.*", "template", "constants", "n_documents")
        .distinct()
        .join(constant_positions, "template", "left")
        .withColumn("constants", coalesce("constants", "unanimous"))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(collect_set(struct("number", "constants", "n_documents")).alias("lines"))
    )
    joined, result_col = join_doc_results(docs, examples)
    lines = joined.select(
        split("text", "\n").alias("all_lines"), col(result_col).lines.alias("chosen")
    )
    lines = lines.select("all_lines", inline("chosen"))
    lines = lines.withColumn(
        "words", regexp_extract_all(expr("all_lines[number]"), lit(WORD_PATTERN), 0)
    )
    lines = lines.withColumn(
        "verbatim",
        prevent_filter_pushdown(
            forall("words", lambda word: word.rlike(VARIABLE_TOKEN_PATTERN))
        ),
    )

    def render_word(word: Column, position: Column) -> Column:
        is_constant = array_contains(
            "constants", greatest(position - tree.depth + 1, lit(0))
        )
        return when(
            is_constant & (col("verbatim") | ~word.rlike(VARIABLE_TOKEN_PATTERN)), word
        ).otherwise(WILDCARD)

    return lines.select(
        array_join(transform("words", render_word), " ").alias("template"),
        "n_documents",
    ).distinct()


def _masked_hashes(words: Words) -> np.ndarray:
    is_variable = pc.match_substring_regex(
        words.vocabulary, VARIABLE_TOKEN_PATTERN
    ).to_numpy(zero_copy_only=False)[words.ids]
    has_literal = np.repeat(row_sums(~is_variable, words.counts) > 0, words.counts)
    return np.where(
        is_variable & has_literal,
        np.uint64(0),
        hash_strings(words.vocabulary)[words.ids],
    )


def _parse_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return a materialized DataFrame with one row per non-blank line and a unique `line` id."""
    line_schema = (
        "number int, rank int, leaf long, fields array<int>, wording long, n_words int"
    )
    parsed = apply_text_udf(tree.parse, f"lines array<struct<{line_schema}>>")
    lines = docs.select(*doc_key_exprs(), parsed.alias("parsed")).select(
        *DOC_KEY_COLUMNS, inline("parsed.lines")
    )
    return materialize(lines.withColumn("line", monotonically_increasing_id()))


def _find_recurring_lines(shared_lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Filter `shared_lines` to boilerplate and lines in passages duplicated from earlier documents.

    A run continues while an earlier document has the same pair of consecutive templates. Blank lines don't end it.
    """
    is_boilerplate = col("n_documents") >= tree.min_documents
    if tree.passage_words is None:
        return shared_lines.filter(is_boilerplate)
    doc_window = Window.partitionBy("doc_key").orderBy("rank")
    is_adjacent = lag("rank").over(doc_window) == col("rank") - 1
    # Give lines that don't follow a shared line a unique pair key, since null would be a hot key.
    pair = when(
        is_adjacent, xxhash64(lag("template").over(doc_window), "template")
    ).otherwise(xxhash64("line"))
    paired = materialize(
        shared_lines.repartition("doc_key")
        .dropDuplicates(["doc_key", "rank"])
        .withColumn("pair", pair)
    )
    pair_stats = paired.groupBy("pair").agg(
        count("*").alias("count"),
        F.min(struct(*DOC_KEY_COLUMNS)).doc_key.alias("first"),
    )
    is_repeated_passage = expr("doc_key != example.doc_key") & (
        col("run_words") > tree.passage_words
    )
    return (
        skew_join_totals(
            paired, pair_stats.filter("count > 1"), "pair", spread_by="line"
        )
        .withColumn(
            "run", count_if(expr("first IS NULL OR first = doc_key")).over(doc_window)
        )
        .withColumn(
            "run_words", F.sum("n_words").over(Window.partitionBy("doc_key", "run"))
        )
        .filter(is_boilerplate | is_repeated_passage)
    )


def _find_shared_lines(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return lines whose template is in multiple documents, with its `n_documents` and first occurrence, `example`."""
    min_constant_words = ceil(F.round(tree.similarity * col("n_words"), 9))
    lines = lines.withColumn(
        "needed", greatest(min_constant_words - tree.depth, lit(0)).cast("int")
    )
    is_passage = (
        lit(False)
        if tree.passage_words is None
        else col("n_words") > tree.passage_words
    )
    # A leaf or field that occurs once can't be part of a shared template.
    candidates = materialize(
        _with_support(lines.filter(~is_passage).drop("wording"), "leaf").drop("support")
    )
    short_lines = _assign_templates(candidates)
    passage_lines = _assign_passage_templates(lines.filter(is_passage))
    templated = materialize(
        short_lines.unionByName(passage_lines, allowMissingColumns=True)
    )
    per_document = templated.groupBy("template", *DOC_KEY_COLUMNS).agg(
        count("*").alias("count"), F.min("number").alias("number")
    )
    templates = per_document.groupBy("template").agg(
        F.sum("count").alias("count"),
        count("*").alias("n_documents"),
        F.min(struct(*DOC_KEY_COLUMNS, "number")).alias("example"),
    )
    shared_templates = templates.filter("n_documents > 1")
    return skew_join_totals(
        templated, shared_templates, "template", spread_by="line"
    ).filter("n_documents IS NOT NULL")


def _assign_passage_templates(lines: DataFrame) -> DataFrame:
    """Assign each line the `template` of the earliest similar line."""
    roots = find_connected_components(find_earliest_similar(lines)).withColumnRenamed(
        "node", "wording"
    )
    variants = lines.groupBy("wording").count().join(roots, "wording")
    return skew_join_totals(lines, variants, "wording", spread_by="line").selectExpr(
        "line",
        *DOC_KEY_COLUMNS,
        "number",
        "rank",
        "n_words",
        "coalesce(root, wording) AS template",
    )


def _assign_templates(lines: DataFrame) -> DataFrame:
    """Assign each line a `template` and the positions of its `constants`. Position 0 represents the leading words."""
    fields = lines.select(
        "line", "leaf", posexplode(array_prepend("fields", 0)).alias("place", "value")
    )
    fields = fields.select(
        "line", "place", xxhash64("leaf", "place", "value").alias("field")
    )
    ranked_fields = (
        _with_support(fields, "field")
        .groupBy("line")
        .agg(
            sort_array(
                collect_list(struct("support", "place", "field")), asc=False
            ).alias("ranked")
        )
    )
    min_support = get("ranked", col("needed")).support
    passthrough_cols = "line", *DOC_KEY_COLUMNS, "number", "rank", "n_words"
    return (
        lines.select(*passthrough_cols, "needed")
        .join(ranked_fields, "line")
        .withColumn("least_support", min_support)
        .filter("least_support IS NOT NULL")
        .withColumn(
            "kept", expr("filter(ranked, field -> field.support >= least_support)")
        )
        .selectExpr(
            *passthrough_cols, "kept.place AS constants", "xxhash64(kept) AS template"
        )
    )


def _with_support(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` occurs more than once, adding the occurrence count as `support`."""
    repeated_keys = (
        df.groupBy(key)
        .count()
        .filter("count > 1")
        .selectExpr(key, "count", "count AS support")
    )
    return skew_join_totals(df, repeated_keys, key, spread_by="line").filter(
        "support IS NOT NULL"
    )


def _removals_per_distinct_text(
    docs: DataFrame, duplicate_lines: DataFrame, simhash: SimHash
) -> DataFrame:
    """Give each document the removals of the first document with its text, so exact duplicates stay identical."""
    doc_keys = materialize(
        docs.select(*doc_key_exprs(), xxhash64("text").alias("text_key")).distinct()
    )
    first_docs = doc_keys.groupBy("text_key").agg(
        count("*").alias("count"), F.min(struct(*DOC_KEY_COLUMNS)).alias("first")
    )
    first_docs = materialize(first_docs.select("text_key", "count", "first.doc_key"))
    removals = _removals_preserving_near_duplicates(
        docs, duplicate_lines.join(first_docs, "doc_key", "semi"), simhash
    )
    removals_by_text = removals.join(first_docs, "doc_key").select(
        "text_key", "count", "numbers"
    )
    removals_by_doc = skew_join_totals(
        doc_keys, removals_by_text, "text_key", spread_by="doc_key"
    )
    return removals_by_doc.filter("numbers IS NOT NULL").select(
        *DOC_KEY_COLUMNS, "numbers"
    )


def _removals_preserving_near_duplicates(
    docs: DataFrame, duplicate_lines: DataFrame, simhash: SimHash
) -> DataFrame:
    """Return the line `numbers` to remove per document, except those that keep it a near duplicate of a `source`."""
    removals_by_source = duplicate_lines.groupBy(*DOC_KEY_COLUMNS, "source").agg(
        collect_set("number").alias("numbers"),
        expr("source IS NOT NULL AND bool_or(is_content) AS compared"),
    )
    removals_by_source = materialize(removals_by_source)
    matches = _find_near_duplicate_sources(
        _candidate_fingerprints(docs, removals_by_source, simhash), simhash.max_distance
    )
    removals = removals_by_source.join(matches, ["doc_key", "source"], "anti")
    return removals.groupBy(*DOC_KEY_COLUMNS).agg(
        flatten(collect_list("numbers")).alias("numbers")
    )


def _candidate_fingerprints(
    docs: DataFrame, removals_by_source: DataFrame, simhash: SimHash
) -> DataFrame:
    """Compute each compared document's `fingerprint` when it keeps the lines of one `source` (none if null)."""
    compared_keys = removals_by_source.filter("compared").selectExpr(
        "explode(array(doc_key, source)) AS doc_key"
    )
    texts = docs.select("doc_id", "text")
    joined, result_col = join_doc_results(
        texts,
        texts.select(*doc_key_exprs())
        .join(compared_keys, "doc_key", "semi")
        .distinct(),
    )
    removals = removals_by_source.groupBy("doc_key").agg(
        flatten(collect_list("numbers")).alias("numbers"),
        collect_list(when(col("compared"), struct("source", "numbers"))).alias(
            "trials"
        ),
    )
    candidates = (
        joined.filter(col(result_col).isNotNull())
        .select(col(result_col).doc_key.alias("doc_key"), "text")
        .join(removals.hint("shuffle_hash"), "doc_key", "left")
        .withColumn("trial", explode_outer(array_append("trials", lit(None))))
    )
    stripped = remove_lines(
        candidates, coalesce(array_except("numbers", "trial.numbers"), "numbers")
    )
    # Spark can't pass a lambda's result directly to a nondeterministic Python UDF, so separate them with a generator.
    stripped = stripped.withColumn("text", prevent_filter_pushdown(col("text")))
    fingerprint = apply_text_udf(simhash.fingerprints, "fingerprint long").fingerprint
    return materialize(
        stripped.select(
            "doc_key", "trial.source", fingerprint.alias("fingerprint")
        ).distinct()
    )


def _find_near_duplicate_sources(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Return the closest `source` per `doc_key` whose final fingerprint is within `max_distance`, or null.

    Distance is measured to the document's candidate fingerprint for that source. Keeping lines in a source changes
    its own fingerprint, so matches are recomputed until they converge. This terminates as sources have smaller ids.
    """
    baseline = candidates.filter("source IS NULL")
    matches = baseline
    checkpointer = IterationCheckpointer(candidates.sparkSession)
    while True:
        closest_sources = (
            candidates.join(
                matches.selectExpr("doc_key AS source", "fingerprint AS final"),
                "source",
            )
            .withColumn("distance", expr("bit_count(fingerprint ^ final)"))
            .filter(col("distance") <= max_distance)
            .groupBy("doc_key")
            .agg(F.min(struct("distance", "source", "fingerprint")).alias("link"))
        )
        matches = checkpointer.replace(
            baseline.join(
                matches.selectExpr("doc_key", "fingerprint AS earlier"), "doc_key"
            )
            .join(closest_sources, "doc_key", "left")
            .selectExpr(
                "doc_key",
                "link.source",
                "coalesce(link.fingerprint, fingerprint) AS fingerprint",
                "earlier",
            )
        )
        if matches.filter("fingerprint != earlier").isEmpty():
            return matches.select("doc_key", "source")

"""Five-stage pipeline that turns raw documents into a training mixture. Each stage consumes the previous one's output.

A stage takes (spark, docs, sf_dir), where `sf_dir` is the corpus folder containing the labels and the benchmark. All
stages except the last preserve the input columns. Null, empty, very long and duplicate rows are handled as described
in each operator's docstring, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from loanloom.llm import stages
from loanloom.llm.corpus import table
from loanloom.runtime import IterationCheckpointer

STAGES = [
    ("quality_classifier", stages.keep_well_graded),
    ("line_dedup", stages.drop_template_lines),
    ("simhash_near_dedup", stages.keep_one_of_each_group),
    ("benchmark_decontamination", stages.drop_benchmark_quotes),
    ("source_mixing", stages.mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the corpus documents, checkpointing each stage's output to Parquet."""
    docs = table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer(spark)
    for _, stage in STAGES:
        docs = checkpointer.replace(stage(spark, docs, sf_dir))
    return docs

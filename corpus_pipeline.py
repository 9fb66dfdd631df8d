"""Turn raw documents into packed training sequences.

``STAGES`` lists the steps in order.  Each is a function of (spark, docs, folder): ``docs``
are the rows the step before has kept, and the folder holds the tables.  All steps but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from depotflow.llm.decontamination import drop_contaminated
from depotflow.llm.line_dedup import drop_repeated_lines
from depotflow.llm.packing import TOKENIZER_FILE, pack_documents
from depotflow.llm.similarity_join import keep_one_of_each
from depotflow.llm.text_quality import keep_good_text
from depotflow.sinks import run_id, table_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject short, repetitive and incompressible texts."""
    return keep_good_text(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier line, exactly or nearly."""
    return drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies.  Runs of five words, four fifths of them
    shared, find copies with some text added or one edit in fifty words."""
    return keep_one_of_each(docs, shingle_words=5, percent=80)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into sequences of equal length, similar ones side by side."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; each result is written as a table and
    read again, so that a failed stage can be repeated alone."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = table_path(spark, f"corpus/{run_id()}")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}_{name.replace(' ', '_')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""From raw documents to packed training sequences.

Documents in a recognised language stay, lose the lines that many of them repeat and their
near duplicates, are repeated or left out so that the sources reach their weights, and are
packed into sequences of tokens.  Each stage gets the documents that the one before wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.llm.language_id import keep_identified
from starforge.llm.line_dedup import drop_repeated_lines
from starforge.llm.mixing import repeat_to_weights
from starforge.llm.ngram_join import keep_one_per_component
from starforge.llm.packing import pack_stage
from starforge.llm.staging import corpus_table, staged

STAGES = [
    ("language ID", keep_identified),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_per_component),
    ("mixing sources to target weights", repeat_to_weights),
    ("best-fit packing", pack_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    docs = corpus_table(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), "corpus-stage")
    return STAGES[-1][1](spark, docs, sf_dir)

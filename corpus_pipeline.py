"""From raw documents to packed training sequences.

Toxic documents go first, then exact copies, then all but one of each group of near
copies; what is left is mixed by source and packed.  Every stage reads the table that the
stage before it wrote, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabsight.llm.common import documents, materialise
from tabsight.llm.exact_dedup import without_copies
from tabsight.llm.packing import training_sequences
from tabsight.llm.similarity_join import one_per_component
from tabsight.llm.source_mix import mixed_corpus
from tabsight.llm.toxicity import without_toxic

STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_duplicates", one_per_component),
    ("source_mix", mixed_corpus),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs

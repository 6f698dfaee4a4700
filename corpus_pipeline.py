"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, and is written and
read again before the next, so that a lost executor costs part of a stage.
"""

from pyspark.sql import DataFrame, SparkSession

from themeflow.llm.common import table
from themeflow.llm.language import language_stage
from themeflow.llm.line_chunks import line_stage
from themeflow.llm.mixing import mix_stage
from themeflow.llm.packing import pack_stage
from themeflow.llm.simhash import near_duplicate_stage
from themeflow.session import materialize

STAGES = [
    ("language", language_stage),
    ("repeated lines", line_stage),
    ("near duplicates", near_duplicate_stage),
    ("source mix", mix_stage),
    ("packing", pack_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the table ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

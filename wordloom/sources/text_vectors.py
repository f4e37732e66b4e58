"""Pretrained word vectors in their usual text form.

Each line holds a word and its numbers, separated by single spaces. Lines are read and
checked in parallel; a file of any size needs no more memory than its longest line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from .embeddings import DIM, validated


def read_text_vectors(spark: SparkSession, path: str) -> DataFrame:
    """``word, vector array<float>`` per line; an entry that is no number is null.

    A word without numbers has a null vector.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    parts = F.split("value", " ")
    numbers = F.transform(F.slice(parts, 2, F.size(parts)), lambda x: x.try_cast("float"))
    return lines.select(parts[0].alias("word"), F.when(F.size(parts) > 1, numbers).alias("vector"))


def import_text_vectors(spark: SparkSession, path: str, out_dir: str | None = None, dim: int = DIM) -> DataFrame:
    """Write the usable vectors of ``path`` as a table and return it: ``word, vector``.

    Lines are usable if exactly ``dim`` finite numbers follow the word, not all of them
    zero. The others go to ``quarantine`` beside the table, with the reason.
    """
    out = out_dir or new_work_dir(spark, "text_vectors")
    checked = validated(read_text_vectors(spark, path), dim)
    checked.where("not valid").select("word", "dim", "reason").write.parquet(f"{out}/quarantine")
    checked.where("valid").select("word", "vector").write.parquet(f"{out}/vectors")
    return spark.read.parquet(f"{out}/vectors")

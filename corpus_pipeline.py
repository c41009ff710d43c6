"""Prepare a folder's documents for training: filter, deduplicate, decontaminate, encode."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import byte_pairs
from tessera.llm.benchmark_overlap import benchmark_overlap
from tessera.llm.common import Stages, broadcast_if_small
from tessera.llm.exact_copies import exact_copies
from tessera.llm.near_copies import near_copies
from tessera.llm.quality import judge_quality
from tessera.llm.queries import document_labels
from tessera.sources.tables import table_path


def _with_keys(docs: DataFrame, name: str) -> tuple[Stages, DataFrame]:
    """``docs``, stored with a ``row_key`` that no two rows share, in the order of their ids."""
    stages = Stages(docs.sparkSession, name)
    key = F.struct("doc_id", F.monotonically_increasing_id().alias("number"))
    return stages, stages.store(docs.withColumn("row_key", key), "rows")


def _without(stages: Stages, rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """``rows`` without those whose keys ``dropped`` has, and without keys."""
    dropped = stages.store(dropped.select("row_key"), "dropped")
    return rows.join(broadcast_if_small(dropped), "row_key", "left_anti").drop("row_key")


def drop_bad(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    stages, rows = _with_keys(docs, "drop_bad")
    return _without(stages, rows, judge_quality(rows, document_labels(spark, sf_dir), key_col="row_key").filter("rejected"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    stages, rows = _with_keys(docs, "drop_exact_copies")
    return _without(stages, rows, exact_copies(rows, id_col="row_key").filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose texts share four fifths of their five-word shingles."""
    stages, rows = _with_keys(docs, "drop_near_copies")
    return _without(stages, rows, near_copies(rows, percent=80, id_col="row_key").filter("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth repeats benchmark items."""
    stages, rows = _with_keys(docs, "drop_contaminated")
    found = benchmark_overlap(rows, spark.read.parquet(table_path(sf_dir, "benchmark")), id_col="row_key")
    return _without(stages, rows, found.filter("n_hit > 0 and 20 * n_hit >= n_words"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    found = docs.select("doc_id", "lang", "source", "text", byte_pairs.round_trip(spark, F.col("text"), ranks).alias("r"))
    same = F.col("r.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return found.select("doc_id", "lang", "source", F.col("r.ids").alias("token_ids"), F.size("r.ids").alias("n_tokens"), same.alias("decodes"))


STAGES = [
    ("quality", drop_bad),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark overlap", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing what each returns for the next."""
    stages = Stages(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for i, (_, stage) in enumerate(STAGES):
        docs = stages.store(stage(spark, docs, sf_dir), f"stage-{i}")
        if i:
            stages.drop(f"stage-{i - 1}")
    return docs

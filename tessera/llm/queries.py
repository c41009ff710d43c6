"""Named queries of the text preparation operators over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import byte_pairs
from tessera.llm.benchmark_overlap import benchmark_overlap
from tessera.llm.centroids import cluster_vectors
from tessera.llm.exact_copies import exact_copies
from tessera.llm.host_reputation import judge_pages
from tessera.llm.language_model import score_texts
from tessera.llm.main_text import extract_main_text
from tessera.llm.near_copies import near_copies
from tessera.llm.quality import judge_quality
from tessera.llm.repeats import remove_repeats
from tessera.llm.shards import assign_shards
from tessera.llm.token_counts import token_counts
from tessera.llm.vectors import as_integers
from tessera.llm.whitening import whiten
from tessera.sources.tables import table_path

#: Longest text, in tokens, that a training sequence takes whole.
MAX_SEQUENCE_TOKENS = 512
#: Rules that overrule what a host's reputation says.
URL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
SHARD_BYTES = 64 << 20


def _read(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    counts = token_counts(_read(spark, sf_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_SEQUENCE_TOKENS)


def document_benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items; from a twentieth of its words on it is contaminated."""
    found = benchmark_overlap(_read(spark, sf_dir, "documents"), _read(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by URL rules, else by the reputation of its host.

    A page's URL ends in the number of the document taken from it, whose labels
    are the page's outcome: bad if low in quality or toxic.
    """
    pages = _read(spark, sf_dir, "pages").select("page_id", "url")
    labels = _read(spark, sf_dir, "labels").select(
        F.col("doc_id").cast("string").alias("number"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad")
    )
    labels = labels.groupBy("number").agg(F.max("bad").alias("bad"))
    numbered = pages.select("page_id", F.regexp_extract("url", r"/(\d+)(?:\.html|/)?(?:[?#]|$)", 1).alias("number"))
    outcomes = numbered.join(labels, "number").groupBy("page_id").agg(F.max("bad").alias("bad"))
    return judge_pages(pages, outcomes, URL_RULES)


def document_token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document and decode it again; digests of the token ids and of the decoded bytes."""
    ranks = byte_pairs.read_ranks(_tokenizer("byte_bpe_50k.tiktoken"))
    found = _read(spark, sf_dir, "documents").select("doc_id", byte_pairs.round_trip(spark, F.col("text"), ranks).alias("r"))
    return found.select(
        "doc_id", F.size("r.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("r.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("r.decoded", 256).alias("decoded_sha256"),
    )


def exact_document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays: the one with the largest id."""
    return exact_copies(_read(spark, sf_dir, "documents"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document; shards hold up to 64 MiB of text."""
    return assign_shards(_read(spark, sf_dir, "documents"), SHARD_BYTES)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the 200-byte strings that stand elsewhere too, as a digest of what is left."""
    found = remove_repeats(_read(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_copies_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to; one document of each stays."""
    return near_copies(_read(spark, sf_dir, "documents"))


def document_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``(doc_id, bad)``: documents labelled low in quality or toxic are bad."""
    return _read(spark, sf_dir, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents to reject, by their words and the record of their source and its languages."""
    return judge_quality(_read(spark, sf_dir, "documents"), document_labels(spark, sf_dir))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is under a model of four fifths of the corpus."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_texts(_read(spark, sf_dir, "documents"), held_out)


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    texts = extract_main_text(_read(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding along the eight strongest components, in units of their standard deviation.

    Entries become whole numbers, in steps of 1/1024, so that all sums are exact.
    """
    vectors = _read(spark, sf_dir, "embeddings").select("vec_id", as_integers(F.col("embedding"), 1024, 100_000).alias("vector"))
    return whiten(vectors).withColumn("deviation", F.col("deviation").cast("long"))


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forty clusters of the 64-dimensional embeddings, with a digest of each vector's centroid."""
    vectors = _read(spark, sf_dir, "embeddings").filter(F.size("embedding") == 64)
    found = cluster_vectors(vectors.select("vec_id", as_integers(F.col("embedding"), 256).alias("vector")))
    centroid = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(centroid, 256).alias("centroid_sha256"))

"""Numbered-corpus records → sentences, tokens and rebuilt sentence text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import words
from tessera.sources.text import split_key_value

# A sentence id is an optional sign followed by 1 to 18 ASCII digits.
SID_PATTERN = "^[+-]?[0-9]{1,18}\\z"

STATUS_KEPT = "kept"
REASON_BAD_KEY = "bad_key"
REASON_CONFLICTING_SID = "conflicting_sid"


def split_records(records: DataFrame) -> DataFrame:
    """``(file_path, line_no, record)`` → plus ``key``, ``text``, ``sid`` (null if the key is bad)."""
    key, text = split_key_value(F.col("record"))
    return (
        records.withColumn("key", key)
        .withColumn("text", text)
        .withColumn("sid", F.when(F.col("key").rlike(SID_PATTERN), F.col("key").cast("long")))
    )


def _sid_consistency(split: DataFrame) -> DataFrame:
    """One row per valid sid: whether all its lines carry the same text.

    min and max are partial aggregates, so a sid shared by many lines is
    combined map-side before the shuffle.
    """
    return (
        split.where(F.col("sid").isNotNull())
        .groupBy("sid")
        .agg(F.min("text").alias("_lo"), F.max("text").alias("_hi"))
        .select("sid", (F.col("_lo") == F.col("_hi")).alias("consistent"), F.col("_lo").alias("text"))
    )


def parse_sentence_records(records: DataFrame) -> DataFrame:
    """Sentences ``(sid, text)``: valid keys whose lines all agree on the text.

    Copies of a line carry the same record, so they never make a sid
    inconsistent and need no separate de-duplication here.
    """
    return _sid_consistency(split_records(records)).where("consistent").select("sid", "text")


def _distinct_lines(records: DataFrame) -> DataFrame:
    return records.dropDuplicates(["file_path", "line_no"])


def _with_status(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Add to some lines of ``records`` their ``status``: kept, bad_key or conflicting_sid."""
    split = split_records(records)
    conflicts = _sid_consistency(split).where(~F.col("consistent")).select("sid", F.lit(True).alias("_conflict"))
    return split_records(lines).join(conflicts, "sid", "left").withColumn(
        "status",
        F.when(F.col("sid").isNull(), F.lit(REASON_BAD_KEY))
        .when(F.col("_conflict"), F.lit(REASON_CONFLICTING_SID))
        .otherwise(F.lit(STATUS_KEPT)),
    )


def classify_records(records: DataFrame) -> DataFrame:
    """Each distinct line with ``status``: kept, bad_key or conflicting_sid."""
    return _with_status(_distinct_lines(records), records)


def quarantine_sentence_records(records: DataFrame) -> DataFrame:
    """Distinct lines that cannot become sentences, with the reason.

    Copies are dropped among the rejected lines only, so the corpus is not
    shuffled for them.
    """
    return (
        _distinct_lines(_with_status(records, records).where(F.col("status") != STATUS_KEPT))
        .select("file_path", "line_no", "record", F.col("status").alias("reason"))
    )


def sentence_reject_counts(records: DataFrame) -> DataFrame:
    """Distinct lines per status, always the three statuses."""
    spark = records.sparkSession
    statuses = spark.createDataFrame(
        [(STATUS_KEPT, 0), (REASON_BAD_KEY, 1), (REASON_CONFLICTING_SID, 2)], "status string, _o int"
    )
    counts = classify_records(records).groupBy("status").agg(F.count(F.lit(1)).alias("n_lines"))
    return (
        statuses.join(counts, "status", "left")
        .select("status", F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"), "_o")
        .orderBy("_o")
        .drop("_o")
    )


def tokenize(sentences: DataFrame, id_col: str = "sid") -> DataFrame:
    """One row per word occurrence: ``id_col``, ``pos`` (0-based), ``word``.

    A narrow operator: it keeps the partitioning of ``sentences``.
    """
    return sentences.select(id_col, F.posexplode(words(F.col("text"))).alias("pos", "word"))


def sentence_text(sentences: DataFrame, id_col: str = "sid") -> DataFrame:
    """``(id, sentence, n_tokens)`` straight from the text, for non-blank sentences.

    Equal to ``rebuild_sentences(tokenize(sentences))`` but with no shuffle.
    """
    w = words(F.col("text"))
    return (
        sentences.select(id_col, w.alias("_w"))
        .where(F.size("_w") > 0)
        .select(id_col, F.array_join("_w", " ").alias("sentence"), F.size("_w").cast("long").alias("n_tokens"))
    )


def rebuild_sentences(tokens: DataFrame, id_col: str = "sid") -> DataFrame:
    """``(id, sentence, n_tokens)`` from word occurrences, words in position order."""
    ordered = F.sort_array(F.collect_list(F.struct("pos", "word")))
    return tokens.groupBy(id_col).agg(ordered.alias("_w")).select(
        id_col,
        F.array_join(F.transform("_w", lambda x: x["word"]), " ").alias("sentence"),
        F.size("_w").cast("long").alias("n_tokens"),
    )

"""Find benchmark passages in documents by a prefix-filtered join.

A window is a run of item words. A document can contain a window only if it
has all of the window's words, so it is enough to look where the rarest of them
stands: the prefix of one word that a containment join needs. Position and
length rule out windows that would stick out of the document, and what is left
is compared word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import Stages, broadcast_if_small

#: Words of a window; a shorter item is one window.
WINDOW_WORDS = 13

# Everything in ASCII but letters and digits separates words.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _split(text: Column) -> Column:
    """Words in their own case. The first and the last may be empty, no other."""
    return F.split(F.coalesce(text, F.lit("")), _SEPARATORS)


def word_count(text: Column) -> Column:
    """Number of words of ``text``; null has none."""
    words = _split(text)
    ends = (F.element_at(words, 1) == "").cast("long") + (F.element_at(words, -1) == "").cast("long")
    return F.greatest(F.size(words).cast("long") - ends, F.lit(0).cast("long"))


def item_windows(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Distinct ``(item_id, window)`` of ``items(item_id, text)``; ``window`` is an array of words."""
    words = F.filter(F.split(_ascii_lower(F.coalesce("text", F.lit(""))), _SEPARATORS), lambda w: w != "")
    items = items.select("item_id", words.alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (window_words - 1), F.lit(1)))
    return (
        items.withColumn("start", F.explode(starts))
        .select("item_id", F.slice("words", F.col("start"), F.lit(window_words)).alias("window"))
        .distinct()
    )


def find_windows(docs: DataFrame, windows: DataFrame, stages: Stages) -> DataFrame:
    """``(id, start, n, window)`` wherever one of ``windows(window)`` stands in ``docs(id, text)``."""
    words = docs.select("id", _split(F.col("text")).alias("words"))
    # Lower case of all scripts makes equal words meet; the comparison below tells É from é.
    wanted = windows.select(F.explode("window").alias("word")).select(F.lower("word").alias("word")).distinct()
    seen = words.select(F.explode("words").alias("word")).select(F.lower("word").alias("word"))
    counts = stages.store(seen.join(broadcast_if_small(stages.store(wanted, "wanted")), "word").groupBy("word").count(), "counts")

    placed = windows.select("window", F.posexplode("window").alias("offset", "word")).withColumn("word", F.lower("word"))
    rarest = (
        placed.join(counts, "word", "left")
        .groupBy("window")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "word")).alias("rarest"))
        .filter("rarest.count > 0")
        .select("window", "rarest.offset", "rarest.word", F.size("window").alias("n"), F.concat_ws(" ", "window").alias("joined"))
    )
    rarest = broadcast_if_small(stages.store(rarest, "rarest"), 100_000)
    start = F.col("pos") - F.col("offset")
    there = F.concat_ws(" ", F.slice("words", start + 1, F.col("n")))
    inside = (start >= 0) & (start + F.col("n") <= F.size("words"))
    return (
        words.select("id", "words", F.posexplode("words").alias("pos", "found"))
        .join(rarest, (F.lower("found") == F.col("word")) & F.when(inside, _ascii_lower(there) == F.col("joined")))
        .select("id", start.alias("start"), "n", "window")
    )


def benchmark_overlap(
    docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, n_words, n_hit, item_ids)`` for every row of ``docs``.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in
    lower case. ``n_hit`` counts the document's words inside any occurrence of
    a window of ``items(item_id, text)``, each once; ``item_ids`` lists the items
    with such windows, as sorted strings. A null text has no words. Ids must be
    unique; a null id gets no hits. Other columns are neither read nor returned.
    """
    stages = Stages(docs.sparkSession, "benchmark_overlap")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    links = stages.store(item_windows(items, window_words), "links")
    hits = stages.store(find_windows(docs, links.select("window").distinct(), stages), "hits")
    covered = hits.select("id", F.explode(F.expr("sequence(start, start + n - 1)")).alias("pos")).distinct()
    covered = covered.groupBy("id").agg(F.count("*").alias("n_hit"))
    matched = hits.select("id", "window").distinct().join(links, "window").groupBy("id")
    matched = matched.agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    found = stages.store(covered.join(matched, "id"), "found")
    return (
        docs.select("id", word_count(F.col("text")).alias("n_words"))
        .join(broadcast_if_small(found, 100_000), "id", "left")
        .select(
            F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        )
    )

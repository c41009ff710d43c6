"""Positional inverted index: build, write as text, read back, summarize."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import words
from tessera.sources.text import split_key_value


# Sentence ids per index block: a block's posting list is bounded by the
# sentences in one id range, however large the corpus grows.
BLOCK_SPAN = 1 << 20
#: Words at the start of a phrase by which its places are looked up.
HEAD_WORDS = 3
#: Phrases that every task may get, at most.
MAX_BROADCAST_PHRASES = 500_000


def index_blocks(tokens: DataFrame, id_col: str = "sid", span: int = BLOCK_SPAN) -> DataFrame:
    """``(word, block, postings)``: a word's sorted ``(sid, pos)`` pairs per range of ``span`` sids.

    This is the stored form of the index. A common word is split over many
    rows and tasks instead of one row that grows with the corpus. A pair is
    shuffled and sorted as one number: the sid's place in its block, then the
    position. ``span`` is at most 2^30.
    """
    block = F.floor(F.col(id_col) / F.lit(span)).cast("long")
    packed = (F.col(id_col) - block * F.lit(span)) * F.lit(1 << 32) + F.col("pos")
    found = tokens.groupBy("word", block.alias("block")).agg(F.sort_array(F.collect_list(packed)).alias("_packed"))
    first = F.col("block") * F.lit(span)
    postings = F.transform("_packed", lambda x: F.struct(
        (first + F.shiftright(x, 32)).alias("sid"), x.bitwiseAND(F.lit((1 << 32) - 1)).cast("int").alias("pos")))
    return found.select("word", "block", postings.alias("postings"))


def inverted_index(tokens: DataFrame, id_col: str = "sid", span: int = BLOCK_SPAN) -> DataFrame:
    """``(word, postings)`` with every ``(sid, pos)`` of the word, sorted.

    A common word is sorted in blocks of ``span`` sids by several tasks; the
    task that builds its row only appends them. That row is one list by
    definition and grows with the corpus; jobs store ``index_blocks`` instead,
    and ``posting_counts`` answers size questions without building lists.
    """
    in_order = F.sort_array(F.collect_list(F.struct("block", "postings")))
    return index_blocks(tokens, id_col, span).groupBy("word").agg(F.flatten(in_order["postings"]).alias("postings"))


def index_lines(index: DataFrame) -> DataFrame:
    """Text form: ``word TAB sid pos sid pos ...``, one line per row (word or block)."""
    numbers = F.flatten(
        F.transform("postings", lambda p: F.array(p["sid"].cast("string"), p["pos"].cast("string")))
    )
    return index.select(F.concat(F.col("word"), F.lit("\t"), F.array_join(numbers, " ")).alias("value"))


def write_index(index: DataFrame, path: str) -> None:
    """Write index rows (per word or per block) as text lines, replacing ``path``."""
    index_lines(index).write.mode("overwrite").text(path)


def explode_postings(lines: DataFrame) -> DataFrame:
    """Text index lines (column ``value``) → ``(sid, pos, word)``.

    A trailing unpaired number is ignored.
    """
    word, rest = split_key_value(F.col("value"))
    nums = F.split(rest, " ")
    parsed = lines.select(word.alias("word"), F.filter(nums, lambda x: x != "").alias("_n"))
    pairs = F.transform(
        F.sequence(F.lit(0), F.floor(F.size("_n") / 2).cast("int") - 1),
        lambda i: F.struct(
            F.get(F.col("_n"), i * 2).cast("long").alias("sid"), F.get(F.col("_n"), i * 2 + 1).cast("int").alias("pos")
        ),
    )
    return (
        parsed.where(F.size("_n") >= 2)
        .select("word", F.inline(pairs))
        .select("sid", "pos", "word")
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Word occurrences ``(sid, pos, word)`` from a written text index folder."""
    return explode_postings(spark.read.option("lineSep", "\n").text(path))


def word_uses(sentences: DataFrame, id_col: str = "sid") -> DataFrame:
    """``(id, word, n_postings, n_sentences)``: numbers to add up by word.

    Each occurrence counts as a posting, and each distinct word of a sentence
    once as a sentence. Narrow: ids must not repeat.
    """
    w = words(F.col("text"))
    one, none = F.lit(1), F.lit(0)
    uses = F.concat(
        F.transform(w, lambda x: F.struct(x.alias("word"), one.alias("n_postings"), none.alias("n_sentences"))),
        F.transform(F.array_distinct(w), lambda x: F.struct(x.alias("word"), none.alias("n_postings"), one.alias("n_sentences"))),
    )
    return sentences.select(id_col, F.inline(uses))


def posting_counts(uses: DataFrame, id_col: str = "sid") -> DataFrame:
    """``(word, n_postings, n_sentences, first_sid)`` from ``word_uses``, without materializing lists.

    A task keeps one row of sums for each word, however many sentences have it.
    """
    return uses.groupBy("word").agg(
        F.sum("n_postings").alias("n_postings"), F.sum("n_sentences").alias("n_sentences"), F.min(id_col).alias("first_sid")
    )


def _word_runs(sentences: DataFrame, id_col: str, sizes: range) -> DataFrame:
    """``(id, pos, _head)``: every run of so many neighbouring words, joined by spaces, and where it starts."""

    def runs(word: Column, i: Column) -> Column:
        after = [F.concat(F.lit(" "), F.get("_words", i + n)) for n in range(1, sizes[-1])]
        return F.array(*(F.concat(word, *after[: size - 1]) for size in sizes))

    split = sentences.select(id_col, words(F.col("text")).alias("_words"))
    placed = split.select(id_col, F.posexplode(F.transform("_words", runs)).alias("pos", "_runs"))
    return placed.select(id_col, "pos", F.explode("_runs").alias("_head")).where(F.col("_head").isNotNull())


def find_phrases(sentences: DataFrame, phrases: DataFrame, id_col: str = "sid", phrase_col: str = "probe_id",
                 broadcast_phrases: int = MAX_BROADCAST_PHRASES) -> DataFrame:
    """``(phrase, id, pos)`` wherever all words of a phrase stand next to each other in order.

    Both tables hold an id and ``text``. Places are found by the first words of
    a phrase, ``HEAD_WORDS`` at most, taken together; only for longer phrases
    are these places then compared with the text. Up to ``broadcast_phrases``
    phrases go to every task, so that words of the corpus are not shuffled.
    Null and blank phrases are found nowhere.
    """
    wanted = phrases.select(phrase_col, words(F.col("text")).alias("_phrase")).where(F.size("_phrase") > 0)
    wanted = wanted.withColumn("_head", F.array_join(F.slice("_phrase", 1, HEAD_WORDS), " "))
    small = F.broadcast if phrases.count() <= broadcast_phrases else lambda df: df
    long = F.size("_phrase") > HEAD_WORDS
    short = small(wanted.where(~long).select(phrase_col, "_head"))
    found = _word_runs(sentences, id_col, range(1, HEAD_WORDS + 1)).join(short, "_head").select(phrase_col, id_col, "pos")
    starts = _word_runs(sentences, id_col, range(HEAD_WORDS, HEAD_WORDS + 1)).join(small(wanted.where(long)), "_head")
    texts = sentences.select(id_col, words(F.col("text")).alias("_words"))
    there = F.slice("_words", F.col("pos") + 1, F.size("_phrase"))
    return found.unionByName(starts.join(texts, id_col).where(there == F.col("_phrase")).select(phrase_col, id_col, "pos"))


def _asked_words(texts: DataFrame) -> DataFrame:
    return texts.select(F.explode(words(F.col("text"))).alias("word")).distinct()


def tokens_of_words(tokens: DataFrame, texts: DataFrame) -> DataFrame:
    """The occurrences of the words used in ``texts.text`` (a semi-join on word)."""
    return tokens.join(_asked_words(texts), "word", "left_semi")

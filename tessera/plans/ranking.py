"""Sentence-ranking jobs: score a corpus, write its outputs, report the top k.

``score_corpus`` wires the operators into one plan:

    sentences ─ tokenize ─┬─ counts(word, pos) ─ totals(pos) ─ model
                          └─ join model on (word, pos) ─ per-sentence sums ─ candidates ─ factors

The jobs add the file steps: each stage writes a committed folder, a rerun
reuses a folder only if its write finished, and the report is written last.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.exact import exact_product_col
from tessera.operators import index as index_ops
from tessera.operators import model as model_ops
from tessera.operators import scoring
from tessera.operators import sentences as sent_ops
from tessera.operators.numbering import number_in_order
from tessera.sources import files
from tessera.sources.text import read_lines

REPORT_COLUMNS = ["rank", "sid", "sentence", "n_tokens", "log_score", "probability"]


@dataclass
class ScoredCorpus:
    tokens: DataFrame
    counts: DataFrame
    totals: DataFrame
    model: DataFrame
    scored_tokens: DataFrame
    texts: DataFrame
    sums: DataFrame  # id, n_tokens, log_score
    scores: DataFrame  # id, sentence, n_tokens, log_score, factors

    def top(self, k: int, id_col: str = "sid") -> DataFrame:
        """The ``k`` most probable sentences by exact probability, with their ``rank``."""
        return scoring.exact_top_k(self.sums, self.texts, self.model, k, id_col)


def score_corpus(sentences: DataFrame, id_col: str = "sid", counts_path: str | None = None, mark: str | None = None) -> ScoredCorpus:
    """Model and per-sentence scores of ``sentences`` (``id_col``, ``text``).

    Totals, model and scores all come from the word-position counts. A job
    that uses several of them gives a ``counts_path``: the counts are stored
    there once, or taken from there if an earlier run stored them for ``mark``.
    """
    tokens = sent_ops.tokenize(sentences, id_col)
    counts = model_ops.word_position_counts(tokens)
    if counts_path:
        counts = files.stage_parquet(sentences.sparkSession, counts, counts_path, reuse=mark is not None, mark=mark)
    totals = model_ops.position_counts_from(counts)
    model = model_ops.word_probabilities(counts, totals)
    scored_tokens = model_ops.score_tokens(tokens, model, id_col)
    texts = sent_ops.sentence_text(sentences, id_col)
    factors = scoring.sentence_factors(scored_tokens, id_col).drop("n_tokens")
    scores = texts.join(factors, id_col)
    sums = scoring.log_score_sums(scored_tokens, id_col)
    return ScoredCorpus(tokens, counts, totals, model, scored_tokens, texts, sums, scores)


def totals_lines(totals: DataFrame) -> DataFrame:
    """Position totals as ``pos TAB n_sentences`` text lines."""
    return totals.orderBy("pos").select(F.concat_ws("\t", "pos", "n_sentences").alias("value"))


def scored_lines(scored: DataFrame) -> DataFrame:
    """Scored corpus as ``probability TAB sentence`` text lines."""
    return scored.select(F.concat(F.col("probability"), F.lit("\t"), F.col("sentence")).alias("value"))


def report_lines(top: DataFrame) -> DataFrame:
    """Report lines: the sentence, a space, a tab, then the probability."""
    return top.orderBy("rank").select(
        F.concat(F.col("sentence"), F.lit(" \t"), F.col("probability")).alias("value")
    ).coalesce(1)


def read_numbered_records(spark: SparkSession, path: str) -> DataFrame:
    """Numbered-corpus text files as ``(file_path, line_no, record)``.

    Only line feed ends a line, so carriage returns stay inside sentences.
    """
    return read_lines(spark, path, line_sep="\n").withColumnRenamed("text", "record")


def _check_paths(spark: SparkSession, input_path: str, output_path: str) -> None:
    if not input_path or not output_path:
        raise ValueError("both an input and an output folder are required")
    if input_path.rstrip("/") == output_path.rstrip("/"):
        raise ValueError("the output folder must differ from the input folder")
    if not files.exists(spark, input_path):
        raise FileNotFoundError(input_path)


def score_sentences(spark: SparkSession, records: DataFrame, out_dir: str) -> DataFrame:
    """Whole scoring job over numbered records; writes every stage under ``out_dir``.

    Stages: ``quarantine/`` (rejected lines and reason), ``totals/`` (pos TAB
    count), ``index/`` (word TAB postings), ``scored/`` (probability TAB
    sentence). Returns ``(sid, sentence, n_tokens, log_score, probability)``.
    """
    out = out_dir.rstrip("/")
    mark = files.input_mark(spark, records)
    files.stage_parquet(spark, sent_ops.quarantine_sentence_records(records), f"{out}/quarantine", mark=mark)
    sentences = files.stage_parquet(spark, sent_ops.parse_sentence_records(records), f"{out}/sentences", mark=mark)
    corpus = score_corpus(sentences, counts_path=f"{out}/counts", mark=mark)
    files.stage_text(spark, totals_lines(corpus.totals), f"{out}/totals", mark=mark)
    files.stage_text(spark, index_ops.index_lines(index_ops.index_blocks(corpus.tokens)), f"{out}/index", mark=mark)
    with_prob = corpus.scores.select(
        "sid", "sentence", "n_tokens", "log_score", exact_product_col(F.col("factors")).alias("probability")
    )
    stored = files.stage_parquet(spark, with_prob, f"{out}/scored_table", mark=mark)
    files.stage_text(spark, scored_lines(stored), f"{out}/scored", mark=mark)
    return stored.select("sid", "sentence", "n_tokens", "log_score", "probability")


def rank_sentences(spark: SparkSession, records: DataFrame, work: str, k: int = 3) -> DataFrame:
    """Top ``k`` sentences of numbered records by exact probability.

    Stages under ``work``: ``quarantine/``, ``sentences/``, ``counts/``, ``totals/``,
    ``index/``, ``scores/`` and ``top/``; each is reused on a rerun only if
    its write finished for the same input files and ``k``.
    """
    out = work.rstrip("/")
    mark = files.input_mark(spark, records, k)
    files.stage_parquet(spark, sent_ops.quarantine_sentence_records(records), f"{out}/quarantine", mark=mark)
    sentences = files.stage_parquet(spark, sent_ops.parse_sentence_records(records), f"{out}/sentences", mark=mark)
    corpus = score_corpus(sentences, counts_path=f"{out}/counts", mark=mark)
    files.stage_text(spark, totals_lines(corpus.totals), f"{out}/totals", mark=mark)
    files.stage_text(spark, index_ops.index_lines(index_ops.index_blocks(corpus.tokens)), f"{out}/index", mark=mark)
    corpus.sums = files.stage_parquet(spark, corpus.sums, f"{out}/scores", mark=mark)
    top = corpus.top(k)
    return files.stage_parquet(spark, top.select(*REPORT_COLUMNS), f"{out}/top", mark=mark)


def rank_numbered_sentences(spark: SparkSession, input_path: str, report_path: str, k: int = 3,
                            work_path: str | None = None) -> DataFrame:
    """Ranking job from numbered-corpus text files to a text report.

    Arguments are checked before anything is written. Intermediate stages go
    to ``work_path`` (default: ``report_path`` + ``.work``); the report is
    written once, complete, after every stage has finished.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    _check_paths(spark, input_path, report_path)
    work = work_path or report_path.rstrip("/") + ".work"
    records = read_numbered_records(spark, input_path)
    top = rank_sentences(spark, records, work, k)
    files.write_text_lines(report_lines(top), report_path)
    return top


def distinct_corpus_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_path, line_no): text (null as ''), first_landed_at."""
    return lines.groupBy("file_path", "line_no").agg(
        F.coalesce(F.max("text"), F.lit("")).alias("text"),
        F.min("landed_at").alias("first_landed_at"),
    )


def number_corpus_lines(lines: DataFrame) -> DataFrame:
    """Distinct raw lines with dense ``sid`` in (file_path, line_no) order."""
    distinct = distinct_corpus_lines(lines).drop("first_landed_at")
    return number_in_order(distinct, ["file_path", "line_no"], "sid").select("sid", "file_path", "line_no", "text")


def numbered_lines(numbered: DataFrame) -> DataFrame:
    """``sid TAB text`` lines, in the order of the rows."""
    return numbered.select(F.concat(F.col("sid").cast("string"), F.lit("\t"), F.col("text")).alias("value"))


def number_corpus_job(spark: SparkSession, lines: DataFrame, out_path: str) -> DataFrame:
    """Number the raw lines and write the numbered corpus in sid order; returns the stored rows.

    Numbered rows stand in sid order already, which a table read back would
    lose: the text is written from them, without sorting the corpus again.
    """
    numbered = number_corpus_lines(lines)
    files.write_text_lines(numbered_lines(numbered), out_path)
    return files.stage_parquet(spark, numbered, out_path.rstrip("/") + ".table", reuse=False)


def rank_corpus_lines(spark: SparkSession, lines: DataFrame, work: str, k: int = 3) -> DataFrame:
    """Number raw lines, then rank them by exact probability; writes a report."""
    out = work.rstrip("/")
    numbered = number_corpus_job(spark, lines, f"{out}/numbered")
    top = score_corpus(numbered.select("sid", "text"), counts_path=f"{out}/counts").top(k)
    top = top.join(numbered.select("sid", "file_path", "line_no"), "sid").select(
        "rank", "sid", "file_path", "line_no", "sentence", "n_tokens", "log_score", "probability"
    )
    top = files.stage_parquet(spark, top, f"{out}/top", reuse=False)
    files.write_text_lines(report_lines(top), f"{out}/report")
    return top.orderBy("rank")


def count_new_lines(spark: SparkSession, lines: DataFrame, state: str) -> DataFrame:
    """Add the lines that ``state`` has not counted yet to its word-position model; returns the model.

    Every call writes a version of its own under ``state``: a ledger of the
    lines it counted, then the counts (word, pos, n_word) and totals (pos,
    n_sentences) of all lines so far, with the new ones added by key. Only new
    lines are tokenized. A line counts once it has a text, so one that first
    arrives unreadable is still counted later. A version without finished
    totals is the leftover of a stopped call and is replaced.
    """
    base = state.rstrip("/")
    done = 0
    while files.is_committed(spark, f"{base}/v{done}/totals"):
        done += 1
    path = f"{base}/v{done}"
    texts = lines.where(F.col("text").isNotNull()).groupBy("file_path", "line_no").agg(F.max("text").alias("text"))
    if done:
        ledger = spark.read.parquet(*(f"{base}/v{i}/lines" for i in range(done)))
        texts = texts.join(ledger.select("file_path", "line_no"), ["file_path", "line_no"], "left_anti")
    new = files.stage_parquet(spark, texts, f"{path}/lines", reuse=False)
    tokens = sent_ops.tokenize(new.select(F.struct("file_path", "line_no").alias("line"), "text"), "line")
    counts, totals = model_ops.word_position_counts(tokens), model_ops.position_sentence_counts(tokens)
    if done:
        counts = model_ops.add_by_key(spark.read.parquet(f"{base}/v{done - 1}/counts"), counts, ["word", "pos"], "n_word")
        totals = model_ops.add_by_key(spark.read.parquet(f"{base}/v{done - 1}/totals"), totals, ["pos"], "n_sentences")
    counts = files.stage_parquet(spark, counts, f"{path}/counts", reuse=False)
    totals = files.stage_parquet(spark, totals, f"{path}/totals", reuse=False)
    return model_ops.word_probabilities(counts, totals)

"""Named text queries over a folder of input tables.

Each function takes ``(spark, root)``, where ``root`` holds the input tables
as ``<name>.parquet``, and returns a DataFrame. Functions whose job writes
files put them in a fresh folder under the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.exact import exact_product_col
from tessera.operators import backtest, collocations, scoring, search
from tessera.operators import index as index_ops
from tessera.operators import model as model_ops
from tessera.operators import sentences as sent_ops
from tessera.plans import ranking
from tessera.session import work_dir
from tessera.sources import files
from tessera.sources.tables import read_table


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sentence_records")


def _sentences(spark: SparkSession, root: str) -> DataFrame:
    return sent_ops.parse_sentence_records(_records(spark, root))


def _corpus(spark: SparkSession, root: str) -> ranking.ScoredCorpus:
    return ranking.score_corpus(_sentences(spark, root))


def _stored_corpus(spark: SparkSession, root: str, job: str) -> tuple[ranking.ScoredCorpus, str]:
    """The scored corpus over sentences and counts stored once, for queries that read them several times; and their folder."""
    base = work_dir(spark, job)
    sentences = files.stage_parquet(spark, _sentences(spark, root), f"{base}/sentences", reuse=False)
    return ranking.score_corpus(sentences, counts_path=f"{base}/counts"), base


def parse_sentence_records(spark: SparkSession, root: str) -> DataFrame:
    """Valid sentences ``(sid, text)`` of the numbered records."""
    return _sentences(spark, root)


def quarantine_sentence_records(spark: SparkSession, root: str) -> DataFrame:
    """Rejected record lines with reason, written to a quarantine folder."""
    path = work_dir(spark, "sentence_quarantine")
    return files.stage_parquet(spark, sent_ops.quarantine_sentence_records(_records(spark, root)), path, reuse=False)


def sentence_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct record lines per status (kept, bad_key, conflicting_sid)."""
    return sent_ops.sentence_reject_counts(_records(spark, root))


def tokenize_sentences(spark: SparkSession, root: str) -> DataFrame:
    """``(sid, pos, word)`` for every word occurrence."""
    return sent_ops.tokenize(_sentences(spark, root))


def rebuild_sentences(spark: SparkSession, root: str) -> DataFrame:
    """``(sid, sentence, n_tokens)``: words in position order joined by one space.

    Computed per sentence from its own words, which equals regrouping the
    token rows (``operators.sentences.rebuild_sentences``) without a shuffle.
    """
    return sent_ops.sentence_text(_sentences(spark, root))


def position_sentence_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(pos, n_sentences)``, written as ``pos TAB count`` lines and read back."""
    totals = model_ops.position_sentence_counts(sent_ops.tokenize(_sentences(spark, root)))
    path = work_dir(spark, "position_totals")
    files.write_text_lines(ranking.totals_lines(totals), path)
    back = spark.read.option("lineSep", "\n").text(path)
    parts = F.split("value", "\t")
    return back.select(parts[0].cast("int").alias("pos"), parts[1].cast("long").alias("n_sentences"))


def word_position_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(word, pos, n_word)``."""
    return _corpus(spark, root).counts


def word_position_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """``(word, pos, n_word, n_sentences, prob)``."""
    return _corpus(spark, root).model


def score_tokens(spark: SparkSession, root: str) -> DataFrame:
    """``(sid, pos, word, prob)`` for every word occurrence."""
    return _corpus(spark, root).scored_tokens


def sentence_log_scores(spark: SparkSession, root: str) -> DataFrame:
    """``(sid, sentence, n_tokens, log_score)``."""
    corpus = _corpus(spark, root)
    return scoring.sentence_log_scores(corpus.scored_tokens, corpus.texts)


def exact_sentence_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """``(sid, probability)``: the exact product in plain decimal."""
    return scoring.exact_probabilities(scoring.sentence_factors(_corpus(spark, root).scored_tokens))


def sentence_log10_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """``(sid, n_tokens, log10_probability)`` of the exact product."""
    return scoring.log10_probabilities(scoring.sentence_factors(_corpus(spark, root).scored_tokens))


def _top(spark: SparkSession, root: str, k: int) -> DataFrame:
    corpus, _ = _stored_corpus(spark, root, "top_sentences")
    return corpus.top(k).select(*ranking.REPORT_COLUMNS)


def top_sentences(spark: SparkSession, root: str) -> DataFrame:
    """The three most probable sentences by exact probability."""
    return _top(spark, root, 3)


def top_100_sentences(spark: SparkSession, root: str) -> DataFrame:
    """The hundred most probable sentences by exact probability."""
    return _top(spark, root, 100)


def top_sentences_by_log_score(spark: SparkSession, root: str) -> DataFrame:
    """The three highest log scores, ties to the lower sid."""
    top = scoring.top_k_by_log_score(_corpus(spark, root).scores.drop("factors"), 3)
    return top.select("rank", "sid", "sentence", "n_tokens", "log_score")


def rank_sentences_by_length_band(spark: SparkSession, root: str) -> DataFrame:
    """The three most probable sentences of each band of length: short ones dominate the plain ranking."""
    corpus, base = _stored_corpus(spark, root, "length_bands")
    sums = files.stage_parquet(spark, corpus.sums, f"{base}/scores", reuse=False)
    top = scoring.top_k_by_length(sums, corpus.texts, corpus.model, 3)
    return top.select("min_tokens", "max_tokens", *ranking.REPORT_COLUMNS)


def find_phrases_in_corpus(spark: SparkSession, root: str) -> DataFrame:
    """``(probe_id, sid, pos)`` wherever a probe sentence stands in the numbered corpus."""
    return index_ops.find_phrases(_sentences(spark, root), read_table(spark, root, "probe_sentences"))


def find_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The hundred word pairs that stand together far more often than chance, which a model of single words cannot show."""
    counts = collocations.pair_counts(_sentences(spark, root))
    return collocations.top_collocations(files.stage_parquet(spark, counts, work_dir(spark, "word_pairs"), reuse=False), 100)


def search_corpus_by_relevance(spark: SparkSession, root: str) -> DataFrame:
    """The ten sentences that match each probe sentence best, rare words counting more than common ones."""
    base = work_dir(spark, "relevance_search")
    sentences = files.stage_parquet(spark, _sentences(spark, root), f"{base}/sentences", reuse=False)
    asked = search.query_words(read_table(spark, root, "probe_sentences"))
    matches = files.stage_parquet(spark, search.word_matches(sentences, asked), f"{base}/matches", reuse=False)
    weighed = files.stage_parquet(spark, search.weigh(sentences, matches), f"{base}/weighed", reuse=False)
    wanted = files.stage_parquet(spark, search.leading_words(asked, weighed, 10), f"{base}/words", reuse=False)
    return search.best_matches(sentences, wanted, weighed, 10)


def backtest_model_by_day(spark: SparkSession, root: str) -> DataFrame:
    """How well the word-position model of all earlier days predicts each day's new lines."""
    base = work_dir(spark, "backtest")
    dated = files.stage_parquet(spark, backtest.dated_lines(read_table(spark, root, "corpus_lines")), f"{base}/lines", reuse=False)
    history = files.stage_parquet(spark, backtest.daily_history(dated), f"{base}/history", reuse=False)
    return backtest.backtest(dated, history)


def score_sentences_job(spark: SparkSession, root: str) -> DataFrame:
    """Whole scoring job; outputs go to a fresh work folder."""
    return ranking.score_sentences(spark, _records(spark, root), work_dir(spark, "score_sentences"))


def inverted_index(spark: SparkSession, root: str) -> DataFrame:
    """``(word, postings)``; the index is also written in its text form."""
    index = index_ops.inverted_index(sent_ops.tokenize(_sentences(spark, root)))
    path = work_dir(spark, "inverted_index")
    stored = files.stage_parquet(spark, index, path + "/table", reuse=False)
    index_ops.write_index(stored, path + "/text")
    return stored


def explode_postings(spark: SparkSession, root: str) -> DataFrame:
    """Word occurrences read back from the written text index (stored in blocks)."""
    index = index_ops.index_blocks(sent_ops.tokenize(_sentences(spark, root)))
    path = work_dir(spark, "inverted_index_text")
    index_ops.write_index(index, path)
    return index_ops.read_index(spark, path)


def index_posting_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(word, n_postings, n_sentences)`` per indexed word."""
    summary = index_ops.posting_counts(index_ops.word_uses(_sentences(spark, root)))
    return summary.select("word", "n_postings", "n_sentences")


def lookup_probe_word_postings(spark: SparkSession, root: str) -> DataFrame:
    """Index summary ``(word, n_postings, first_sid)`` of the words used by probes.

    The corpus is first cut down to the probes' words, so only their postings
    are aggregated.
    """
    probes = read_table(spark, root, "probe_sentences")
    uses = index_ops.tokens_of_words(index_ops.word_uses(_sentences(spark, root)), probes)
    return index_ops.posting_counts(uses).select("word", "n_postings", "first_sid")


def _probe_factors(model: DataFrame, probes: DataFrame) -> DataFrame:
    """Per probe: word count, unseen (word, pos) count, log score sum and factors.

    The model is first cut down to the probes' (word, pos) pairs with a
    semi-join whose small side can be broadcast, so the model is not shuffled.
    """
    tokens = sent_ops.tokenize(probes.where(F.col("text").isNotNull()), "probe_id")
    wanted = model.select("word", "pos", "prob").join(tokens.select("word", "pos").distinct(), ["word", "pos"], "left_semi")
    joined = tokens.join(wanted, ["word", "pos"], "left")
    return joined.groupBy("probe_id").agg(
        F.count(F.lit(1)).alias("n_tokens"),
        F.count_if(F.col("prob").isNull()).cast("long").alias("n_unseen"),
        F.sum(F.floor(F.log10("prob") * F.lit(1e9) + F.lit(0.5)).cast("long")).alias("_ls"),
        F.collect_list("prob").alias("factors"),
    )


def probe_log10(model: DataFrame, probes: DataFrame) -> DataFrame:
    """``(probe_id, n_tokens, n_unseen, log10_probability)``; null if a pair is unseen."""
    from tessera.functions.exact import log10_product_col

    per_probe = _probe_factors(model, probes)
    return per_probe.select(
        "probe_id", "n_tokens", "n_unseen",
        F.when(F.col("n_unseen") == 0, log10_product_col(F.col("factors"))).alias("log10_probability"),
    )


def probe_log10_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Base-10 log of each probe's exact probability under the numbered corpus's model."""
    return probe_log10(_corpus(spark, root).model, read_table(spark, root, "probe_sentences"))


def score_probes(model: DataFrame, probes: DataFrame) -> DataFrame:
    """Score new sentences ``(probe_id, text)`` against a word-position model.

    A probe with a (word, pos) the model lacks gets ``n_unseen`` > 0, a null
    log score and probability '0'.
    """
    per_probe = _probe_factors(model, probes)
    seen = F.col("n_unseen") == 0
    return per_probe.select(
        "probe_id",
        "n_tokens",
        F.col("n_unseen").cast("long").alias("n_unseen"),
        F.when(seen, F.col("_ls").cast("long")).alias("log_score"),
        F.when(seen, exact_product_col(F.col("factors"))).otherwise(F.lit("0")).alias("probability"),
    )


def score_probe_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Probe sentences scored against the numbered corpus's model."""
    return score_probes(_corpus(spark, root).model, read_table(spark, root, "probe_sentences"))


def read_corpus_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw lines ``(file_path, line_no, text, first_landed_at)``."""
    return ranking.distinct_corpus_lines(read_table(spark, root, "corpus_lines"))


def number_corpus_lines(spark: SparkSession, root: str) -> DataFrame:
    """Dense sids in file order; the numbered corpus is written as text."""
    lines = read_table(spark, root, "corpus_lines")
    return ranking.number_corpus_job(spark, lines, work_dir(spark, "numbered_corpus"))


def rank_corpus_lines(spark: SparkSession, root: str) -> DataFrame:
    """Number the raw corpus, then report its three most probable lines."""
    lines = read_table(spark, root, "corpus_lines")
    return ranking.rank_corpus_lines(spark, lines, work_dir(spark, "rank_corpus_lines"), 3)


def merge_new_lines_into_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts stored for the lines landed before 2026-04-15 UTC, then updated with the later ones."""
    lines = read_table(spark, root, "corpus_lines")
    state = work_dir(spark, "line_counts")
    ranking.count_new_lines(spark, lines.where(F.col("landed_at") < F.to_timestamp(F.lit("2026-04-15 00:00:00+00:00"))), state)
    return ranking.count_new_lines(spark, lines, state)


# Reference SQL (DuckDB dialect) for the queries whose result plain SQL can
# state; the input tables are views named after them. Used by the tests.

_SENTENCES_CTE = """
split AS (
  SELECT file_path, line_no, record,
    CASE WHEN strpos(record, chr(9)) > 0 THEN substr(record, 1, strpos(record, chr(9)) - 1) ELSE record END AS key,
    CASE WHEN strpos(record, chr(9)) > 0 THEN substr(record, strpos(record, chr(9)) + 1) ELSE '' END AS text
  FROM sentence_records
),
valid AS (SELECT *, CAST(key AS BIGINT) AS sid FROM split WHERE regexp_full_match(key, '[+-]?[0-9]{1,18}')),
sentences AS (SELECT sid, min(text) AS text FROM valid GROUP BY sid HAVING min(text) = max(text)),
words AS (SELECT sid, regexp_extract_all(text, '[^ \\t\\n\\r\\f]+') AS w FROM sentences),
tokens AS (SELECT sid, CAST(unnest(range(0, len(w))) AS INTEGER) AS pos, unnest(w) AS word FROM words),
counts AS (SELECT word, pos, count(*) AS n_word FROM tokens GROUP BY word, pos),
totals AS (SELECT pos, count(*) AS n_sentences FROM tokens GROUP BY pos),
model AS (
  SELECT c.word, c.pos, c.n_word, t.n_sentences,
         CAST(CAST(c.n_word AS FLOAT) / CAST(t.n_sentences AS FLOAT) AS DOUBLE) AS prob
  FROM counts c JOIN totals t USING (pos)
),
scored AS (SELECT t.sid, t.pos, t.word, m.prob FROM tokens t JOIN model m USING (word, pos)),
log_scores AS (
  SELECT w.sid, array_to_string(w.w, ' ') AS sentence, CAST(len(w.w) AS BIGINT) AS n_tokens, s.log_score
  FROM words w JOIN (
    SELECT sid, CAST(sum(CAST(floor(log10(prob) * 1e9 + 0.5) AS BIGINT)) AS BIGINT) AS log_score
    FROM scored GROUP BY sid
  ) s USING (sid)
)
"""

PARSE_SENTENCE_RECORDS_SQL = "WITH" + _SENTENCES_CTE + "SELECT sid, text FROM sentences"

TOKENIZE_SENTENCES_SQL = "WITH" + _SENTENCES_CTE + "SELECT sid, pos, word FROM tokens"

REBUILD_SENTENCES_SQL = (
    "WITH" + _SENTENCES_CTE
    + "SELECT sid, array_to_string(w, ' ') AS sentence, CAST(len(w) AS BIGINT) AS n_tokens FROM words WHERE len(w) > 0"
)

POSITION_SENTENCE_COUNTS_SQL = "WITH" + _SENTENCES_CTE + "SELECT pos, n_sentences FROM totals"

WORD_POSITION_COUNTS_SQL = "WITH" + _SENTENCES_CTE + "SELECT word, pos, n_word FROM counts"

WORD_POSITION_PROBABILITIES_SQL = "WITH" + _SENTENCES_CTE + "SELECT word, pos, n_word, n_sentences, prob FROM model"

SCORE_TOKENS_SQL = "WITH" + _SENTENCES_CTE + "SELECT sid, pos, word, prob FROM scored"

SENTENCE_LOG_SCORES_SQL = "WITH" + _SENTENCES_CTE + "SELECT sid, sentence, n_tokens, log_score FROM log_scores"

TOP_SENTENCES_BY_LOG_SCORE_SQL = (
    "WITH" + _SENTENCES_CTE
    + """SELECT CAST(row_number() OVER (ORDER BY log_score DESC, sid) AS INTEGER) AS rank,
       sid, sentence, n_tokens, log_score
FROM log_scores ORDER BY log_score DESC, sid LIMIT 3"""
)

INDEX_POSTING_COUNTS_SQL = (
    "WITH" + _SENTENCES_CTE
    + "SELECT word, count(*) AS n_postings, count(DISTINCT sid) AS n_sentences FROM tokens GROUP BY word"
)

LOOKUP_PROBE_WORD_POSTINGS_SQL = (
    "WITH" + _SENTENCES_CTE
    + """, probe_words AS (
  SELECT DISTINCT unnest(regexp_extract_all(text, '[^ \\t\\n\\r\\f]+')) AS word FROM probe_sentences WHERE text IS NOT NULL
)
SELECT t.word, count(*) AS n_postings, min(t.sid) AS first_sid
FROM tokens t JOIN probe_words p USING (word) GROUP BY t.word"""
)

_LINE_STATUS_CTE = """,
lines AS (SELECT DISTINCT ON (file_path, line_no) * FROM split),
conflicts AS (SELECT sid FROM valid GROUP BY sid HAVING min(text) <> max(text)),
status AS (
  SELECT l.file_path, l.line_no, l.record,
    CASE WHEN NOT regexp_full_match(l.key, '[+-]?[0-9]{1,18}') THEN 'bad_key'
         WHEN TRY_CAST(l.key AS BIGINT) IN (SELECT sid FROM conflicts) THEN 'conflicting_sid'
         ELSE 'kept' END AS status
  FROM lines l
)
"""

QUARANTINE_SENTENCE_RECORDS_SQL = (
    "WITH" + _SENTENCES_CTE + _LINE_STATUS_CTE
    + "SELECT file_path, line_no, record, status AS reason FROM status WHERE status <> 'kept'"
)

SENTENCE_REJECT_COUNTS_SQL = (
    "WITH" + _SENTENCES_CTE + _LINE_STATUS_CTE
    + """SELECT s.status, CAST(coalesce(c.n, 0) AS BIGINT) AS n_lines
FROM (VALUES ('kept', 0), ('bad_key', 1), ('conflicting_sid', 2)) s(status, o)
LEFT JOIN (SELECT status, count(*) AS n FROM status GROUP BY status) c USING (status)
ORDER BY s.o"""
)

READ_CORPUS_LINES_SQL = """
SELECT file_path, line_no, coalesce(max(text), '') AS text, min(landed_at) AS first_landed_at
FROM corpus_lines GROUP BY file_path, line_no
"""

NUMBER_CORPUS_LINES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY file_path, line_no) - 1 AS BIGINT) AS sid, file_path, line_no, text
FROM (SELECT file_path, line_no, coalesce(max(text), '') AS text FROM corpus_lines GROUP BY file_path, line_no)
"""

_DISTINCT_LINES = """
distinct_lines AS (
  SELECT file_path, line_no, coalesce(max(text), '') AS text, min(landed_at) AS first_landed_at
  FROM corpus_lines GROUP BY file_path, line_no
),
line_words AS (SELECT file_path, line_no, regexp_extract_all(text, '[^ \\t\\n\\r\\f]+') AS w FROM distinct_lines),
line_tokens AS (
  SELECT file_path, line_no, CAST(unnest(range(0, len(w))) AS INTEGER) AS pos, unnest(w) AS word FROM line_words
),
line_counts AS (SELECT word, pos, count(*) AS n_word FROM line_tokens GROUP BY word, pos),
line_totals AS (SELECT pos, count(*) AS n_sentences FROM line_tokens GROUP BY pos)
"""

MERGE_NEW_LINES_INTO_COUNTS_SQL = (
    "WITH" + _DISTINCT_LINES
    + """SELECT c.word, c.pos, c.n_word, t.n_sentences,
       CAST(CAST(c.n_word AS FLOAT) / CAST(t.n_sentences AS FLOAT) AS DOUBLE) AS prob
FROM line_counts c JOIN line_totals t USING (pos)"""
)

INVERTED_INDEX_SQL = (
    "WITH" + _SENTENCES_CTE
    + "SELECT word, list({'sid': sid, 'pos': pos} ORDER BY sid, pos) AS postings FROM tokens GROUP BY word"
)

EXPLODE_POSTINGS_SQL = TOKENIZE_SENTENCES_SQL

FIND_COLLOCATIONS_SQL = (
    "WITH" + _SENTENCES_CTE
    + """, pairs AS (
  SELECT a.word AS first_word, b.word AS second_word, count(*) AS n_pair
  FROM tokens a JOIN tokens b ON a.sid = b.sid AND b.pos = a.pos + 1 GROUP BY ALL
),
sizes AS (
  SELECT *, CAST(sum(n_pair) OVER (PARTITION BY first_word) AS DOUBLE) AS r,
         CAST(sum(n_pair) OVER (PARTITION BY second_word) AS DOUBLE) AS c, CAST(sum(n_pair) OVER () AS DOUBLE) AS n
  FROM pairs
),
groups AS (
  SELECT first_word, second_word, n_pair, unnest([
    {'o': n_pair, 'e': r * c / n}, {'o': r - n_pair, 'e': r * (n - c) / n},
    {'o': c - n_pair, 'e': (n - r) * c / n}, {'o': n - r - c + n_pair, 'e': (n - r) * (n - c) / n}]) AS g
  FROM sizes WHERE n_pair > r * c / n
),
ratios AS (
  SELECT first_word, second_word, n_pair,
         CAST(round(2 * sum(CASE WHEN g.o > 0 THEN g.o * ln(g.o / g.e) ELSE 0 END)) AS BIGINT) AS score
  FROM groups GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, first_word, second_word) AS INTEGER) AS rank, first_word, second_word, n_pair, score
FROM ratios ORDER BY rank LIMIT 100"""
)

SEARCH_CORPUS_BY_RELEVANCE_SQL = (
    "WITH" + _SENTENCES_CTE
    + """, sizes AS (SELECT sid, len(w) AS l, array_to_string(w, ' ') AS sentence FROM words WHERE len(w) > 0),
corpus AS (SELECT count(*) AS n, avg(l) AS a FROM sizes),
found AS (SELECT sid, word, count(*) AS tf FROM tokens GROUP BY sid, word),
spread AS (SELECT word, count(*) AS df FROM found GROUP BY word),
asked AS (SELECT DISTINCT probe_id, unnest(regexp_extract_all(text, '[^ \\t\\n\\r\\f]+')) AS word FROM probe_sentences),
scores AS (
  SELECT probe_id, sid, CAST(sum(CAST(round(
    1000000 * ln(1 + (n - df + 0.5::DOUBLE) / (df + 0.5::DOUBLE)) * 2.2::DOUBLE * tf / (tf + 0.3::DOUBLE + 0.9::DOUBLE * l / a)) AS BIGINT)) AS BIGINT) AS score
  FROM asked JOIN found USING (word) JOIN spread USING (word) JOIN sizes USING (sid), corpus GROUP BY probe_id, sid
)
SELECT probe_id, CAST(row_number() OVER (PARTITION BY probe_id ORDER BY score DESC, sid) AS INTEGER) AS rank, sid, sentence, score
FROM scores JOIN sizes USING (sid) QUALIFY rank <= 10"""
)

BACKTEST_MODEL_BY_DAY_SQL = """
WITH firsts AS (
  SELECT DISTINCT ON (file_path, line_no) file_path, line_no, CAST(landed_at AS DATE) AS day,
         regexp_extract_all(text, '[^ \\t\\n\\r\\f]+') AS w
  FROM corpus_lines WHERE text IS NOT NULL ORDER BY file_path, line_no, landed_at, text
),
tokens AS (SELECT file_path, line_no, day, unnest(range(len(w))) AS pos, unnest(w) AS word FROM firsts),
days AS (SELECT DISTINCT day FROM tokens),
known AS (SELECT d.day, word, pos, count(*) AS n FROM days d JOIN tokens t ON t.day < d.day GROUP BY ALL),
sizes AS (SELECT day, pos, sum(n) AS n FROM known GROUP BY ALL),
scored AS (
  SELECT t.*, log10(CAST(CAST(k.n AS FLOAT) / CAST(s.n AS FLOAT) AS DOUBLE)) AS score
  FROM tokens t LEFT JOIN known k USING (day, word, pos) LEFT JOIN sizes s USING (day, pos)
),
by_line AS (
  SELECT day, file_path, line_no, count(*) AS n, count(*) - count(score) AS unseen, sum(score) AS total FROM scored GROUP BY ALL
)
SELECT day, count(*) AS n_lines, CAST(sum(n) AS BIGINT) AS n_words, CAST(sum(unseen) AS BIGINT) AS n_unseen,
       count(*) FILTER (WHERE unseen = 0) AS n_possible, sum(total) / nullif(sum(n - unseen), 0) AS mean_log10
FROM by_line GROUP BY day
"""

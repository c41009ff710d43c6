"""Plan shapes that matter at scale: pruning, pushdown, no global sort, one UDF."""

from pathlib import Path

from tessera.plans import text_queries
from tessera.sources.tables import read_table

from .conftest import data_root


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_has_no_global_sort(spark):
    from tessera.operators import scoring

    root = data_root() + "/sf0.001"
    scores = text_queries._corpus(spark, root).scores.drop("factors")
    plan = _plan(scoring.top_k_by_log_score(scores, 3))
    assert "TakeOrderedAndProject(limit=3" in plan
    # The rank window runs above the top-k, over three rows.
    assert plan.index("Window") < plan.index("TakeOrderedAndProject")


def test_scan_reads_only_needed_columns(spark):
    root = data_root() + "/sf0.001"
    df = read_table(spark, root, "corpus_lines").select("file_path").where("line_no > 5")
    plan = _plan(df)
    assert "ReadSchema: struct<file_path:string,line_no:bigint>" in plan
    assert "PushedFilters: [IsNotNull(line_no), GreaterThan(line_no,5)]" in plan


def test_model_runs_without_python(spark):
    root = data_root() + "/sf0.001"
    plan = _plan(text_queries.score_tokens(spark, root))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_numbering_window_sees_only_partition_counts(spark):
    from pyspark.sql import functions as F

    from tessera.operators.numbering import number_in_order

    df = spark.range(1000).select(F.col("id").alias("k"), (F.col("id") % 7).alias("g"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = number_in_order(df, ["g", "k"], "n", partitions=4)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    lines = plan.splitlines()
    single = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    # One single-task step, and its input is the per-partition row counts.
    assert len(single) == 1 and "HashAggregate(keys=[_pid" in lines[single[0] + 1]
    assert "BroadcastHashJoin" in plan


def test_log_scores_carry_no_factor_lists(spark):
    root = data_root() + "/sf0.001"
    plan = _plan(text_queries.sentence_log_scores(spark, root))
    assert "collect_list" not in plan and "Python" not in plan


def test_numbered_lines_are_written_without_another_sort(spark, tmp_dir):
    from tessera.plans import ranking
    from tessera.sources.tables import SCHEMAS

    rows = [(f"f{i % 7}", i, f"line {i}", None) for i in range(90, 0, -1)]
    lines = spark.createDataFrame(rows, SCHEMAS["corpus_lines"])
    assert "rangepartitioning" not in _plan(ranking.numbered_lines(ranking.number_corpus_lines(lines)))
    ranking.number_corpus_job(spark, lines, f"{tmp_dir}/numbered")
    written = [line for f in sorted(Path(tmp_dir, "numbered").glob("part-*")) for line in f.read_text().splitlines()]
    assert written == [f"{sid}\tline {i}" for sid, (_, i) in enumerate(sorted((f, i) for f, i, *_ in rows))]

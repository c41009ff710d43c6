"""Jobs run again in the same folders answer for their new input and arguments."""

from tessera.plans import ranking


def _write(spark, folder, sentences):
    spark.createDataFrame([(f"{i}\t{s}",) for i, s in enumerate(sentences)], "value string").write.mode("overwrite").text(folder)


def test_ranking_follows_changed_k_and_input(spark, tmp_dir):
    source, report = tmp_dir + "/in", tmp_dir + "/report"
    _write(spark, source, ["a b", "a c", "a b c d", "b"])
    assert ranking.rank_numbered_sentences(spark, source, report, k=1).count() == 1
    assert ranking.rank_numbered_sentences(spark, source, report, k=3).count() == 3
    _write(spark, source, ["new words"])
    assert [r["sentence"] for r in ranking.rank_numbered_sentences(spark, source, report, k=3).collect()] == ["new words"]


def test_scoring_follows_changed_records(spark, tmp_dir):
    for sentences in (["a b", "a c"], ["other"]):
        _write(spark, tmp_dir + "/in", sentences)
        records = ranking.read_numbered_records(spark, tmp_dir + "/in")
        scored = ranking.score_sentences(spark, records, tmp_dir + "/out").collect()
        assert sorted(r["sentence"] for r in scored) == sentences

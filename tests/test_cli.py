"""The command-line runner."""

from pairvote.__main__ import jobs, run


def test_every_job_module_is_listed():
    names = jobs()
    assert {"top_left_items", "item_win_record", "pagerank_on_wins", "dedup_vote_log", "select_all"} <= set(names)
    assert "pick_list_item" not in names and len(names) > 70


def test_run_writes_a_job(spark, sf_small, tmp_path):
    out = str(tmp_path / "top")
    assert run(spark, ["top_left_items", sf_small, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10
    assert run(spark, ["no_such_job", sf_small]) == 2
    assert run(spark, ["--list"]) == 0

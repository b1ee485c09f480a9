from pyspark.sql import functions as F

from pairvote.operators import reports as R


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_total_and_sides(golden):
    assert rows(R.total_votes(golden)) == [(10,)]
    assert sorted(rows(R.votes_by_side(golden))) == [("left", 6), ("right", 4)]


def test_top_items_tie_break(golden):
    assert rows(R.top_left_items(golden, 2)) == [("a", 5), ("b", 2)]
    assert rows(R.top_right_items(golden, 2)) == [("a", 3), ("b", 3)]


def test_beaten_lists(golden):
    assert rows(R.beaten_from_left(golden, "a")) == [("a", "c", "left"), ("a", "b", "left"), ("a", "B", "left")]
    assert rows(R.beaten_from_right(golden, "a")) == [("b", "a", "right"), ("B", "a", "right")]
    assert rows(R.beaten_from_left(golden, "missing")) == []
    assert rows(R.beaten_from_left(golden, None)) == []


def test_head_to_head(golden):
    assert rows(R.head_to_head(golden, ["a", "b"], ["a", "b"])) == [
        ("b", "a", "right"),
        ("a", "b", "left"),
        ("a", "b", "right"),
    ]
    assert rows(R.head_to_head(golden, [], ["a"])) == []


def test_head_to_head_top_k_equals_lists(golden):
    left = [r[0] for r in R.top_left_items(golden, 2).collect()]
    right = [r[0] for r in R.top_right_items(golden, 2).collect()]
    assert rows(R.head_to_head_top_k(golden, 2)) == rows(R.head_to_head(golden, left, right))


def test_beaten_by_leader(golden):
    # rank 1 on the left is "a"
    assert rows(R.beaten_by_leader(golden, "left", 1)) == rows(R.beaten_from_left(golden, "a"))
    assert rows(R.beaten_by_leader(golden, "left", 99)) == []


def test_mirror_law(golden):
    mirrored = golden.select(F.col("rid").alias("lid"), F.col("lid").alias("rid"), "voted")
    assert rows(R.top_right_items(mirrored, 3)) == rows(R.top_left_items(golden, 3))


def test_sides_sum_to_the_total(golden):
    assert sum(r["count"] for r in R.votes_by_side(golden).collect()) == R.total_votes(golden).first()[0]


def test_mirror_law_for_beaten_lists(golden):
    mirrored = golden.select(
        F.col("rid").alias("lid"),
        F.col("lid").alias("rid"),
        F.when(F.col("voted") == "left", "right").when(F.col("voted") == "right", "left").alias("voted"),
    )
    left = [(lid, rid) for lid, rid, _ in rows(R.beaten_from_left(golden, "a"))]
    right = [(rid, lid) for lid, rid, _ in rows(R.beaten_from_right(mirrored, "a"))]
    assert left == right


def test_doubling_doubles_counts(golden):
    doubled = golden.unionAll(golden)
    assert rows(R.total_votes(doubled)) == [(20,)]
    assert rows(R.beaten_from_left(doubled, "a")) == rows(R.beaten_from_left(golden, "a"))


def test_null_ids_form_a_group_and_sort_first(spark):
    # Votes with missing ids and sides, made up for the test.
    votes = spark.createDataFrame(
        [(None, "x", "left"), (None, "y", None), ("b", "x", "left"), ("b", None, "right"), ("a", "x", None)],
        "lid string, rid string, voted string",
    )
    assert rows(R.top_left_items(votes, 3)) == [(None, 2), ("b", 2), ("a", 1)]
    assert sorted(rows(R.votes_by_side(votes)), key=str) == sorted(
        [("left", 2), ("right", 1), (None, 2)], key=str
    )
    # NULL never equals an id, and a NULL side never counts as a win.
    assert rows(R.beaten_from_left(votes, "b")) == [("b", "x", "left")]
    assert rows(R.head_to_head(votes, ["b", None], ["x", None])) == [("b", "x", "left")]


def test_empty_log(spark):
    empty = spark.createDataFrame([], "lid string, rid string, voted string")
    assert rows(R.total_votes(empty)) == [(0,)]
    assert rows(R.top_left_items(empty)) == []
    assert rows(R.head_to_head_top_k(empty)) == []
    assert rows(R.beaten_by_leaders(empty)) == []


def test_head_to_head_by_list(spark, golden):
    lists = spark.createDataFrame(
        [("x", "left", 1, "a"), ("x", "right", 1, "b"), ("x", "right", 2, None), ("y", "left", 1, "a")],
        "list_name string, side string, position int, item_id string",
    )
    assert rows(R.head_to_head_by_list(golden, lists)) == [("x", "a", "b", "left"), ("x", "a", "b", "right")]

import os

from pyspark.sql import functions as F

from labelflow.operators import cube
from labelflow.operators.uncertainty import append_round, read_pool, select_uncertain
from labelflow.plans.reviews import stack_polarity_files


def test_sources_are_stacked_and_numbered_across_part_files(spark, scratch):
    os.makedirs(f"{scratch}/pos")
    lines = {"part-00002-a.txt": "c\rd", "part-00010-a.txt": 'e "\r\n\r\n', "part-00001-b.txt": "\ta \n\u00e9\n"}
    for name, text in lines.items():
        with open(f"{scratch}/pos/{name}", "w", newline="", encoding="utf-8") as file:
            file.write(text)
    with open(f"{scratch}/neg.txt", "w", encoding="utf-8") as file:
        file.write("".join(f"line {i}\n" for i in range(5000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")  # Many splits of one file.
    try:
        rows = stack_polarity_files(spark, f"{scratch}/neg.txt", f"{scratch}/pos").orderBy("doc_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [("neg", f"line {i}", -1) for i in range(5000)]
    expected += [("pos", text, 1) for text in ["\ta ", "\u00e9", "c", "d", 'e "', ""]]
    assert [tuple(r) for r in rows] == [(i + 1, *row) for i, row in enumerate(expected)]


CELL = "doc_id long, k int, topic int, theta double, run_tag string"


def test_topic_table_merge(spark, scratch):
    old = spark.createDataFrame(
        [(1, 50, 2, 0.3, "run-a"), (1, 50, 2, 0.4, "run-b"), (2, 50, 3, None, "run-a"), (9, 50, 1, 0.2, "run-a")],
        CELL).withColumn("updated_at", F.to_timestamp(F.lit("2026-02-01 00:00:00")))
    new = spark.createDataFrame([(1, 50, 2, 1.0, "fixed"), (2, 50, 3, 1.0, "fixed"), (3, 50, 4, 1.0, "fixed")], CELL)

    def rows(table):
        return sorted((r["doc_id"], r["topic"], r["theta"], r["run_tag"]) for r in table.collect())

    once = cube.merge(old, new, f"{scratch}/once")
    assert once.columns == old.columns
    assert rows(once) == [(1, 2, 1.0, "fixed"), (1, 2, 1.0, "fixed"), (2, 3, 1.0, "fixed"), (3, 4, 1.0, "fixed"),
                          (9, 1, 0.2, "run-a")]
    twice = cube.merge(once, new, f"{scratch}/twice")
    assert rows(twice) == rows(once)
    stamps = {r["doc_id"]: r["updated_at"].year for r in twice.collect()}
    assert stamps[9] == 2026 and all(stamps[i] is not None for i in (1, 2, 3))


def test_cube_rollup_counts_documents_once(spark):
    cells = spark.createDataFrame(
        [(1, 5, 1, 0.5, "2026-01-01"), (1, 5, 1, 0.7, "2026-01-02"), (1, 5, 1, 0.6, "2026-01-02"), (1, 5, 2, 0.25, "2026-01-01"),
         (2, 5, 1, 0.5, "2026-01-01"), (2, 5, 1, float("nan"), "2026-01-02"), (2, 5, 3, 0.5, "2026-01-01"),
         (2, 5, 3, None, "2026-01-01"), (3, 5, 1, 1.0, "2026-01-01"), (3, 5, 1, 1.0, "2026-01-01")],
        "doc_id long, k int, topic int, theta double, updated_at string").withColumn("updated_at", F.to_timestamp("updated_at"))
    sources = spark.createDataFrame([(1, "pos"), (2, "neg")], "doc_id long, source string")
    found = {tuple(r)[1:3]: tuple(r)[3:] for r in cube.roll_up(cube.latest_cells(cells), sources).collect()}
    assert found == {
        ("pos", 1): (1, 0.7), ("pos", 2): (1, 0.25), ("neg", 3): (1, 0.5), ("unknown", 1): (1, 1.0),
        ("pos", 0): (1, 0.95), ("neg", 0): (1, 0.5), ("unknown", 0): (1, 1.0),
        ("all", 1): (2, 1.7), ("all", 2): (1, 0.25), ("all", 3): (1, 0.5), ("all", 0): (3, 2.45)}


def test_uncertainty_pool_keeps_repeats(spark, scratch):
    scored = spark.createDataFrame([(i, s) for i, s in enumerate([-1.0, -0.5, 0.0, 1.0])], "record_id long, score double")
    pool = f"{scratch}/pool"
    append_round(pool, select_uncertain(scored, 1.0), 1)
    append_round(pool, select_uncertain(scored, 1.0), 2)
    got = sorted((r["round"], r["score"]) for r in read_pool(spark, pool).collect())
    assert got == [(1, -0.5), (1, 0.0), (2, -0.5), (2, 0.0)]


def test_label_queue_takes_smallest_margins(spark):
    from labelflow.operators.uncertainty import closest_to_boundary

    scores = [(i, s) for i, s in enumerate([3.0, -0.2, 0.2, 5.0, None, -1.5, 0.05, 0.2])]
    scored = spark.createDataFrame(scores, "record_id long, score double")
    # Made-up raw records keyed like the scored rows.
    raw = spark.createDataFrame([(i, f"SC{i:04d}") for i in range(8)], "record_id long, school string")
    got = [(r["rank"], r["record_id"], r["school"]) for r in closest_to_boundary(scored, raw, 4).collect()]
    assert got == [(1, 6, "SC0006"), (2, 1, "SC0001"), (3, 2, "SC0002"), (4, 7, "SC0007")]

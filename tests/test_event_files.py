"""Event files: one event each, named by the file; broken ones are set aside."""

import os

from tidegraph.streaming.event_files import file_events, ingest_event_files, quarantined_files


def put(folder, name, content):
    with open(os.path.join(folder, name), "w") as f:
        f.write(content)


def test_broken_files_are_quarantined_and_never_stop_the_stream(spark, workdir):
    folder, out = os.path.join(workdir, "in"), os.path.join(workdir, "out")
    os.makedirs(folder)
    put(folder, "event_a1.json", '{"user_a": 1, "user_b": 2}')
    put(folder, "event_a2.json", '{\n  "user_b": 2,\n  "user_a": 1\n}\n')
    put(folder, "event_a3.json", '{"user_a": 5, "user_b": 5}')
    put(folder, "event_b0.json", "")
    broken = {"event_b1.json": '{"user_a": 1, "user_b": ', "event_b2.json": "[]", "event_b3.json": '{"user_a": 7}', "event_b4.json": "not json",
              "event_b5.json": '{"user_a": 3, "user_b": null}', "event_b6.json": '{"user_a": 3, "user_b": 12'}
    for name, content in broken.items():
        put(folder, name, content)
    put(folder, "event_c1.json.part", '{"user_a": 8, "user_b": 9}')  # still being written
    ingest_event_files(spark, folder, out, max_files_per_trigger=2)
    want = [("a1", 1, 2), ("a2", 1, 2), ("a3", 5, 5)]
    assert sorted(map(tuple, file_events(spark, out).collect())) == want
    assert {r["file_name"]: r["content"] for r in quarantined_files(spark, out).collect()} == broken
    os.rename(os.path.join(folder, "event_c1.json.part"), os.path.join(folder, "event_c1.json"))
    ingest_event_files(spark, folder, out)  # after a restart only the new file is read
    assert sorted(map(tuple, file_events(spark, out).collect())) == [*want, ("c1", 8, 9)]
    assert quarantined_files(spark, out).count() == len(broken)


def test_many_small_files_are_read_by_few_tasks(spark, workdir):
    folder, out = os.path.join(workdir, "in"), os.path.join(workdir, "out")
    os.makedirs(folder)
    tasks = 2 * spark.sparkContext.defaultParallelism
    for i in range(3 * tasks):
        put(folder, f"event_{i}.json", f'{{"user_a": {i}, "user_b": 1}}')
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4MB")  # what opening a file counts for, so each file fills a partition
    try:
        ingest_event_files(spark, folder, out)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    parts = [name for _, _, names in os.walk(os.path.join(out, "events")) for name in names if name.endswith(".parquet")]
    assert file_events(spark, out).count() == 3 * tasks
    assert len(parts) <= tasks

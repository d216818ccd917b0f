import time

from chainframe.llm.text import stored


def shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in (str(files.apply(i)) for i in range(files.size())) if name.endswith(".data")}


def test_stored_tables_leave_no_shuffle_files(spark):
    before = shuffle_files(spark)
    rows = stored(spark.range(10_000).repartition(4, "id"), "spread")
    deadline = time.monotonic() + 20
    while shuffle_files(spark) - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert shuffle_files(spark) <= before
    assert rows.count() == 10_000

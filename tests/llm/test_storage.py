import time

from tripyard.llm.storage import stored


def test_what_was_shuffled_for_a_stored_table_takes_no_more_disk(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        files = disk.getAllFiles()
        names = (files.apply(i).getName() for i in range(files.size()))
        return {n for n in names if n.startswith("shuffle_") and n.endswith(".data")}

    before = shuffled()
    rows = stored(spark.range(100_000).selectExpr("id % 50000 as key").groupBy("key").count(), "counts")
    until = time.time() + 20
    while shuffled() - before and time.time() < until:
        time.sleep(0.2)
    assert not shuffled() - before
    assert rows.count() == 50_000

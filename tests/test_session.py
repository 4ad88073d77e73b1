import threading
import time

from gridlens.session import materialize, run_folder, workspace


def test_concurrent_callers_share_one_build(spark):
    calls = []

    def build(path):
        calls.append(path)
        time.sleep(0.5)
        spark.range(3).write.mode("overwrite").parquet(path)

    out = []
    threads = [threading.Thread(target=lambda: out.append(materialize(spark, "shared/one", build)))
               for _ in range(4)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    assert len(calls) == 1 and len(set(out)) == 1
    assert spark.read.parquet(out[0]).count() == 3
    assert materialize(spark, "shared/one", build) == out[0] and len(calls) == 1


def test_outputs_live_below_the_checkpoint_folder(spark):
    folder = workspace(spark)
    assert run_folder(spark, "x", "y").startswith(folder + "/")
    assert spark.sparkContext.getCheckpointDir() is not None

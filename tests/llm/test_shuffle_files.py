"""Looking for repeated passages leaves no shuffle files of its finished steps."""

from __future__ import annotations

import time

from rentlens.llm.repeated_text import repeated_spans


def _shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}


def test_finished_steps_leave_no_shuffle_files(spark):
    passage = "these words are made up and stand in several of the texts, so they are found again "
    docs = spark.createDataFrame([(i, f"text {i} " + passage + str(i)) for i in range(20)], "id long, text string")
    before = _shuffle_files(spark)
    spans = repeated_spans(docs)
    for _ in range(50):  # they are removed a moment later
        if not _shuffle_files(spark) - before:
            break
        time.sleep(0.2)
    assert not _shuffle_files(spark) - before
    assert spans.select("id").distinct().count() == 19

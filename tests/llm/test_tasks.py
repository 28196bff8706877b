import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from arpent.llm.arrays import to_struct_array
from arpent.llm.tasks import make_arrow_udf, map_batches

REPORT_SCHEMA = "pid bigint, peak_mb bigint"


def as_column(rows, work):
    return rows.select(
        make_arrow_udf(rows.sparkSession, work, REPORT_SCHEMA)("id").alias("report")
    ).select("report.*")


def as_batches(rows, work):
    return map_batches(
        rows,
        lambda batch: [pa.RecordBatch.from_struct_array(work(batch["id"]))],
        REPORT_SCHEMA,
    )


@pytest.mark.parametrize("apply", [as_column, as_batches])
@pytest.mark.parametrize(
    "allocate",
    [lambda: np.ones(2**13), lambda: pa.repeat(1.0, 2**13)],
    ids=["numpy", "arrow"],
)
def test_worker_releases_freed_task_memory_to_os(spark, apply, allocate):
    def get_rss_mb(pid):
        return (
            int(Path(f"/proc/{pid}/statm").read_text().split()[1])
            * os.sysconf("SC_PAGE_SIZE")
            // 2**20
        )

    retained_blocks = []

    def allocate_and_report(ids):
        # Allocate 256 MB. Keep a reference to the last block so the heap cannot simply be trimmed from the top.
        blocks = [allocate() for _ in range(4096)]
        retained_blocks.append(blocks[-1])
        return to_struct_array(
            pid=pa.array([os.getpid()]), peak_mb=pa.array([get_rss_mb(os.getpid())])
        )

    [report] = apply(spark.range(1, numPartitions=1), allocate_and_report).collect()
    assert get_rss_mb(report.pid) < report.peak_mb - 192

"""Tests for starting and stopping streaming jobs."""

import time

import pytest
from pyspark.errors import StreamingQueryException

from logtally.streaming import job as life_cycle
from logtally.streaming.job import StreamJob, run_jobs


class OverloadedJob(StreamJob):
    """A job whose batches overrun the trigger interval, so they run back to back."""

    def __init__(self, spark, folder):
        super().__init__(spark, folder, interval=1)
        self.begun, self.finished = [], []

    def source(self):
        return (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )

    def on_batch(self, batch_df, batch_id):
        self.begun.append(batch_id)
        deadline = time.monotonic() + self.interval
        while time.monotonic() < deadline:
            batch_df.count()
        self.finished.append(batch_id)

    def result(self):
        return self.spark.range(len(self.finished))


class FailingJob(OverloadedJob):
    def on_batch(self, batch_df, batch_id):
        raise OSError("crashed")


def test_slow_stop_does_not_interrupt_or_skip_next_batch(spark, folder, monkeypatch):
    monkeypatch.setattr(life_cycle, "_STOP_SECONDS", 0.6)
    job = OverloadedJob(spark, folder)
    job.run(follow=True, until=lambda: len(job.begun) >= 1)
    job.run(follow=True, until=lambda: len(job.begun) >= 3)
    assert job.begun == job.finished == list(range(len(job.begun)))


def test_job_failure_stops_concurrent_jobs(spark, folder):
    with pytest.raises(StreamingQueryException, match="crashed"):
        run_jobs(
            [OverloadedJob(spark, f"{folder}/a"), FailingJob(spark, f"{folder}/b")],
            follow=True,
        )
    assert not spark.streams.active

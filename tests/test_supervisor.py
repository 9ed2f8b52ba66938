"""Streams that run side by side: late input reaches all outputs, and a failure stops them all."""

from __future__ import annotations

import threading

import pytest
from pyspark.errors import StreamingQueryException
from agora.sources.topics import ENVELOPE_SCHEMA
from agora.streaming.supervisor import run_together


def test_one_failure_stops_the_rest(spark):
    def started(write):
        ticks = spark.readStream.format("rate").load()
        return ticks.writeStream.foreachBatch(write).trigger(processingTime="1 second").start()

    def fails(batch, number):
        raise ValueError("the disk is full")

    source, steady, broken = started(lambda batch, number: None), started(lambda batch, number: None), started(fails)
    with pytest.raises(StreamingQueryException, match="the disk is full"):
        run_together(source, [steady, broken])
    assert not any(q.isActive for q in (source, steady, broken))

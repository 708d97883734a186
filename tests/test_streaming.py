"""The fan-out stream over a log landed in several files: restarts, replays and exactly-once stores."""

import json
from datetime import datetime, timedelta

import bruteforce as bf
import pytest
from conftest import bag, rows_of

from feedloom import jobs
from feedloom.sources.log import LOG_SCHEMA, read_log
from feedloom.storage import fresh_dir


def _landed_log(spark, tables_dir):
    """The log written as one file per partition, so the stream sees several micro-batches."""
    path = fresh_dir(spark, "test-log")
    read_log(spark, f"{tables_dir}/person_log.parquet").repartition(4, "partition").write.parquet(path)
    return path


def _expected_people(tables_dir):
    return {(r["partition"], r["offset"], pos)
            for r in rows_of(tables_dir, "person_log") for pos, _ in enumerate(bf.person_elements(r["value"]) or [])}


@pytest.fixture(scope="module")
def split_log(spark, tmp_path_factory):
    """A tables folder whose log is a folder of files. Its messages are made up: people, no people, cut-off text."""
    tables_dir = str(tmp_path_factory.mktemp("tables"))
    person = lambda n, email: {"name": {"first": f"Made-up {n}"}, "email": email, "login": {"uuid": str(n), "username": f"user{n}"}}
    values = [json.dumps({"results": [person(2 * n, "a@example.org"), person(2 * n + 1, None if n == 3 else "b@example.org")]}) for n in range(6)]
    values += ['{"results": []}', '{"results": [{"email": ']
    start = datetime(2026, 5, 1)
    times = [start - timedelta(hours=n == 5) for n in range(len(values))]
    rows = [(None, v.encode(), "person-feed", 0, n, at, 0) for n, (v, at) in enumerate(zip(values, times))]
    spark.createDataFrame(rows, LOG_SCHEMA).repartition(3).write.parquet(f"{tables_dir}/person_log.parquet")
    return tables_dir


def test_stream_archives_a_log_in_several_files(spark, split_log):
    assert bag(jobs.streamed_archive(spark, split_log)) == bag(jobs.raw_archive(spark, split_log))


def test_stream_flattens_a_log_in_several_files(spark, split_log):
    got = bag(jobs.streamed_flat_people(spark, split_log))
    assert got.total() == 12 and got == bag(jobs.flat_people(spark, split_log))


def test_stream_finds_late_messages_of_a_log_in_several_files(spark, split_log):
    assert [r.offset for r in jobs.streamed_late_messages(spark, split_log).collect()] == [5]


def test_stream_sets_aside_from_a_log_in_several_files(spark, split_log):
    got = bag(jobs.streamed_quarantine(spark, split_log))
    assert got.total() == 2 and got == bag(jobs.quarantined_messages(spark, split_log))

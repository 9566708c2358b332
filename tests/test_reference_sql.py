"""Each job against its reference SQL, run by DuckDB over the same tables,
at sf0.01 and on the small table copy with nulls, repeats and repeated keys."""

import os

import pytest

from tests.compare import assert_same_rows, duck_query
from tickstream.operators import analytics as A
from tickstream.operators import summary as S
from tickstream.plans import (
    reference_sql,
    stream_jobs,
)


# Jobs that replay the whole record history through the streaming archive;
# checked at one scale because each writes one CSV file per ten-second batch.
SLOW_CASES = {
    "feed_to_views": (stream_jobs.feed_to_views, reference_sql.FEED_TO_VIEWS_SQL, ["symbol"]),
    "topic_to_archive": (stream_jobs.topic_to_archive, reference_sql.TOPIC_TO_ARCHIVE_SQL, ["symbol", "ts_ms", "price", "volume"]),
    "stream_fanout": (stream_jobs.stream_fanout, reference_sql.STREAM_FANOUT_SQL, ["symbol"]),
    "live_batch_reconcile": (stream_jobs.live_batch_reconcile, reference_sql.LIVE_BATCH_RECONCILE_SQL, ["symbol"]),
}


@pytest.mark.parametrize("name", sorted(SLOW_CASES))
def test_streaming_job_matches_reference_sql(spark, name):
    job, sql, keys = SLOW_CASES[name]
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    assert_same_rows(job(spark, folder).toPandas(), duck_query(sql, folder), keys)

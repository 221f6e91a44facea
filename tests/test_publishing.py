"""Publishing loads, forgetting users, finding one user and gaps in stored files."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import os

import pytest

from eventlake.operators.parse import parse_events
from eventlake.operators.activity import general_activity, with_load_date
from eventlake.operators.shards import missing_stored_hours
from eventlake.plans.forget import forget_users
from eventlake.plans.publish import publish_loads
from eventlake.sinks.lake import land_raw

D1, D2 = dt.date(2022, 4, 1), dt.date(2022, 4, 2)


def _names(base):
    run = base.rsplit("-", 1)[-1]
    return f"pub_facts_{run}", f"pub_counts_{run}"


def test_gaps_are_found_without_reading_large_files(spark, tmp_path):
    for hour in range(24):
        (tmp_path / f"2022-04-01-{hour}.json.gz").write_bytes(gzip.compress(b'{"a":1}\n'))
    (tmp_path / "2022-04-01-3.json.gz").write_bytes(gzip.compress(b""))
    (tmp_path / "2022-04-01-5.json.gz").write_bytes(b"\x1f\x8b" + b"no gzip data " * 1000)  # would fail if it were read
    (tmp_path / "2022-04-01-7.json.gz").unlink()
    assert {r.shard_hour for r in missing_stored_hours(spark, str(tmp_path), D1, D1).collect()} == {3, 7}
    assert missing_stored_hours(spark, str(tmp_path / "none"), D1, D2).count() == 48

import json
import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from docsift.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=8)
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="docsift-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


COLLECTION_SCHEMA = (
    "def_id bigint, coll_name string, opened_at timestamp_ntz, realtime string, analyzer string, "
    "directory string, lock_factory string, fields array<struct<field:string,type:string,sort:string,store:string>>"
)
BATCH_SCHEMA = "batch_id bigint, coll_name string, received_at timestamp_ntz, delete_json string"
ROW_SCHEMA = "batch_id bigint, seq int, doc string"


def write_tables(spark, collections, batches, rows):
    """Write small request tables to a fresh folder laid out like the input tables.

    collections: [(def_id, name, [(field, type, sort, store), ...])]
    batches: [(batch_id, coll_name, 'yyyy-mm-dd hh:mm:ss', delete or None)]
    rows: [(batch_id, seq, dict)]
    """
    import datetime as dt

    folder = tempfile.mkdtemp(prefix="docsift-tables-")
    base = dt.datetime(2026, 1, 1)
    c = [
        (d, n, base + dt.timedelta(minutes=d), "no", None, None, None, [dict(zip(["field", "type", "sort", "store"], f)) for f in fs])
        for d, n, fs in collections
    ]
    spark.createDataFrame(c, COLLECTION_SCHEMA).write.parquet(f"{folder}/collections.parquet")
    b = [(i, n, dt.datetime.fromisoformat(t), d if d is None else json.dumps(d, ensure_ascii=False)) for i, n, t, d in batches]
    spark.createDataFrame(b, BATCH_SCHEMA).write.parquet(f"{folder}/doc_batches.parquet")
    r = [(i, s, json.dumps(doc, ensure_ascii=False)) for i, s, doc in rows]
    spark.createDataFrame(r, ROW_SCHEMA).write.parquet(f"{folder}/doc_rows.parquet")
    return folder

"""Where jobs write: the session's shared checkpoint folder, never a local one on a cluster."""

from __future__ import annotations

import pytest

from ticketflow.plans import storage


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint=None, conf=None):
        self.master = master
        self._checkpoint = checkpoint
        self._conf = _Conf(conf or {})

    def getCheckpointDir(self):
        return self._checkpoint

    def setCheckpointDir(self, path):
        self._checkpoint = path

    def getConf(self):
        return self._conf


class _Session:
    """A stand-in session exposing only what the storage helpers read."""

    def __init__(self, master, checkpoint=None, conf=None):
        self.sparkContext = _Context(master, checkpoint, conf)
        self.conf = _Conf(conf or {})


def test_cluster_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.work_dir(_Session("spark://cluster:7077"))


def test_configured_folder_is_used_on_a_cluster():
    session = _Session("yarn", conf={"spark.checkpoint.dir": "hdfs:///shared/ck"})
    assert storage.work_dir(session) == "hdfs:///shared/ck"
    assert storage.new_folder(session, "x").startswith("hdfs:///shared/ck/x-")


def test_existing_checkpoint_folder_wins():
    session = _Session("spark://cluster:7077", checkpoint="hdfs:///ck/abc")
    assert storage.work_dir(session) == "hdfs:///ck/abc"


def test_local_mode_gets_a_scratch_folder_once():
    session = _Session("local[2]")
    first = storage.work_dir(session)
    assert first and storage.work_dir(session) == first


def test_join_small_broadcasts_only_under_the_limit(spark):
    from ticketflow.plans.joins import estimated_bytes, join_small

    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.createDataFrame([(1, "abc"), (2, None)], "k long, v string")
    assert estimated_bytes(small) == 8 + 3 + 8 + 0
    hinted = join_small(big, small, "k", max_bytes=1 << 20)
    plain = join_small(big, small, "k", max_bytes=1)
    assert "broadcast" in hinted._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in plain._jdf.queryExecution().analyzed().toString().lower()
    assert sorted(hinted.collect()) == sorted(plain.collect())


def test_jobs_that_write_by_partition_accept_empty_tables(spark, sf001, tmp_path):
    from ticketflow.plans import jobs

    for name in ("ticket_sales", "upload_files", "upload_lines"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (jobs.clean_each_upload, jobs.quarantine_invalid_rows, jobs.ingest_csv_uploads):
        found = job(spark, str(tmp_path))
        assert found.count() == 0 and dict(found.dtypes)["upload_id"] == "bigint"


def test_files_with_other_column_orders_are_read_by_their_own_header(spark, tmp_path):
    from ticketflow.sources.csv_files import read_sales_csv

    (tmp_path / "a.csv").write_text("Transaction ID,Price,Departure Station\nt1,5.00,York\n")
    (tmp_path / "b file.csv").write_text("Departure Station,Transaction ID\nLeeds,t2\n")
    rows = read_sales_csv(spark, str(tmp_path)).select("transaction_id", "price", "departure_station").collect()
    assert sorted(map(tuple, rows), key=lambda r: r[0]) == [("t1", "5.00", "York"), ("t2", None, "Leeds")]


def test_stand_in_journeys_have_the_asked_number(spark, sf001):
    from ticketflow.plans import jobs

    assert jobs.generate_journeys(spark, sf001, n=400).count() == 400

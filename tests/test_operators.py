"""Generic operators on small rows built here, including odd ones."""

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.operators import sinks, transforms
from tripkit.session import session_conf
from tripkit.sources import files


def test_read_csv_binds_by_name_and_accepts_whole_floats(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.csv", "w") as fh:
        fh.write("id,amount,flag\n1.0,2.5,Y\n2,,N\n")
    with gzip.open(f"{scratch}/in/b.csv.gz", "wt") as fh:
        fh.write("flag,id,amount\nN,3,4.0\n")
    schema = "id long, amount double, flag string"
    from pyspark.sql.types import _parse_datatype_string
    st = _parse_datatype_string(schema)
    a = files.read_csv(spark, f"{scratch}/in/a.csv", st).collect()
    b = files.read_csv(spark, f"{scratch}/in/b.csv.gz", st).collect()
    assert [tuple(r) for r in a] == [(1, 2.5, "Y"), (2, None, "N")]
    assert [tuple(r) for r in b] == [(3, 4.0, "N")]


def test_typed_csv_keeps_what_does_not_fit_from_stopping_the_job(spark, scratch):
    path = f"{scratch}/odd.csv"
    with open(path, "w") as fh:
        fh.write("id,at\n99999999999999999999,2022-01-01 10:00:00\n2.00000000001,x\n7.0,\n")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("at", T.TimestampNTZType())])
    assert [tuple(r) for r in files.read_csv(spark, path, schema).collect()] == [
        (None, dt.datetime(2022, 1, 1, 10)), (None, None), (7, None)]
    assert dict(files.read_csv(spark, path).dtypes)["at"] == "string"


def test_inferred_csv_times_have_no_zone(spark, scratch):
    path = f"{scratch}/times.csv"
    with open(path, "w") as fh:
        fh.write("at,name\n2022-01-01 10:00:00,NA\n2022-03-27 02:30:00,\"\"\n")
    df = files.read_csv(spark, path)
    assert dict(df.dtypes) == {"at": "timestamp_ntz", "name": "string"}
    assert [r.name for r in df.collect()] == ["NA", ""]


def test_seed_tells_null_empty_and_literal_texts_apart(spark, scratch):
    texts = [None, "", "NA", 'a"b', '"', "a,b", "two\nlines", " padded ", "\\", '""', "null", "é"]
    path = f"{scratch}/seed.csv"
    with open(path, "w") as fh:
        fh.write("name,id\n")
        for i, text in enumerate(texts):
            fh.write(("" if text is None else '"' + text.replace('"', '""') + '"') + f",{i}\n")
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())])
    assert {r.id: r.name for r in files.load_seed(spark, path, schema).collect()} == dict(enumerate(texts))


def test_headers_are_found_without_passing_lines_to_python(spark, scratch, monkeypatch):
    os.makedirs(f"{scratch}/in")
    for i, header in enumerate(["id,n", "n,id", "id,n", "n,id", ""]):
        text = f"{header}\n" + "1,2\n" * (50_000 if i < 2 else 1)
        with (gzip.open(f"{scratch}/in/{i}.csv.gz", "wt") if i % 2 else open(f"{scratch}/in/{i}.csv", "w")) as fh:
            fh.write(text)
    open(f"{scratch}/in/5.csv", "w").close()
    monkeypatch.delattr(type(spark.range(1)), "mapInArrow")
    for size in ("128m", "10k"):  # whole files, and large ones in pieces
        with session_conf(spark, {"spark.sql.files.maxPartitionBytes": size}):
            layouts = files.header_layouts(spark, f"{scratch}/in")
        assert [[os.path.basename(f)[0] for f in layout] for layout in layouts] == [["4"], ["0", "2"], ["1", "3"]]


def test_a_file_that_breaks_off_leaves_its_table(spark, scratch):
    good, bad, target = f"{scratch}/good.csv.gz", f"{scratch}/bad.csv.gz", f"{scratch}/table"
    with gzip.open(good, "wt") as fh:
        fh.write("id\n" + "".join(f"{i * 7919 % 100003}\n" for i in range(20_000)))
    with open(good, "rb") as whole, open(bad, "wb") as cut:
        data = whole.read()
        cut.write(data[:len(data) // 2])
    url = "jdbc:derby:memory:broken;create=true"
    for place in ({}, {"url": url}):
        name = "held" if place else target
        assert sinks.load_file(spark, good, name, **place)["status"] == "ok"
        stats = sinks.load_file(spark, bad, name, **place)
        assert (stats["status"], stats["rows_loaded"]) == ("failed", 0)
    assert spark.read.parquet(target).count() == 20_000
    ranges = sinks.read_jdbc(spark, url, "held", "id", tasks=5)
    assert ranges.rdd.getNumPartitions() == 5 and ranges.count() == 20_000


def test_database_rows_without_a_key_are_read_once(spark):
    url = "jdbc:derby:memory:keys;create=true"
    rows = spark.createDataFrame([(i if i % 3 else None, str(i)) for i in range(50)], "k long, v string")
    sinks.replace_jdbc(rows, url, "keyed")
    sinks.replace_jdbc(rows, url, "keyed")
    assert sorted(r.V if hasattr(r, "V") else r.v for r in sinks.read_jdbc(spark, url, "keyed", "k", 4).collect()) == sorted(
        str(i) for i in range(50))
    sinks.replace_jdbc(rows.limit(0), url, "keyed")
    assert sinks.read_jdbc(spark, url, "keyed", "k").count() == 0


def test_seed_keeps_literal_na(spark, scratch):
    path = f"{scratch}/zones.csv"
    with open(path, "w") as fh:
        fh.write('LocationID,Borough,Zone,service_zone\n264,Unknown,NV,N/A\n265,,NA,\n')
    from tripkit.schemas import TAXI_ZONES
    rows = [tuple(r) for r in files.load_seed(spark, path, TAXI_ZONES).collect()]
    assert rows == [(264, "Unknown", "NV", "N/A"), (265, None, "NA", None)]


def test_values_constants_decode_and_range(spark):
    df = files.values(spark, [(1,), (None,)], "id long")
    assert df.where(F.col("id") == 1).count() == 1
    tagged = transforms.with_constants(df, tag="yellow", fee=(None, "decimal(38,9)"))
    assert dict(tagged.dtypes) == {"id": "bigint", "tag": "string", "fee": "decimal(38,9)"}
    names = [r[0] for r in df.select(transforms.decode("id", {1: "one"}, "other")).collect()]
    assert names == ["one", "other"]
    ts = spark.createDataFrame([(dt.datetime(2020, 1, 31, 23, 59, 59),), (dt.datetime(2020, 2, 1),)],
                               "t timestamp_ntz")
    assert transforms.in_range(ts, "t", "2020-01-01 00:00:00", "2020-01-31 23:59:59").count() == 1


def test_union_drifting_widens(spark):
    a = spark.createDataFrame([(1, 1)], "k long, passenger_count long")
    b = spark.createDataFrame([(2, 1.5, "x")], "k long, passenger_count double, extra string")
    out = transforms.union_drifting([a, b])
    assert dict(out.dtypes)["passenger_count"] == "double"
    assert [tuple(r) for r in out.orderBy("k").collect()] == [(1, 1.0, None), (2, 1.5, "x")]


def test_join_roles_drops_unknown_and_null(spark):
    dim = spark.createDataFrame([(1, "A"), (2, "B")], "id long, name string")
    fact = spark.createDataFrame([(1, 2), (1, 9), (None, 1)], "a long, b long")
    out = transforms.join_roles(fact, dim, "id", {"a": ("a", {"name": "a_name"}),
                                                  "b": ("b", {"name": "b_name"})})
    assert [tuple(r) for r in out.collect()] == [(1, 2, "A", "B")]


def test_keep_latest_null_keys_equal(spark):
    df = spark.createDataFrame([(None, 1, "a"), (None, 2, "b"), (1, 1, "c"), (1, 1, "c")],
                               "k long, v long, s string")
    out = sorted((tuple(r) for r in transforms.keep_latest(df, ["k"], "v").collect()), key=repr)
    assert out == sorted([(None, 2, "b"), (1, 1, "c")], key=repr)


def _day_table(spark, location):
    schema = spark.createDataFrame([], "id long, ts timestamp_ntz, pickup_date date").schema
    return sinks.ensure_partitioned(spark, location, schema, "pickup_date")


def test_replace_window_hand_rows(spark, scratch):
    table = _day_table(spark, f"{scratch}/t")
    d = dt.datetime
    target = spark.createDataFrame(
        [(1, d(2022, 1, 1, 6)), (2, d(2022, 1, 1, 18)), (3, d(2022, 1, 2, 10)), (4, d(2022, 1, 3))],
        "id long, ts timestamp_ntz").withColumn("pickup_date", F.to_date("ts"))
    sinks.insert_partitions(spark, target, table, "pickup_date", overwrite=False)
    incoming = spark.createDataFrame([(5, d(2022, 1, 1, 20)), (6, d(2022, 1, 5))],
                                     "id long, ts timestamp_ntz").withColumn("pickup_date", F.to_date("ts"))
    for _ in range(2):
        sinks.replace_window(spark, incoming, table, "ts", d(2022, 1, 1, 12), d(2022, 1, 3))
        assert sorted(r.id for r in spark.table(table).collect()) == [1, 4, 5]
    assert dt.date(2022, 1, 2) not in sinks.existing_partitions(spark, table, "pickup_date")
    assert not os.path.exists(f"{scratch}/t/pickup_date=2022-01-02")


class Stopped(Exception):
    pass


def test_stopped_window_replacement_is_finished_later(spark, scratch, monkeypatch):
    table = _day_table(spark, f"{scratch}/t")
    d = dt.datetime
    rows = lambda *r: spark.createDataFrame(r, "id long, ts timestamp_ntz").withColumn("pickup_date", F.to_date("ts"))
    stored = rows((1, d(2022, 1, 1, 6)), (2, d(2022, 1, 1, 18)), (3, d(2022, 1, 2, 10)), (4, d(2022, 1, 3)))
    sinks.insert_partitions(spark, stored, table, "pickup_date", overwrite=False)
    insert = sinks.insert_partitions

    def stop_halfway(spark, df, table, column, overwrite):
        insert(spark, df.where("id = 5"), table, column, overwrite)  # the first day loses its kept row
        raise Stopped

    incoming = rows((5, d(2022, 1, 1, 20)), (6, d(2022, 1, 2, 12)))
    for reopen in (True, False):
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(sinks, "insert_partitions", stop_halfway)
            sinks.replace_window(spark, incoming, table, "ts", d(2022, 1, 1, 12), d(2022, 1, 3))
        if reopen:
            spark.sql(f"DROP TABLE {table}")  # a later session has no catalog entry
            _day_table(spark, f"{scratch}/t")
        else:
            sinks.replace_window(spark, rows(), table, "ts", d(2022, 1, 3), d(2022, 1, 4))
        assert sorted(r.id for r in spark.table(table).collect()) == ([1, 4, 5, 6] if reopen else [1, 5, 6])


@pytest.mark.parametrize("keyed", [False, True])
def test_stopped_merge_is_finished_later(spark, scratch, monkeypatch, keyed):
    target = f"{scratch}/m"
    _store(spark, spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k long, v string"), target, keyed)

    def stop_halfway(spark, rows, path, partition_by, others_stay):
        rows.where("k = 2").write.mode("overwrite").partitionBy(*partition_by).parquet(path + ("" if not keyed else "/_lost"))
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(sinks, "_apply", stop_halfway)
        sinks.merge(spark, spark.createDataFrame([(2, "x"), (4, "d")], "k long, v string"), target, ["k"])
    sinks.merge(spark, spark.createDataFrame([(3, "y")], "k long, v string"), target, ["k"])
    assert sorted(tuple(r) for r in _read(spark, target, keyed).collect()) == [(1, "a"), (2, "x"), (3, "y"), (4, "d")]
    assert not sinks.finish_rewrite(spark, target)


def _store(spark, df, path, keyed):
    if keyed:
        sinks.create_keyed(spark, df, path, ["k"], 3)
    else:
        sinks.replace_table(df, path)


def _read(spark, path, keyed):
    return sinks.read_keyed(spark, path) if keyed else spark.read.parquet(path)


@pytest.mark.parametrize("keyed", [False, True])
def test_keyed_rewrites(spark, scratch, keyed):
    target = f"{scratch}/m"
    _store(spark, spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k long, v string"),
           target, keyed)
    incoming = spark.createDataFrame([(2, "x"), (3, "y"), (None, "z")], "k long, v string")
    for _ in range(2):
        sinks.merge(spark, incoming, target, ["k"])
        got = sorted((tuple(r) for r in _read(spark, target, keyed).collect()), key=repr)
        assert got == sorted([(1, "a"), (2, "x"), (3, "y"), (None, "z")], key=repr)
    di = f"{scratch}/d"
    _store(spark, spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "k long, v string"),
           di, keyed)
    batch = spark.createDataFrame([(2, "x"), (2, "y")], "k long, v string")
    for _ in range(2):
        sinks.delete_insert(spark, batch, di, ["k"])
        assert sorted(tuple(r) for r in _read(spark, di, keyed).collect()) == [
            (1, "a"), (2, "x"), (2, "y")]


def test_keyed_merge_leaves_other_buckets_alone(spark, scratch):
    target = f"{scratch}/k"
    sinks.create_keyed(spark, spark.range(200).selectExpr("id AS k", "'old' AS v"), target, ["k"], 8)

    def files():
        return {d: sorted(f for f in os.listdir(f"{target}/{d}") if f.endswith(".parquet"))
                for d in os.listdir(target) if d.startswith(sinks.KEY_BUCKET)}

    before = files()
    sinks.merge(spark, spark.createDataFrame([(5, "new")], "k long, v string"), target, ["k"])
    after = files()
    changed = [d for d in before if before[d] != after.get(d)]
    assert len(changed) == 1
    assert sinks.read_keyed(spark, target).where("v = 'new'").count() == 1
    assert sinks.read_keyed(spark, target).count() == 200


def test_merge_and_delete_insert(spark, scratch):
    target = f"{scratch}/m"
    sinks.replace_table(spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"), target)
    incoming = spark.createDataFrame([(2, "x"), (3, "y")], "k long, v string")
    for _ in range(2):
        sinks.merge(spark, incoming, target, ["k"])
        assert sorted(tuple(r) for r in spark.read.parquet(target).collect()) == [
            (1, "a"), (2, "x"), (3, "y")]
    with pytest.raises(sinks.DuplicateKeyError):
        sinks.merge(spark, incoming.unionByName(incoming), target, ["k"])
    nulls = f"{scratch}/n"
    sinks.replace_table(spark.createDataFrame([(None, "a"), (1, "b")], "k long, v string"), nulls)
    sinks.merge(spark, spark.createDataFrame([(None, "z")], "k long, v string"), nulls, ["k"])
    merged = sorted((tuple(r) for r in spark.read.parquet(nulls).collect()), key=repr)
    assert merged == sorted([(1, "b"), (None, "z")], key=repr)

    di = f"{scratch}/d"
    sinks.replace_table(spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "k long, v string"), di)
    batch = spark.createDataFrame([(2, "x"), (2, "y")], "k long, v string")
    for _ in range(2):
        sinks.delete_insert(spark, batch, di, ["k"])
        assert sorted(tuple(r) for r in spark.read.parquet(di).collect()) == [
            (1, "a"), (2, "x"), (2, "y")]


def test_create_view_reflects_query(spark):
    view = sinks.create_view(spark.range(3), "three_rows")
    assert view.count() == 3 and spark.table("three_rows").count() == 3


def test_broadcast_only_within_the_row_limit(spark):
    fact = spark.range(100).selectExpr("id", "id % 5 AS code")
    dim = spark.range(5).selectExpr("id AS code", "concat('name', id) AS name")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = fact.join(transforms.bounded_broadcast(dim, row_limit=10), "code")
        large = fact.join(transforms.bounded_broadcast(dim, row_limit=4), "code")
        small_plan = small._jdf.queryExecution().sparkPlan().toString()
        large_plan = large._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in small_plan
    assert "BroadcastHashJoin" not in large_plan
    assert small.count() == large.count() == 100


def test_window_edges_ignore_session_time_zone(spark):
    rows = spark.createDataFrame([(dt.datetime(2022, 3, 13, 2, 30),), (dt.datetime(2022, 3, 13, 3),)],
                                 "t timestamp_ntz")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in transforms.in_window(rows, "t", dt.datetime(2022, 3, 13, 2),
                                                   "2022-03-13 03:00:00").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [dt.datetime(2022, 3, 13, 2, 30)]


def test_reloading_with_other_session_settings_adds_nothing(spark, scratch):
    from tripkit.operators import sinks
    from tripkit.session import session_conf
    rows = spark.range(500).selectExpr("id", "md5(cast(id as string)) as row_fingerprint")
    assert sinks.append_new(spark, rows, f"{scratch}/t", buckets=4) == 500
    spark.sql(f"DROP TABLE {sinks.table_name_for(f'{scratch}/t')}")  # a later session has no catalog entry
    with session_conf(spark, {"spark.sql.shuffle.partitions": "7", "spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert sinks.append_new(spark, rows, f"{scratch}/t") == 0


def test_keyed_merge_matches_keys_of_another_integer_type(spark, scratch):
    from tripkit.operators import sinks
    sinks.create_keyed(spark, spark.range(20).selectExpr("id", "'old' as v"), f"{scratch}/k", ["id"], 8)
    sinks.merge(spark, spark.range(20).selectExpr("cast(id as int) as id", "'new' as v"), f"{scratch}/k", ["id"])
    assert sorted(map(tuple, sinks.read_keyed(spark, f"{scratch}/k").collect())) == [(i, "new") for i in range(20)]


def test_equal_zeros_share_a_fingerprint(spark):
    from tripkit.functions.columns import row_fingerprint
    frame = spark.createDataFrame([(0.0,), (-0.0,)], "x double")
    assert frame.select(row_fingerprint("x")).distinct().count() == 1

"""Sources and sinks: document collections, record batches, appends and Parquet hand-off."""

import pytest
from pyspark.sql import functions as F

from vitrina.plans.rentals import union_sources
from vitrina.schemas import RENTAL_RECORD
from vitrina.sources.sinks import append_collection, replace_collection, write_parquet
from vitrina.sources.tables import from_records, read_collection, read_parquet

ROW = ("equipo_avisos", "2024-05-01 10:00:00", "Casa", "la serena", 500000.0, 50, 2, 1, 1, 0, 0, 1, 0, 0, "https://x.example/1")


def test_json_collection_round_trip(spark, tmp_path):
    df = spark.createDataFrame([ROW, ROW[:3] + (None,) + ROW[4:]], RENTAL_RECORD)
    path = str(tmp_path / "coleccion")
    replace_collection(df, path, fmt="json")
    replace_collection(df, path, fmt="json")
    back = read_collection(spark, "json", schema=RENTAL_RECORD, path=path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_append_twice_and_skip_empty(spark, tmp_path):
    df = spark.createDataFrame([ROW], RENTAL_RECORD)
    path = str(tmp_path / "anexo")
    assert append_collection(df, path) and append_collection(df, path)
    assert not append_collection(df.limit(0), path)
    assert read_parquet(spark, path).count() == 2


def test_record_batches(spark):
    out = from_records(spark, [[], [ROW], [ROW, ROW]], RENTAL_RECORD)
    assert out.count() == 3
    mixed = from_records(spark, [out.select(*reversed(out.columns), F.lit(1).alias("extra")), [], [ROW]], RENTAL_RECORD)
    assert mixed.columns == RENTAL_RECORD.fieldNames() and mixed.count() == 4 and mixed.distinct().count() == 1
    with pytest.raises(ValueError):
        from_records(spark, [[], []], RENTAL_RECORD)


def test_union_fills_missing_columns(spark):
    a = spark.createDataFrame([ROW], RENTAL_RECORD)
    # An older shape: 'baños' instead of 'banos' and no link.
    b = spark.createDataFrame([("equipo_x", 2)], "responsable string, `baños` long")
    out = union_sources([a, b])
    assert out.count() == 2 and "baños" in out.columns and out.filter("enlace IS NULL").count() == 1


def test_parquet_hand_off(spark, tmp_path):
    df = spark.createDataFrame([ROW], RENTAL_RECORD)
    path = str(tmp_path / "tabla")
    write_parquet(df, path)
    write_parquet(df, path)
    assert read_parquet(spark, path).collect() == df.collect()


def test_append_run_leaves_nothing_for_empty_input(spark, tmp_path):
    import os
    from vitrina.plans.pages import append_run
    df = spark.createDataFrame([ROW], RENTAL_RECORD)
    out = append_run(df.limit(0), str(tmp_path / "runs"))
    assert out.count() == 0 and (not os.path.exists(tmp_path / "runs") or os.listdir(tmp_path / "runs") == [])
    assert append_run(df, str(tmp_path / "runs")).count() == 1
    assert len(os.listdir(tmp_path / "runs")) == 1

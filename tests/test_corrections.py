"""Consolidation of all teams, load counts, constant columns, inactive pages and cluster folders."""

import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from vitrina.operators.profile import histogram
from vitrina.plans import cards, catalog, rentals
from vitrina.session import ensure_checkpoint_dir
from vitrina.sources.tables import read_table


def test_rows_of_an_unexpected_team_are_published(spark, sf001, tmp_path, caplog):
    recs = read_table(spark, sf001, "rental_records").filter("responsable <> 'equipo_avisos'")
    new = recs.filter("precio > 5000").limit(1).withColumns({"responsable": F.lit("equipo_nuevo"), "enlace": F.lit("https://nuevo.example/1")})
    out, n = rentals.consolidate_listings([recs.unionByName(new)], str(tmp_path / "out"))
    assert out.filter("responsable = 'equipo_nuevo'").count() == 1
    assert out.count() == n
    assert "equipo_avisos" in caplog.text


def test_load_counts_are_the_rows_written(spark, sf001, tmp_path):
    raw = catalog.catalog(spark, sf001)
    _, counts = catalog.publish_items(raw, str(tmp_path / "items"), str(tmp_path / "rejects"))
    assert counts == {"cargados": spark.read.parquet(str(tmp_path / "items")).count(), "fallidos": spark.read.parquet(str(tmp_path / "rejects")).count()}
    assert sum(counts.values()) == raw.count()


def test_constant_column_falls_in_the_first_bin(spark):
    rows = {r.bin: r.filas for r in histogram(spark.createDataFrame([(2.5,)] * 4, "x double"), ["x"], bins=3).collect()}
    assert rows == {0: 4, 1: 0, 2: 0}


def test_inactive_is_read_from_the_page_text(spark):
    t = datetime.datetime(2024, 5, 1)
    rows = [("a", 3, t, 200, "<p>Publicaci&oacute;n <b>pausada</b></p>"), ("b", 3, t, 404, "<p>Publicación finalizada</p>"),
            ("c", 3, t, 200, "<p>Disponible</p>"), ("d", 3, t, 200, None)]
    details = spark.createDataFrame(rows, "enlace string, portal_id long, capturado_en timestamp_ntz, estado_http int, html string")
    out = cards.void_inactive_listings(details)
    assert out.columns == ["enlace", "capturado_en", "estado_http", "inactivo"]
    assert {r.enlace: r.inactivo for r in out.collect()} == {"a": True, "b": False, "c": False, "d": False}


def test_a_cluster_without_shared_folder_is_refused():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(session)

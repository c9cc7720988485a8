"""The gazetteer file reader: city key -> point, empty when the file is missing or malformed."""

from lotflow.sources.lookups import read_gazetteer_json


def test_reads_points(spark, tmp_path):
    f = tmp_path / "g.json"
    f.write_text('{"pune": {"lat": 18.52, "lon": 73.85}, "delhi": {"lat": 28.61, "lon": 77.21}, "bad": {"lat": null}}')
    got = {r.city_key: (r.lat, r.lon) for r in read_gazetteer_json(spark, str(f)).collect()}
    assert got == {"pune": (18.52, 73.85), "delhi": (28.61, 77.21)}


def test_missing_or_malformed_is_empty(spark, tmp_path):
    bad = tmp_path / "bad.json"
    bad.write_text("{not json")
    assert read_gazetteer_json(spark, str(tmp_path / "absent.json")).count() == 0
    assert read_gazetteer_json(spark, str(bad)).count() == 0

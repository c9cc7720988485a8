"""Build raw stage tables from small literal rows, the way they arrive upstream (all text)."""

from __future__ import annotations

from lotflow.sources.stages import RAW_COLUMNS, STAGE_NAMES, Stages, conform, raw_schema


def raw_tables(spark, rows: dict[str, list[tuple]]) -> dict:
    """rows[stage] = list of raw value tuples (without line_no); line numbers start at 2."""
    out = {}
    for stage in STAGE_NAMES:
        data = [(i + 2, *r) for i, r in enumerate(rows.get(stage, []))]
        assert all(len(r) == len(RAW_COLUMNS[stage]) + 1 for r in data), stage
        out[stage] = spark.createDataFrame(data, raw_schema(stage))
    return out


def stages_from(spark, rows: dict[str, list[tuple]]) -> Stages:
    raw = raw_tables(spark, rows)
    return Stages(*[conform(raw[s], s) for s in STAGE_NAMES])

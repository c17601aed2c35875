"""Builders for small incident, station and code tables used by the edge-case tests."""

from blotter.sources import INCIDENT_COLUMNS


def incidents(spark, rows):
    """Incident rows from dicts; unspecified columns are NULL."""
    data = [tuple(r.get(c) for c in INCIDENT_COLUMNS) for r in rows]
    schema = ", ".join(f"{c} string" for c in INCIDENT_COLUMNS)
    return spark.createDataFrame(data, schema)


def stations(spark, rows):
    """Stations from (fid, division, lat, lon) tuples; coordinates as text."""
    data = [(fid, div, None if lon is None else str(lon), None if lat is None else str(lat)) for fid, div, lat, lon in rows]
    return spark.createDataFrame(data, "fid string, division string, x string, y string")


def code_lines(spark, lines):
    return spark.createDataFrame([(v,) for v in lines], "value string")

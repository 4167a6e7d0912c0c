import duckdb
import pytest

from contrail.plans import ingest
from contrail.sources.stored import ONTIME_NAMES

HEADER = ",".join(ONTIME_NAMES)


def _split(text):
    """Fields split at commas outside double quotes (quotes toggle)."""
    out, cur, inside = [], [], False
    for ch in text:
        if ch == '"':
            inside = not inside
        if ch == "," and not inside:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    return out


def _unquote(f):
    if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
        return f[1:-1].replace('""', '"')
    return f


def _kind(values, token):
    import re
    vals = [v for v in values if v is not None and v != "" and v != token]
    if not vals:
        return "string"
    if all(re.fullmatch(r"-?[0-9]+", v) and -2**31 <= int(v) < 2**31 for v in vals):
        return "int"
    if all(re.fullmatch(r"-?[0-9]+", v) and -2**63 <= int(v) < 2**63 for v in vals):
        return "bigint"
    if all(re.fullmatch(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v) for v in vals):
        return "double"
    return "string"


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_inferred_types_match_brute_force(spark, request, which):
    base = request.getfixturevalue(which)
    rows = duckdb.execute(f"SELECT path, line_no, value FROM '{base}/landing_lines.parquet'").fetchall()
    sources = {"flights": ("landing/flights/", "NA"), "airports": ("landing/airports/airports.csv", None),
               "carriers": ("landing/carriers/carriers.csv", None)}
    want = {}
    for source, (where, token) in sources.items():
        mine = [(p, n, v[:-1] if v.endswith("\r") else v) for p, n, v in rows
                if (p.startswith(where) if where.endswith("/") else p == where)]
        header = sorted([_unquote(f) for f in _split(v)] for p, n, v in mine if n == 1)[0]
        data = [[_unquote(f) for f in _split(v)] for p, n, v in mine if n != 1 and v.strip(" ") != ""]
        data = [d for d in data if len(d) == len(header)]
        for i, name in enumerate(header):
            want[(source, i + 1)] = (name, _kind([d[i] for d in data], token))
    got = {(r.source, r.position): (r.column_name, r.inferred_type)
           for r in ingest.csv_inferred_schema(spark, base).collect()}
    assert got == want


def _lines(spark, rows):
    return spark.createDataFrame(rows, "path string, line_no long, value string")


def test_bad_header_names_the_file(spark):
    rows = [("landing/flights/2019/m01/a.csv", 1, HEADER),
            ("landing/flights/2019/m02/b.csv", 1, HEADER.replace("DepDelay", "DepartureDelay"))]
    lines = ingest.file_lines(_lines(spark, rows), path_prefix=ingest.FLIGHT_PREFIX)
    with pytest.raises(ValueError, match="m02/b.csv"):
        ingest.check_headers(lines, ONTIME_NAMES, False)


def test_line_rules(spark):
    # Made-up delivery lines: valid, quoted carrier, CRLF, bad integers, wrong field counts.
    good = "2019,3,1,5,900,905,1100,1105,HU,12,N1,120,120,100,5,-5,AAA,BBB,500,5,10,0,NA,0,NA,NA,NA,NA,NA"
    rows = [
        ("landing/flights/2019/m03/x.csv", 1, HEADER),
        ("landing/flights/2019/m03/x.csv", 2, good),
        ("landing/flights/2019/m03/x.csv", 3, good.replace(",HU,", ',"HU",') + "\r"),
        ("landing/flights/2019/m03/x.csv", 4, good.replace(",-5,", ",1O,")),
        ("landing/flights/2019/m03/x.csv", 5, good.replace(",-5,", ", 7,")),
        ("landing/flights/2019/m03/x.csv", 6, good.replace(",500,", ",99999999999,")),
        ("landing/flights/2019/m03/x.csv", 7, good + ",X"),
        ("landing/flights/2019/m03/x.csv", 8, "2019,3"),
        ("landing/flights/2019/m03/x.csv", 9, ""),
        ("landing/flights/2019/m03/x.csv", 10, good.replace("2019,3,", "2019,2,", 1)),
    ]
    lines = _lines(spark, rows)
    valid = {r.source_line: r for r in ingest.parse_flight_rows(lines).collect()}
    assert sorted(valid) == [2, 3, 10]
    assert valid[3].UniqueCarrier == "HU" and valid[2].CancellationCode is None and valid[2].DepDelay == -5
    bad = {r.line_no: (r.reason, r.bad_column) for r in ingest.quarantined_flight_lines(lines).collect()}
    assert bad == {4: ("bad_integer", "DepDelay"), 5: ("bad_integer", "DepDelay"),
                   6: ("bad_integer", "Distance"), 7: ("field_count", None), 8: ("field_count", None)}
    lenient = {r.source_line: r for r in ingest.lenient_flight_rows(lines).collect()}
    assert sorted(lenient) == [2, 3, 4, 5, 6, 10] and lenient[4].DepDelay is None

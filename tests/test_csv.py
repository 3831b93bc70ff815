"""CSV parsing against a brute-force line parser, on made-up lines and on the smallest table."""

from __future__ import annotations

import os

from voltarc.plans import csv_jobs
from voltarc.sources import csv_files
from voltarc.tables import read_table

FIELDS = [("time", "int"), ("mcs", "int"), ("num_sign", "int"), ("data", "float"),
          ("bzone", "smallint"), ("isevnt", "smallint"), ("bstate", "smallint"), ("bsrc", "smallint"), ("code", "code")]
LIMITS = {"int": 2**31, "smallint": 2**15}


def split_line(line: str):
    """Strict CSV split by hand: quoted fields, doubled quotes; None if malformed."""
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            out.append("".join(buf))
            i = j + 1
            if i < n and line[i] != ",":
                return None
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            field = line[i:j]
            if '"' in field:
                return None
            out.append(None if field == "" else field)
            i = j
        if i >= n:
            return out
        i += 1
        if i == n:
            out.append(None)
            return out


def brute_force(line: str):
    """(values, None) for a good line, (None, reason-kind) for a bad one."""
    line = line[:-1] if line.endswith("\r") else line
    if line == "":
        return None, "empty"
    parts = split_line(line)
    if parts is None or len(parts) != 9:
        return None, "shape"
    values = []
    for (name, kind), text in zip(FIELDS, parts):
        if text is None:
            values.append(None)
            continue
        if kind == "code":
            if len(text.rstrip(" ")) > 25:
                return None, name
            values.append(text.rstrip(" ").ljust(25))
            continue
        try:
            v = float(text) if kind == "float" else int(text.strip())
        except ValueError:
            return None, name
        if kind != "float" and not -LIMITS[kind] <= v < LIMITS[kind]:
            return None, name
        values.append(v)
    return values, None


# Made-up lines for the test, one per quirk.
ODD_LINES = [
    "1761437220,476000,1000148,50.1572,0,1,1,0,39EN620CT600YA19",
    "1761446885,476000,1000054,,0,1,1,0,11EN671CT158XQ03",
    '1761570955,476000,1000180,7.7626,0,1,1,0,"35EN614CT756YA14,Б"',
    '1761965635,476000,1000023,50.0298,0,1,1,0,"12E""N680CE636YA02"',
    "1761803775,476000,1000070,237.5892,0,1,1,0,29EN604CP944XU28\r",
    "",
    "n/a,476000,1000111,11.8937,0,1,1,0,39EN677GT238XG06",
    "1761453500,476000,1000004,,0,1,1,0,28EN612GT724XG01-RESERVE-CHANNEL-A01",
    "1761453500,476000,1000004,1.0,0,1,1,0,code,extra",
    "1761453500,476000,1000004,1.0,0,1,1",
    "1761453500,476000,1000004,1.0,0,1,1,0,",
    '1761453500,476000,1000004,1.0,0,1,1,0,"unterminated',
    "1761453500,476000,1000004,1.0,40000,1,1,0,code",
    '1761453500,"476000",1000004,1.0,0,1,1,0,"  lead"',
]


def check(spark, rows):
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    good, bad = csv_files.csv_quarantine_load(lines)
    got = {(r.file_name, r.line_no): r for r in good.collect()}
    bad_keys = {(r.file_name, r.line_no) for r in bad.collect()}
    for f, n, line in rows:
        values, reason = brute_force(line)
        if values is None:
            assert (f, n) in bad_keys, (line, reason)
            continue
        r = got[(f, n)]
        assert [r.time, r.mcs, r.num_sign] == values[:3], line
        assert (r.data is None) == (values[3] is None)
        if values[3] is not None:
            assert abs(r.data - values[3]) < 1e-3
        assert [r.bzone, r.isevnt, r.bstate, r.bsrc, r.kks_id_signal] == values[4:], line
    assert len(got) + len(bad_keys) == len(rows)


def test_odd_lines_match_brute_force(spark):
    check(spark, [("f.csv", i + 1, line) for i, line in enumerate(ODD_LINES)])


def test_table_lines_match_brute_force(spark, small_folder):
    rows = [tuple(r) for r in read_table(spark, small_folder, "analog_csv_lines").collect()]
    check(spark, rows)


def test_bulk_load_drops_whole_files_with_a_bad_line(spark, work_root):
    rows = [("good.csv", 1, ODD_LINES[0]), ("good.csv", 2, ODD_LINES[1]),
            ("bad.csv", 1, ODD_LINES[0]), ("bad.csv", 2, ODD_LINES[6])]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    loaded = csv_jobs.load_lines(lines, work_root, whole_files=True)
    assert sorted((r.file_name, r.line_no) for r in loaded.collect()) == [("good.csv", 1), ("good.csv", 2)]
    assert spark.read.parquet(f"{work_root}/quarantine").first().file_name == "bad.csv"


def test_read_files_gives_numbered_lines(spark, work_root):
    folder = os.path.join(work_root.replace("file:", ""), "incoming")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "r.csv"), "w", newline="") as fh:
        fh.write(ODD_LINES[0] + "\r\n" + ODD_LINES[2] + "\n")
    got = sorted((r.line_no, r.line.rstrip("\r")) for r in csv_files.read_csv_lines(spark, folder).collect())
    assert got == [(1, ODD_LINES[0]), (2, ODD_LINES[2])]


def test_lines_of_split_files_keep_their_numbers(spark, tmp_path):
    texts = {"long.csv": "".join(f"line {k}{' ' * (k % 90)}\r\n" if k % 9 else "\n" for k in range(3000)), "open.csv": "a\nb", "one.csv": "\n", "none.csv": ""}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        lines = csv_files.read_csv_lines(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 5
        got = sorted(map(tuple, lines.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    want = [(name, k, line) for name, text in texts.items() for k, line in enumerate(text.removesuffix("\n").split("\n") if text else [], 1)]
    assert got == sorted(want)

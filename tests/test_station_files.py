"""Station files are loaded once each, with the right line numbers. All lines are made up."""

import os

from airsentinel.sources.station_files import load_station_files, read_station_readings

HEADER = "stateCode,countyCode"


def line(n, more=""):
    return ",".join([f"v{n}", *(f"f{i}" for i in range(22)), "end"]) + more


def write(folder, name, lines):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write("".join(f"{text}\n" for text in lines).encode())


def loaded(spark, table):
    return sorted((r.file_name, r.line_no, r.state_code, r.county_name, r.prediction)
                  for r in read_station_readings(spark, table).collect())


def test_files_arrive_over_several_runs(spark, scratch):
    folder, table = f"{scratch}/landing", f"{scratch}/table"
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")  # so that several tasks read the long file
    try:
        long = [HEADER] + [line(n) if n % 7 else ("" if n % 2 else "too,short") for n in range(1, 900)]
        write(folder, "a/long.csv", long)
        write(folder, "a/ü b+c%20#.csv", [line(1, "\r"), line(1), line(2, ",0.5,0,1,2")])
        write(folder, "empty.csv", [])
        load_station_files(spark, folder, table)
        first = [("a/long.csv", n + 1, f"v{n}", "f21", 0.0) for n in range(1, 900) if n % 7]
        first += [("a/ü b+c%20#.csv", 1, "v1", "f21", 0.0), ("a/ü b+c%20#.csv", 2, "v1", "f21", 0.0),
                  ("a/ü b+c%20#.csv", 3, "v2", "f21", 0.5)]
        assert loaded(spark, table) == sorted(first)
        rejects = spark.read.parquet(f"{table}/rejects")
        assert {(r.line_no, r.reason) for r in rejects.collect()} == {(n + 1, "too_few_fields") for n in range(7, 900, 7)}

        load_station_files(spark, folder, table)
        assert loaded(spark, table) == sorted(first)
        write(folder, "b/late.csv", [line(5)])
        os.utime(f"{folder}/b/late.csv", (1e9, 1e9))  # an old file that arrives late
        load_station_files(spark, folder, table)
        assert loaded(spark, table) == sorted([*first, ("b/late.csv", 1, "v5", "f21", 0.0)])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)

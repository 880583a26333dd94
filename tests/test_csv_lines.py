"""Station CSV lines: splitting, headers, widths, quotes and a two-row station file."""

import json

from airsentinel.plans.publish import lines_to_messages
from airsentinel.sources.csv_lines import line_rejects, scan_lines

# Two lines of a station file without header and quotes; station and values are made up for the tests.
ROW1 = ("77,014,0309,70707,2,12.500000,48.250000,ETRS89,Soot,2016-11-08,14:20,2016-11-08,13:20,"
        "7.4,Micrograms per cubic metre,0.2,,,Optical,Q7,AETHALOMETER,Vale,Harrowfield,2017-02-03")
ROW2 = ROW1.replace("14:20", "15:20").replace("13:20", "14:20")
HEADER = "stateCode,countyCode,siteNum,parameterCode,poc,latitude,longitude,datum,parameterName," \
         "dateLocal,timeLocal,dateGMT,timeGMT,sampleMeasurement,unitsOfMeasure,mdl,uncertainty," \
         "qualifier,methodType,methodCode,methodName,stateName,countyName,dateOfLastChange"


def _lines(spark, texts):
    rows = [(i + 1, "raw/2016/77_014_0309_70707_2.csv", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")


def test_station_rows_parse_by_position(spark):
    readings, rejects = scan_lines(_lines(spark, [ROW1, ROW2]))
    rows = readings.orderBy("line_id").collect()
    assert [r.time_gmt for r in rows] == ["13:20", "14:20"]
    assert rows[0].county_code == "014" and rows[0].uncertainty == "" and rows[0].qualifier == ""
    assert all((r.prediction, r.error, r.anomaly, r.prediction_next) == (0.0, 0.0, 0.0, 0.0) for r in rows)
    assert rejects.count() == 0


def test_shapes_headers_quotes_and_widths(spark):
    scored = ROW1 + ",0.031,2.5E-4,0.05,0.031"
    texts = [
        HEADER,                                   # 1 header: skipped
        ROW1,                                     # 2 24 fields
        ",".join(ROW1.split(",")[:23]),           # 3 23 fields: too few
        ROW1 + ",x,y",                            # 4 26 fields: zeros
        scored,                                   # 5 28 fields: scores kept
        ROW1 + ",0.1,n/a,0.2,0.3",                # 6 28 fields with a bad score
        scored + ",extra",                        # 7 29 fields: zeros
        ROW1.replace("Harrowfield", '"Harrowfield, East"'),     # 8 quoted comma stays one field
        ROW1[: ROW1.rindex(",")] + ",",           # 9 blank last field: dropped, 23 left
        ROW1 + "\r",                              # 10 trailing carriage return
        "",                                       # 11 empty line
        ROW1.replace("Harrowfield", '"Ke""nt"'),         # 12 doubled quote inside quotes
    ]
    readings, rejects = scan_lines(_lines(spark, texts), scored=True)
    got = {r.line_id: r for r in readings.collect()}
    assert set(got) == {2, 4, 5, 7, 8, 10, 12}
    assert got[5].prediction == 0.031 and got[5].error == 2.5e-4 and got[5].anomaly == 0.05
    assert got[4].prediction == 0.0 and got[7].anomaly == 0.0
    assert got[8].county_name == "Harrowfield, East" and got[8].date_of_last_change == "2017-02-03"
    assert got[10].date_of_last_change == "2017-02-03"
    assert got[12].county_name == 'Ke"nt'
    reasons = {r.line_id: r.reason for r in rejects.collect()}
    assert reasons == {3: "too_few_fields", 6: "bad_score", 9: "too_few_fields", 11: "too_few_fields"}


def test_unscored_scan_keeps_28_field_lines_with_zeros(spark):
    readings, rejects = scan_lines(_lines(spark, [ROW1 + ",0.1,n/a,0.2,0.3"]), scored=False)
    assert readings.first().prediction == 0.0 and rejects.count() == 0


def test_line_rejects_order_of_reasons(spark):
    bad_time = ROW1.replace("2016-11-08,13:20", "2016-11-31,13:20")
    bad_value = ROW1.replace(",7.4,", ",NaN,")
    both = bad_time.replace(",7.4,", ",NaN,")
    reasons = {r.line_id: r.reason for r in
               line_rejects(_lines(spark, [ROW1, bad_time, bad_value, both, HEADER])).collect()}
    assert reasons == {2: "bad_time", 3: "bad_measurement", 4: "bad_time"}


def test_backfill_messages_are_keyed_and_routed(spark):
    messages, _ = lines_to_messages(_lines(spark, [ROW1, ROW2]))
    rows = messages.orderBy("line_id").collect()
    assert [r.key for r in rows] == ["77-014-0309-70707-2"] * 2
    assert {r.partition for r in rows} == {4} and {r.topic for r in rows} == {"airq.raw.v1"}
    value = json.loads(rows[0].value)
    assert value["countyCode"] == "014" and value["uncertainty"] == "" and value["predictionNext"] == 0.0
    assert len(value) == 28

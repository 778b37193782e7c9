"""Lines and payloads at the edge of what the parsers accept (all invented for the test)."""

import json
import math

import pyarrow as pa

from emberflow.functions.pandas_parse import LineRules, parse_lines
from emberflow.operators.messages import json_readings, name_updates
from emberflow.sinks.console import print_rows
from emberflow.sinks.keyvalue import documents


def test_a_line_break_after_an_id_makes_a_name_update_invalid(spark):
    good, bad = name_updates(spark.createDataFrame([("1\n,a",), ("2,b",)], "value string"), [])
    assert [tuple(r) for r in good.collect()] == [(2, "b")] and bad.count() == 1


def test_only_a_single_json_object_is_a_message(spark):
    values = ['{"id":"a","temp":3}', ' {"id":"b"} ', '{"id":"a"} xyz', '{"id":"a"},{"id":"b"}', '{"id":"a"}]', '{"id":"a"}}',
              '{"id":"a"},"x":1', '[{"id":"a"}]', "3", "", None]
    got = json_readings(spark.createDataFrame([(v,) for v in values], "value string"), []).collect()
    assert sorted(map(tuple, got), key=str) == [("a", 3), ("b", None)]


def test_a_very_long_time_is_invalid_in_the_arrow_parser():
    batch = pa.RecordBatch.from_pydict({"partition": [0, 0], "offset": [0, 1], "value": ["a," + "9" * 5000 + ",1", "a,0007,1"]})
    assert parse_lines(batch, LineRules.compile()).column("ts").to_pylist() == [7]


def test_documents_keep_null_fields(spark):
    rows = spark.createDataFrame([("a", None), ("b", math.nan), ("c", 1.5)], "id string, temp double")
    assert [json.loads(r.doc)["temp"] for r in documents(rows, ["id", "temp"]).collect()] == [None, None, 1.5]


def test_every_row_is_printed(spark, capsys):
    print_rows(spark.range(100), "main")
    assert len(capsys.readouterr().out.splitlines()) == 100

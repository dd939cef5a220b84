"""Tests for consumers of the staging feed. The edge-case and malformed records are synthetic."""

import json
import re
from faunaflow.plans.warehouse import records
from faunaflow.streaming.consumers import stream_landing_to_consumers
from tests.made_up import change, creature, landing_file
from tests.support import collect_sorted_rows

FULL_RECORD = creature(
    1, "é\n", ["t", None], "mm", [("s", 5), ("s", None)], past=[("g", "tu")]
)
EDGE_CASE_RECORDS = [
    json.dumps(FULL_RECORD),
    json.dumps(FULL_RECORD),
    json.dumps(creature(None, moves="m")),
    *["null", "7", '"text"', "[]", "{}"],
    '{"id": "2", "name": 3, "types": null, "moves": "m", "stats": [null], "past_types": [{}]}',
    '{"id": 3.0, "name": {"a": 1}, "moves": [1, ["m"]], "stats": [{"stat_value": 1e2}]}',
    '{"id": 4, "weight": 1e999}',
    '{"id": 5, "name": 1e2, "moves": [1.50, 1e2, 1e999]}',
]


def test_counts_all_consumers_in_single_aggregation(spark, tables, as_at_scale, capsys):
    files = [
        landing_file(1, "creature", [FULL_RECORD, FULL_RECORD]),
        landing_file(2, "creature", [FULL_RECORD, creature(None, moves="m")]),
        landing_file(3, "creature", [creature(2)]),
        landing_file(4, "creature", [None]),
    ]
    report_df = stream_landing_to_consumers(spark, tables(landing_files=files))
    report_df.explain()
    assert capsys.readouterr().out.count("Join") == 1
    assert [row[2:] for row in collect_sorted_rows(report_df)] == [
        (2, 2, 4, 4, 4, 4, 0, None),
        (2, 1, 2, 3, 2, 2, 1, 5),
        (1, 1, 0, 0, 0, 0, 1, None),
        (1, 0, 0, 0, 0, 0, 0, None),
    ]

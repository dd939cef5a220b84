"""Tests of jobs against hand-computed results for small tables with ties, nulls and duplicates."""

import pytest

from faunaflow.registry import get_all_jobs
from tests.made_up import (
    AUDIT_VALUES,
    at,
    change,
    creature,
    make_creature_document,
    landing_file,
    page,
    response,
)
from tests.support import sort_rows, collect_sorted_rows

JOBS = get_all_jobs()
MOVE_A, MOVE_B, MOVE_C = ({"id": id, "name": name} for id, name in enumerate("abc", 1))
# Creatures 1 to 3 have ratings of 15, 20 and 40. Creature 4 has no stats.
RATED_CREATURE_TABLES = {
    "creatures": [
        (id, "c", debut, *AUDIT_VALUES)
        for id, debut in [(1, 2), (1, 1), (2, 1), (3, 2)]
    ],
    "creature_types": [(1, 9), (1, 10), (1, 10), (2, 9), (3, 9), (4, 11)],
    "creature_stats": [
        (1, 1, 4),
        (1, 1, 10),
        (1, 2, 5),
        (2, 1, 20),
        (3, 1, 40),
        (3, 1, 40),
    ],
}


@pytest.fixture
def expect(spark, tables):
    def assert_job_output(
        job_name: str, expected_rows: list[tuple], **input_tables: list[tuple]
    ) -> None:
        assert collect_sorted_rows(
            JOBS[job_name](spark, tables(**input_tables))
        ) == sort_rows(expected_rows)

    return assert_job_output


def fetched(
    response_id: int, record: dict, species: str | None = "s", **kwargs
) -> tuple:
    return response(
        response_id, "creature", make_creature_document(record, species), **kwargs
    )


def path(part: int, kind: str = "move") -> str:
    return landing_file(part, kind, None)[0]


def test_document_key_drift(expect):
    bodies = ['{"id": 1, "x": null}', r'{"id": null, "ID": {"x": 1}}', "[1]", None]
    expect(
        "document_key_drift",
        [
            ("move", "ID", 1, 0, 0.5, at(1), at(1)),
            ("move", "id", 2, 1, 1.0, at(0), at(1)),
            ("move", "x", 1, 1, 0.5, at(0), at(0)),
        ],
        api_responses=[response(id, "move", body) for id, body in enumerate(bodies)],
    )


def test_creature_document_changes(expect):
    expect(
        "creature_document_changes",
        [(3, "moves", 7, 2, 2, 1), (3, "name", 7, 2, 1, 1), (3, "stats", 7, 2, 1, 1)],
        api_responses=[
            fetched(1, creature(7, None, moves="ab", stats=[("hp", 1)]), seconds=0),
            fetched(2, creature(7, None, moves="baa", stats=[("hp", 1)]), seconds=0),
            fetched(3, creature(7, "named", moves=["a", "c", None], stats=[("hp", 2)])),
        ],
    )


def test_missing_documents(expect):
    expect(
        "missing_documents",
        [
            ("move", "bad", 1, 2, "incomplete"),
            ("move", "skipped", 2, 0, "never_requested"),
        ],
        catalog_pages=[
            page(1, "first", None, ["good", "bad", "skipped", "skipped", None]),
            page(2, "first", None, ["skipped"], run=2),
        ],
        api_responses=[
            response(1, "move", MOVE_A, url="good"),
            response(2, "move", None, 500, url="good"),
            response(3, "move", None, 404, url="bad", seconds=4),
            response(4, "move", {"id": 1}, url="bad"),
        ],
    )


def test_load_lineage(expect):
    loads = [
        (1, "b", "zoe", 0),
        (1, "a", "yan", 0),
        (1, "a", "xia", 0),
        (2, "b", "ann", 5),
    ]
    expect(
        "load_lineage",
        [("a", 2, 1, 0, "xia", at(0), at(0)), ("b", 2, 2, 1, "zoe", at(0), at(5))],
        creatures=[
            (id, None, None, file, user, at(seconds))
            for id, file, user, seconds in loads
        ],
    )


def test_creature_identity_groups(expect):
    id_name_pairs = [
        (3, "a"),
        (2, "a"),
        (2, "b"),
        (1, "b"),
        (1, "b"),
        (4, "A"),
        (4, None),
        (5, None),
    ]
    expect(
        "creature_identity_groups",
        [(1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, 2), (4, 4, 1, 1), (5, 5, 1, 0)],
        creatures=[(id, name, 1, *AUDIT_VALUES) for id, name in id_name_pairs],
    )


def test_rating_summary_cube(expect):
    summary_by_debut = {
        1: (2, 15, 20, 17.5, 17.5),
        2: (1, 40, 40, 40, 40),
        None: (3, 15, 40, 25, 20),
    }
    expected_rows = [
        (type_id, debut, *summary_by_debut[debut])
        for type_id in (9, None)
        for debut in summary_by_debut
    ]
    expected_rows += [(10, debut, 1, 15, 15, 15, 15) for debut in (1, None)]
    expect("rating_summary_cube", expected_rows, **RATED_CREATURE_TABLES)


def test_type_combinations(expect):
    expected_rows = [("9,10", 1, 0.25, 15), ("9", 2, 0.5, 30), ("11", 1, 0.25, None)]
    expect("type_combinations", expected_rows, **RATED_CREATURE_TABLES)


def test_type_move_affinity(expect):
    expect(
        "type_move_affinity",
        [
            (9, 6, 2, 1, 1, 1),
            (9, 5, 1, 0.5, 1, 2),
            (10, 5, 1, 1, 2, 1),
            (10, 6, 1, 1, 1, 2),
        ],
        creature_types=RATED_CREATURE_TABLES["creature_types"],
        creature_moves=[(1, 5), (1, 6), (1, 6), (2, 6), (99, 5)],
    )


def test_stat_percentile_ranks(expect):
    expect(
        "stat_percentile_ranks",
        [(1, 1, 2, 0, -1), (2, 1, 2, 0, -1), (3, 1, 6, 2 / 3, 1), (4, 1, 6, 2 / 3, 1)]
        + [(1, 2, 7, 0, None)],
        creature_stats=[
            (1, 1, 2),
            (2, 1, 2),
            (3, 1, 6),
            (4, 1, 6),
            (4, 1, 0),
            (1, 2, 7),
        ]
        * 2,
    )


def test_popularity_inflation(expect):
    expect(
        "popularity_inflation",
        [("move", None, 2, 1, 1.0), ("type", "t", 3, 2, 0.5)],
        lookups=[(1, "type", "t", *AUDIT_VALUES), (2, "type", "u", *AUDIT_VALUES)]
        + [(1, "move", None, *AUDIT_VALUES)] * 2,
        creature_types=[(1, 1), (1, 1), (2, 1), (2, 2)],
        creature_moves=[(1, 1)],
    )


def test_reconcile_warehouse_with_service(expect):
    expect(
        "reconcile_warehouse_with_service",
        [(1, "equal", 0, 0), (2, "differs", 1, 2), (3, "not_fetched", None, None)]
        + [(4, "not_loaded", None, None)],
        api_responses=[
            fetched(1, creature(1, "outdated")),
            fetched(
                2, creature(1, "one", moves=["a", "a", None], stats=[("hp", None)])
            ),
            fetched(3, creature(2, "two", stats=[("hp", 5)])),
            fetched(4, creature(4)),
        ],
        lookups=[
            (1, "move", "a", *AUDIT_VALUES),
            (1, "move", "b", *AUDIT_VALUES),
            (1, "stat", "hp", *AUDIT_VALUES),
        ],
        creatures=[
            (*row, 1, *AUDIT_VALUES)
            for row in [(1, "one"), (2, "two"), (2, "Two"), (3, None)]
        ],
        creature_moves=[(1, 1), (1, 404)],
        creature_stats=[(2, 1, 6)],
    )


def test_stream_landing_to_consumers(expect):
    initial_record = creature(
        1, types=["t", None], stats=[("hp", 9)], past=[("g", "ab")]
    )
    latest_record = creature(1, moves="mm", stats=[("hp", 2), ("x", None)])
    expect(
        "stream_landing_to_consumers",
        [
            (path(1, "creature"), "creature", 3, 2, 2, 0, 1, 2, 1, None),
            (path(2, "creature"), "creature", 2, 2, 0, 2, 3, 0, 1, 2),
            (path(9), "move", 1, 1, 0, 0, 0, 0, 0, None),
        ],
        landing_files=[
            landing_file(1, "creature", [initial_record, None, creature(2)]),
            landing_file(
                2, "creature", [creature(1, stats=[("hp", 1)]), latest_record]
            ),
            landing_file(3, "creature", "[{"),
            landing_file(9, "move", MOVE_A),
        ],
    )

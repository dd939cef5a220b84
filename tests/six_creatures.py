"""A synthetic dataset of six creatures, small enough to compute every mart by hand."""

from tests.made_up import (
    creature,
    make_creature_document,
    make_generation_document,
    page,
    response,
)

TYPES = [
    "normal",
    "flying",
    "grass",
    "poison",
    "fairy",
    "steel",
    "electric",
    "ghost",
    "unused",
]
MOVES = ["tackle", "growl", "cut", "fly", "unused"]
STATS = ["hp", "attack"]
SPECIES_BY_GENERATION = {1: ["a", "b"], 2: ["d"], 4: ["c"], 6: ["e"]}

# id, name, species, types, past types, moves, stat values
CREATURES = [
    (1, "alpha", "a", ["grass", "poison"], [], ["tackle", "growl", "cut"], [20, 25]),
    (2, "bravo", "b", ["fairy"], [("g5", ["normal"])], ["tackle", "growl"], [70, 45]),
    (
        3,
        "charlie",
        "c",
        ["fairy", "flying"],
        [("g5", ["normal", "flying"])],
        ["tackle", "fly"],
        [85, 30],
    ),
    (
        4,
        "delta",
        "d",
        ["electric", "steel"],
        [("g3", ["electric"]), ("g6", ["electric", "ghost"])],
        ["tackle"],
        [50, 80],
    ),
    (5, "echo", "e", ["fairy"], [("g2", ["normal"])], [], []),
    (
        10001,
        "alpha-alt",
        "a",
        ["grass", "odd"],
        [],
        ["tackle", "growl", "cut", "odd"],
        [10, 10],
    ),
]

TYPE_MATRIX = [
    ("electric", 0, 1, 1, 1, 1, 1, 1, 1),
    ("fairy", 0, 0, 0, 0, 0, 3, 3, 3),
    ("flying", 0, 0, 0, 1, 1, 1, 1, 1),
    ("ghost", 0, 0, 0, 1, 1, 1, 0, 0),
    ("grass", 2, 2, 2, 2, 2, 2, 2, 2),
    ("normal", 1, 1, 1, 2, 2, 0, 0, 0),
    ("poison", 1, 1, 1, 1, 1, 1, 1, 1),
    ("steel", 0, 0, 0, 0, 0, 0, 1, 1),
]


def documents() -> list[tuple[str, dict]]:
    """Return a (kind, document) pair for every document the API would serve."""
    api_documents = [
        (
            "generation",
            make_generation_document(id, f"g{id}", SPECIES_BY_GENERATION.get(id, [])),
        )
        for id in range(1, 9)
    ]
    for kind, names in {"type": TYPES, "move": MOVES, "stat": STATS}.items():
        api_documents += [
            (kind, {"id": id, "name": name}) for id, name in enumerate(names, 1)
        ]
    for id, name, species, types, past_types, moves, stat_values in CREATURES:
        record = creature(
            id, name, types, moves, zip(STATS, stat_values), past=past_types
        )
        api_documents.append(("creature", make_creature_document(record, species)))
    return api_documents


def make_crawl_tables(*extra_responses: tuple) -> dict[str, list[tuple]]:
    """Build the tables for one crawl of `documents` plus extra (kind, body, status) responses."""
    responses = [
        response(id, *fields)
        for id, fields in enumerate([*documents(), *extra_responses])
    ]
    pages = [
        page(
            id, kind, None, [row[3] for row in responses if row[2] == kind], kind, kind
        )
        for id, kind in enumerate(sorted({row[2] for row in responses}))
    ]
    return {"api_responses": responses, "catalog_pages": pages}

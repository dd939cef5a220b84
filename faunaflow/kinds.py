"""Schemas and record projections for each kind of document the service returns.

A *document* is a response from the service. A *raw record* is the document projected to the
fields the warehouse needs. A *processed record* is the raw record without `species` and, for
creatures, with `generation` populated.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faunaflow.functions.shapes import INTEGER, TEXT, array_schema, object_schema


@dataclass(frozen=True)
class DocumentKind:
    """Extraction settings for one kind of document.

    Attributes:
        name: The value of the `kind` column, also used to name the kind's subfolders.
        document: The schema of the fields read from a document.
        record: The schema of the raw record.
        project: Maps a struct with the `document` schema to one with the `record` schema.
        accepts: Predicate on the document struct that decides whether to keep it. By default,
            a document is kept if it has every key in `document`.
    """

    name: str
    document: StructType
    record: StructType
    project: Callable[[Column], Column]
    accepts: Callable[[Column], Column] | None = None

    @property
    def processed(self) -> StructType:
        """The schema of the processed record."""
        return StructType([field for field in self.record if field.name != "species"])


def dispatch_by_kind(
    kinds: Iterable[DocumentKind], build_expr: Callable[[DocumentKind], Column]
) -> Column:
    """Select the `build_expr` result for each row's `kind`, handling all kinds in a single pass.

    Returns null for rows whose kind is not in `kinds`.
    """
    return F.coalesce(
        *(F.when(F.col("kind") == kind.name, build_expr(kind)) for kind in kinds)
    )


def _project_creature(document: Column) -> Column:
    stats = F.transform(
        document["stats"],
        lambda stat: F.struct(
            stat["stat"]["name"].alias("stat_name"),
            stat["base_stat"].alias("stat_value"),
        ),
    )
    past_types = F.transform(
        document["past_types"],
        lambda entry: F.struct(
            entry["generation"]["name"].alias("generation_name"),
            entry["types"]["type"]["name"].alias("types"),
        ),
    )
    return F.struct(
        document["id"].alias("id"),
        document["name"].alias("name"),
        document["types"]["type"]["name"].alias("types"),
        document["moves"]["move"]["name"].alias("moves"),
        stats.alias("stats"),
        document["species"]["name"].alias("species"),
        F.lit(None).cast(INTEGER).alias("generation"),
        past_types.alias("past_types"),
    )


def _project_generation(document: Column) -> Column:
    return F.struct(
        document["id"].alias("id"),
        document["name"].alias("name"),
        document["creature_species"]["name"].alias("species"),
    )


def _make_lookup_kind(name: str) -> DocumentKind:
    schema = object_schema(id=INTEGER, name=TEXT)
    return DocumentKind(
        name, document=schema, record=schema, project=lambda document: document
    )


NAMED_RESOURCE_SCHEMA = object_schema(name=TEXT)
_TYPE_SLOTS_SCHEMA = array_schema(object_schema(type=NAMED_RESOURCE_SCHEMA))

CREATURE = DocumentKind(
    "creature",
    document=object_schema(
        id=INTEGER,
        name=TEXT,
        species=NAMED_RESOURCE_SCHEMA,
        types=_TYPE_SLOTS_SCHEMA,
        moves=array_schema(object_schema(move=NAMED_RESOURCE_SCHEMA)),
        stats=array_schema(
            object_schema(base_stat=INTEGER, stat=NAMED_RESOURCE_SCHEMA)
        ),
        past_types=array_schema(
            object_schema(generation=NAMED_RESOURCE_SCHEMA, types=_TYPE_SLOTS_SCHEMA)
        ),
    ),
    record=object_schema(
        id=INTEGER,
        name=TEXT,
        types=array_schema(TEXT),
        moves=array_schema(TEXT),
        stats=array_schema(object_schema(stat_name=TEXT, stat_value=INTEGER)),
        species=TEXT,
        generation=INTEGER,
        past_types=array_schema(
            object_schema(generation_name=TEXT, types=array_schema(TEXT))
        ),
    ),
    project=_project_creature,
)
GENERATION = DocumentKind(
    "generation",
    document=object_schema(
        id=INTEGER, name=TEXT, creature_species=array_schema(NAMED_RESOURCE_SCHEMA)
    ),
    record=object_schema(id=INTEGER, name=TEXT, species=array_schema(TEXT)),
    project=_project_generation,
)
TYPE = _make_lookup_kind("type")
MOVE = _make_lookup_kind("move")
STAT = _make_lookup_kind("stat")

LOOKUP_KINDS = (TYPE, MOVE, STAT)
DIMENSION_KINDS = (GENERATION, *LOOKUP_KINDS)
LOADED_KINDS = (CREATURE, *DIMENSION_KINDS)


def is_kind(*kinds: DocumentKind) -> Column:
    """Check whether the row's `kind` is one of `kinds`."""
    return F.col("kind").isin([kind.name for kind in kinds])

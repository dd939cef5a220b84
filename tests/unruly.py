"""Random fuzz tables that satisfy only the documented key constraints.

All data is synthetic, and the JSON is deliberately corrupted. Values are drawn from very small
pools so that ties, duplicates and near-duplicates are common.
"""

import json
import random
from datetime import datetime, timedelta

from tests.made_up import (
    creature,
    make_creature_document,
    make_generation_document,
    make_raw_creature,
)

# These strings differ only in case, whitespace or Unicode normalization, or sort differently in UTF-16.
EDGE_CASE_STRINGS = [
    "a",
    "A",
    "a ",
    "",
    "None",
    "null",
    "é",
    "é",
    "ｚ",
    "\U0001d4cf",
    'q"\\/',
]
GENERATION_NAMES = ["one", "two", "three", "five", "nine", "lost"]
GENERATION_IDS = [-1, 1, 2, 3, 5, 9, 2**40]
SPECIES = [f"kin-{index}" for index in range(24)]
KINDS = ["creature"] * 6 + [
    "generation",
    "type",
    "type",
    "move",
    "stat",
    "ability",
    "Creature",
]
# Offsets before and after the Unix epoch, at and around second, two-minute and day boundaries.
TIME_OFFSETS_SECONDS = [
    -120,
    -1,
    -0.000001,
    0,
    0.5,
    0.999999,
    1,
    119.999999,
    120,
    240,
    360.000001,
    600,
    86_400,
]


def generate_fuzz_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate random rows for every input table, keyed by table name."""
    fuzzer = _FuzzDataGenerator(seed)
    choice, make_rows = fuzzer.choice, fuzzer.rows
    return {
        "catalog_pages": make_rows(90, fuzzer.page),
        "api_responses": make_rows(500, fuzzer.response),
        "raw_files": make_rows(150, fuzzer.raw_file),
        "landing_files": make_rows(60, fuzzer.landing_file),
        "staged_changes": make_rows(200, fuzzer.change),
        "generations": make_rows(
            9,
            lambda _: (
                choice(GENERATION_IDS),
                fuzzer.maybe(GENERATION_NAMES),
                *fuzzer.audit(),
            ),
        ),
        "lookups": make_rows(
            50,
            lambda _: (fuzzer.small(), choice(KINDS), fuzzer.name(), *fuzzer.audit()),
        ),
        "creatures": make_rows(60, fuzzer.stored_creature),
        "creature_types": make_rows(70, lambda _: (fuzzer.id(), fuzzer.small())),
        "creature_moves": make_rows(900, lambda _: (fuzzer.id(), fuzzer.small())),
        "creature_stats": make_rows(
            700, lambda _: (fuzzer.id(), fuzzer.randint(1, 7), fuzzer.value())
        ),
        "creature_past_types": make_rows(
            90, lambda _: (fuzzer.id(), choice(GENERATION_IDS), fuzzer.small())
        ),
    }


class _FuzzDataGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self._sent = {}

    def rows(self, count, make_row) -> list[tuple]:
        return [make_row(row_id) for row_id in self.sample(range(count), count)]

    def maybe(self, pool):
        return None if self.random() < 0.1 else self.choice(pool)

    def several(self, make_item, max_count=3) -> list:
        return [make_item() for _ in range(self.randint(0, max_count))]

    def id(self) -> int:
        return self.choice([*range(-5, 36), 2**62])

    def small(self) -> int:
        return self.randint(-1, 9)

    def value(self) -> int:
        return 10**12 if self.random() < 0.01 else self.choice([-3, 0, 50, 50, 51, 90])

    def name(self) -> str | None:
        return self.maybe(EDGE_CASE_STRINGS)

    def wider_name(self) -> str | None:
        return self.maybe([*EDGE_CASE_STRINGS, *SPECIES, *GENERATION_NAMES])

    def time(self) -> datetime:
        return datetime(1970, 1, 1) + timedelta(
            seconds=self.choice(TIME_OFFSETS_SECONDS)
        )

    def audit(self) -> tuple:
        return (
            self.choice(EDGE_CASE_STRINGS),
            self.choice(EDGE_CASE_STRINGS),
            self.time(),
        )

    def url(self) -> str:
        return f"doc/{self.choice(EDGE_CASE_STRINGS)}"

    def stored_creature(self, _) -> tuple:
        return (
            self.id(),
            self.wider_name(),
            self.maybe([*GENERATION_IDS, 4]),
            *self.audit(),
        )

    def page(self, page_id) -> tuple:
        urls = ["first", "First", "second", "third", "fourth"]
        entries = self.several(
            lambda: self.maybe([{"name": "x", "url": self.url()}] * 9 + [{}]), 9
        )
        return (
            page_id,
            self.maybe([1, 2, 3, 4]),
            self.choice(KINDS),
            self.choice(urls[:2]),
            self.choice(urls),
            self.time(),
            self.maybe([0, 1, 2]),
            self.maybe([*urls, *urls[2:], "lost"]),
            self.maybe([entries]),
        )

    def response(self, response_id) -> tuple:
        kind = self.choice(KINDS)
        status = self.maybe([200] * 12 + [304, 399, 400, 499, 500])
        body = self.text(self.document(kind))
        return (
            response_id,
            self.randint(1, 4),
            kind,
            self.url(),
            self.time(),
            status,
            body,
        )

    def raw_file(self, file_id) -> tuple:
        kind = self.choice(KINDS)
        record = self.record(kind)
        if kind == "creature":
            record = make_raw_creature(record, self.maybe(SPECIES))
        elif kind == "generation":
            record["species"] = self.several(lambda: self.maybe(SPECIES), 8)
        path = f"raw/{self.choice([kind, 'shared'])}/{self.wider_name()}"
        return file_id, kind, path, self.time(), self.text(record)

    def landing_file(self, file_id) -> tuple:
        kind = self.choice(KINDS)
        folder = self.choice(
            ["", "/", "landing/", "../", "_hidden/", "a b+%2F:*/", "é" * 150]
        )
        suffix = self.choice(
            ["_part_007.json", ".json", f"_part_{'9' * 19}.json", ".json.tmp"]
        )
        filename = self.choice(
            [f"processed_{kind}{suffix}"] * 9 + ["", f"Processed_{kind}.json"]
        )
        content = (
            self.several(lambda: self.record(kind), 5)
            if file_id % 7
            else self.record(kind)
        )
        text = self.maybe_again(("file", kind), self.text(content))
        return f"{folder}{file_id}/{filename}", kind, self.time(), text

    def change(self, change_id) -> tuple:
        kind = self.choice(KINDS)
        action = self.choice(["INSERT"] * 7 + ["DELETE", "DELETE", "insert"])
        text = self.maybe_again("change", self.text(self.record(kind)))
        return change_id, kind, action, text, *self.audit()

    def maybe_again(self, channel, payload):
        sent_payloads = self._sent.setdefault(channel, [])
        sent_payloads.append(payload)
        return self.choice(sent_payloads) if self.random() < 0.2 else payload

    def record(self, kind) -> dict:
        if kind == "generation":
            return {
                "id": self.maybe(GENERATION_IDS),
                "name": self.maybe(GENERATION_NAMES),
            }
        if kind != "creature":
            return {"id": self.maybe([self.small()]), "name": self.name()}
        return creature(
            self.maybe([self.id()]),
            self.wider_name(),
            self.several(self.name),
            self.several(self.name),
            self.several(lambda: (self.name(), self.maybe([self.value()]))),
            self.maybe(GENERATION_IDS),
            self.several(
                lambda: (self.maybe(GENERATION_NAMES), self.several(self.name, 2)), 2
            ),
        )

    def document(self, kind) -> dict:
        record = self.record(kind)
        if kind == "creature":
            return make_creature_document(record, self.maybe(SPECIES))
        if kind == "generation":
            species = self.several(lambda: self.maybe(SPECIES), 8)
            return make_generation_document(record["id"], record["name"], species)
        if kind == "ability":
            languages = self.several(lambda: {"name": self.maybe(["common", "Common"])})
            record["effects"] = [
                {"language": language, "text": self.name()} for language in languages
            ]
            record |= {
                "is_passive": self.maybe([True, False]),
                "generation": {"name": "one"},
            }
        return record

    def damaged(self, value):
        if self.random() < 0.005:
            return None
        if isinstance(value, list):
            return [self.damaged(element) for element in value]
        if isinstance(value, dict):
            keys = self.sample(list(value), len(value))
            return {
                k.upper() if self.random() < 0.005 else k: self.damaged(value[k])
                for k in keys
            }
        return value

    def text(self, value) -> str | None:
        text = json.dumps(
            self.damaged(value),
            indent=self.choice([None, 2]),
            ensure_ascii=self.random() < 0.5,
        )
        malformed_variants = [
            None,
            "",
            "null",
            "7",
            text[:-1],
            f"{text} x",
            f"{text},{text}",
            f"[{text}]",
        ]
        return self.choice(malformed_variants) if self.random() < 0.12 else text

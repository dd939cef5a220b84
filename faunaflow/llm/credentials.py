"""Secret scanning by linking the parts of a credential.

A usable credential has several parts: an identifier, a secret and an endpoint. Strong parts are
recognizable on their own. Weak parts, such as a username, a URL or a high-entropy token, are
harmless in isolation and are reported only if an interval join finds a complementary part nearby
in the same scope. Scopes never span documents, so the join needs no shuffle.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from faunaflow.llm.spans import SPAN_FIELDS, SpanPattern, find_matches
from faunaflow.llm.texts import map_text

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_LINK_DISTANCE = 300

_SPANS_TYPE = pa.list_(
    pa.struct([*SPAN_FIELDS, ("role", pa.string()), ("credential", pa.int32())])
)
# A blank line, an INI section heading or a YAML document marker starts a new scope.
_SCOPE_BREAK = re.compile(r"\n[ \t\r]*+(?=\n|\[[\w .-]{1,80}\]|---)")
_ASSIGNMENT_REGEX = r"""["']?\x20*[:=]\x20*["']?"""
_URL_PART_REGEX = r"""[^\s:/@"'<>]+"""


@dataclass(frozen=True, kw_only=True)
class CredentialPattern(SpanPattern):
    """A pattern that matches one part of a credential.

    The span is the `value` group if there is one, otherwise the whole match. A pattern with
    `needs` is weak: it requires a nearby part with one of those roles.
    """

    role: str
    needs: tuple[str, ...] = ()

    @property
    def complements(self) -> tuple[str, ...]:
        """The roles this pattern can link to. A link requires each side to accept the other."""
        return self.needs or (
            (IDENTIFIER, ENDPOINT) if self.role == SECRET else (SECRET,)
        )


class _CredentialPart(NamedTuple):
    start: int
    end: int
    scope: int
    pattern: CredentialPattern


def _has_high_entropy(match: re.Match) -> bool:
    token = match[0]
    probabilities = [count / len(token) for count in Counter(token).values()]
    has_all_char_classes = all(
        re.search(char_class, token) for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    )
    return has_all_char_classes and -sum(p * math.log2(p) for p in probabilities) >= 3.8


_weak_identifier = partial(
    CredentialPattern, kind="identifier", role=IDENTIFIER, needs=(SECRET,)
)
_weak_secret = partial(
    CredentialPattern, kind="secret", role=SECRET, needs=(IDENTIFIER, ENDPOINT)
)
_weak_endpoint = partial(
    CredentialPattern, kind="endpoint", role=ENDPOINT, needs=(SECRET,)
)

# Order sets precedence: a weak part is dropped if it overlaps a part from an earlier pattern.
PATTERNS = (
    CredentialPattern(
        kind="assign",
        role=SECRET,
        regex=rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_REGEX}([A-Za-z0-9+/_.=-]+)",
        accept=lambda match: len(match[1]) >= 6,
    ),
    CredentialPattern(kind="access", role=IDENTIFIER, regex=r"AKIA[A-Z0-9]{16,}"),
    CredentialPattern(kind="hex", role=SECRET, regex=r"[0-9a-f]{24,}"),
    _weak_identifier(regex=rf"://(?P<value>{_URL_PART_REGEX}):{_URL_PART_REGEX}@"),
    _weak_secret(regex=rf"://{_URL_PART_REGEX}:(?P<value>{_URL_PART_REGEX})@"),
    _weak_endpoint(
        regex=rf"://(?:{_URL_PART_REGEX}:{_URL_PART_REGEX}@)?(?P<value>\w[\w.:/%~-]*[\w/])"
    ),
    _weak_endpoint(
        regex=rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_REGEX}(?P<value>[\w-]+\.[\w.:-]*\w)"
    ),
    _weak_identifier(regex=r"\bASIA[A-Z0-9]{16}\b"),
    _weak_identifier(
        regex=r"(?i:user(?:[_ ]?(?:name|id))?|login|account(?:_?(?:name|s?id))?"
        rf"|(?:client|app|key)[_-]?id){_ASSIGNMENT_REGEX}(?P<value>[\w@.-]+\w)"
    ),
    _weak_secret(
        regex=r"(?i:pass(?:word|wd|phrase)|pwd|secret|(?:\b|_|access|account)(?:key|pass|auth))"
        rf"""{_ASSIGNMENT_REGEX}(?P<value>[^\s"',;]{{4,}})""",
        accept=lambda match: not match["value"].rstrip(".").isalpha(),
    ),
    _weak_secret(
        regex=r"[A-Za-z0-9+/_-]{20,}={0,2}",
        accept=_has_high_entropy,
        needs=(IDENTIFIER,),
    ),
)
STRONG_KINDS = tuple(pattern.kind for pattern in PATTERNS if not pattern.needs)


def find_secrets(docs: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Add a `secrets` column of (kind, start, end, role, credential) spans, sorted by start.

    `STRONG_KINDS` are always reported. A weak part is reported only if a part with a required role
    is in the same scope and within `reach` code points. Consecutive linked parts within that
    distance share a 1-based `credential` id, which is null for an unlinked strong part.

    Each row's `text` is scanned independently and in full, regardless of length or id, including
    duplicate rows. Null or empty texts have no spans. An existing `secrets` column is replaced;
    all other columns are preserved.
    """
    return docs.withColumn(
        "secrets", map_text(partial(_scan_secrets, reach), _SPANS_TYPE)
    )


def _scan_secrets(reach: int, texts: pa.Array) -> pa.Array:
    matches_by_row = find_matches(texts, PATTERNS)
    spans_by_row = {
        row: _link_credential_parts(_parts(matches), reach)
        for row, matches in matches_by_row.items()
    }
    return pa.array(
        [spans_by_row.get(row, []) for row in range(len(texts))], _SPANS_TYPE
    )


def _parts(matches: list[tuple[CredentialPattern, re.Match]]) -> list[_CredentialPart]:
    text = matches[0][1].string
    scope_breaks = [match.end() for match in _SCOPE_BREAK.finditer(text)]
    parts, covered = [], bytearray(len(text))
    for pattern, match in matches:
        start, end = match.span(match.re.groupindex.get("value", 0))
        if not (pattern.needs and any(covered[start:end])):
            covered[start:end] = b"\1" * (end - start)
            parts.append(
                _CredentialPart(start, end, bisect_right(scope_breaks, start), pattern)
            )
    return sorted(parts, key=lambda part: part.start)


def _link_credential_parts(parts: list[_CredentialPart], reach: int) -> list[tuple]:
    """Link parts using a sort-based interval semi-join with themselves, keyed on scope and role."""
    offsets_by_key = defaultdict(list)
    for start, end, scope, pattern in parts:
        for complement in pattern.complements:
            offsets_by_key[scope, pattern.role, complement] += [start, end]
    for offsets in offsets_by_key.values():
        offsets.sort()

    spans, credential_id, group_end = [], 0, (-1, 0)
    for start, end, scope, pattern in parts:
        candidates = (
            offsets_by_key[scope, role, pattern.role] for role in pattern.complements
        )
        if any(
            bisect_left(offsets, start - reach) < bisect_right(offsets, end + reach)
            for offsets in candidates
        ):
            credential_id += (scope, start) > group_end
            group_end = max(group_end, (scope, end + reach))
            spans.append((pattern.kind, start, end, pattern.role, credential_id))
        elif not pattern.needs:
            spans.append((pattern.kind, start, end, pattern.role, None))
    return spans

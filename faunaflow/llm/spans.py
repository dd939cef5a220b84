"""Find, mask and summarize text spans. Offsets are in code points, with an exclusive end."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_FIELDS = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]


@dataclass(frozen=True, kw_only=True)
class SpanPattern:
    """A span kind, defined by the leftmost non-overlapping `regex` matches that satisfy `accept`.

    Texts are prefiltered with RE2, which is much faster than `re` but returns no offsets. A regex
    that RE2 does not support needs a `screen`: an RE2 pattern that matches whenever `regex` does.
    """

    kind: str
    regex: str
    accept: Callable[[re.Match], bool] = bool
    screen: str | None = None


def find_matches(
    texts: pa.Array, patterns: Sequence[SpanPattern]
) -> dict[int, list[tuple[SpanPattern, re.Match]]]:
    """Return the accepted matches of all patterns by row index, omitting rows with no matches."""
    matches_by_row = defaultdict(list)
    for pattern in patterns:
        iter_matches = re.compile(pattern.regex, re.ASCII).finditer
        # A combined prefilter for all patterns would have too many states for RE2's DFA.
        candidate_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern.screen or pattern.regex)
        )
        for row, text in zip(
            candidate_rows.to_pylist(), texts.take(candidate_rows).to_pylist()
        ):
            for match in filter(pattern.accept, iter_matches(text)):
                matches_by_row[row].append((pattern, match))
    return matches_by_row


def mask(text: str, spans: Iterable[tuple]) -> str:
    """Replace each span (kind, start, end, ...) with `[KIND]`, merging overlapping spans."""
    parts, cursor = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def span_summary_columns(spans_col: str, base_kinds: Sequence[str]) -> list[Column]:
    """Return flat columns that summarize ordered spans without exposing the matched text.

    The columns are an `n_<kind>` count per base kind, a `base_sha256` hash of the spans of those
    kinds for comparing scans, and `spans`, a comma-separated list of all spans as `kind:start:end`.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return [
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans_col).alias("spans"),
    ]

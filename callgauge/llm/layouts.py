"""Normalize chat records from different layouts into canonical turns.

The schema fingerprint of a JSON record is a hash of its nested field paths, such as `prompt` or
`messages[].role`. Records with the same paths share a fingerprint, and each fingerprint maps to
one declarative `Layout`. To support a new export format, add an entry to `LAYOUTS`.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8, struct, to_json
from xxhash import xxh64_hexdigest

from callgauge.llm.batches import make_row_udf
from callgauge.llm.rows import pack_rows, unpack_rows

_ARRAY_WILDCARD = "[]"
_SHAPE_CACHE_SIZE = 10_000
_RESULT_SCHEMA = (
    "shape string, layout string, turns array<struct<role: string, text: string>>"
)


@dataclass(frozen=True)
class Turn:
    """A single turn with a fixed role. Its text is read from `path`, then any `extra` paths."""

    role: str
    path: str
    extra: Sequence[str] = ()
    optional: bool = False

    def required_paths(self) -> list[str]:
        """Return the field paths a record must have to match this layout."""
        return [] if self.optional else [self.path]

    def read(self, record: object) -> Iterator[tuple[str, str]]:
        """Yield the role and text of the turn, unless it is optional and empty."""
        text = _extract_text(record, self.path, *self.extra)
        if text or not self.optional:
            yield self.role, text


@dataclass(frozen=True)
class TurnList:
    """One turn per element of the array at `path`. Other paths are relative to the element."""

    path: str
    role: str
    text: str
    extra: Sequence[str] = ()
    aliases: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> list[str]:
        """Return the field paths a record must have to match this layout."""
        return [f"{self.path}.{self.text}"]

    def read(self, record: object) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each turn."""
        for element in _get_values_at_path(record, self.path):
            role = _extract_text(element, self.role)
            yield self.aliases.get(role, role), _extract_text(
                element, self.text, *self.extra
            )


@dataclass(frozen=True)
class Layout:
    """A named mapping from record fields to turns, with `parts` in conversation order."""

    name: str
    parts: Sequence[Turn | TurnList]


_SYSTEM_TURN = Turn("system", "system", extra=["system_prompt"], optional=True)
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

LAYOUTS = (
    Layout(
        "messages",
        [_SYSTEM_TURN, TurnList("messages[]", "role", "content", ["content[].text"])],
    ),
    Layout(
        "message_blocks",
        [_SYSTEM_TURN, TurnList("messages[]", "role", "content[].text")],
    ),
    Layout(
        "content_parts",
        [TurnList("contents[]", "role", "parts[].text", aliases=_ROLE_ALIASES)],
    ),
    Layout(
        "speakers",
        [
            _SYSTEM_TURN,
            TurnList("conversations[]", "from", "value", aliases=_ROLE_ALIASES),
        ],
    ),
    Layout("turns", [TurnList("turns[]", "role", "text")]),
    Layout(
        "instruction",
        [
            _SYSTEM_TURN,
            Turn("user", "instruction", ["input"]),
            Turn("assistant", "output"),
        ],
    ),
    Layout(
        "instruction_context",
        [
            _SYSTEM_TURN,
            Turn("user", "instruction", ["context"]),
            Turn("assistant", "response"),
        ],
    ),
    Layout(
        "completion",
        [_SYSTEM_TURN, Turn("user", "prompt"), Turn("assistant", "completion")],
    ),
    Layout(
        "response",
        [_SYSTEM_TURN, Turn("user", "prompt"), Turn("assistant", "response")],
    ),
    Layout(
        "question",
        [_SYSTEM_TURN, Turn("user", "question"), Turn("assistant", "answer")],
    ),
)


def with_canonical_turns(
    df: DataFrame, json_col: Column | None = None, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add `shape` (the fingerprint), `layout` (its name) and `turns` (`role`, `text` structs).

    `json_col` is a column of JSON strings and defaults to the whole row serialized as JSON. The
    first of `layouts` whose required paths are all present is used, and other fields are ignored.
    Null fields count as missing, a missing role or text is empty, and numbers are kept verbatim.

    Unmatched records are kept with null `layout` and `turns`; count them by `shape` to see which
    mappings are missing. Null or malformed JSON records have no fingerprint.
    """
    json_col = to_json(struct("*")) if json_col is None else json_col
    convert_udf = make_row_udf(_LayoutConverter(layouts).convert, _RESULT_SCHEMA)
    converted_df = pack_rows(df, result=convert_udf(make_valid_utf8(json_col)))
    fields = ("shape", "layout", "turns")
    return unpack_rows(converted_df, **{name: col("result")[name] for name in fields})


def get_field_paths(record: object) -> set[str]:
    """Return the paths of all non-null scalar values in a parsed record."""
    paths, stack = set(), [("", record)]
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            for key, child in value.items():
                segment = (
                    repr(key)
                    if "." in key or _ARRAY_WILDCARD in key or not key
                    else key
                )
                stack.append((f"{path}.{segment}" if path else segment, child))
        elif isinstance(value, list):
            stack.extend((path + _ARRAY_WILDCARD, element) for element in value)
        elif value is not None:
            paths.add(path)
    return paths


class _LayoutConverter:
    """Converts JSON records to turns, caching the matched layout for each fingerprint."""

    def __init__(self, layouts: Sequence[Layout]) -> None:
        self._layouts = layouts
        self._selected: dict[str, Layout | None] = {}

    def convert(
        self, raw_json: str | None
    ) -> tuple[str | None, str | None, list | None]:
        try:
            record = json.loads(
                raw_json or "", parse_int=str, parse_float=str, strict=False
            )
        except (ValueError, RecursionError):
            return None, None, None
        paths = get_field_paths(record)
        fingerprint = xxh64_hexdigest(json.dumps(sorted(paths)).encode())
        if fingerprint not in self._selected:
            if len(self._selected) >= _SHAPE_CACHE_SIZE:
                self._selected.clear()
            self._selected[fingerprint] = self._match(paths)
        if (layout := self._selected[fingerprint]) is None:
            return fingerprint, None, None
        return (
            fingerprint,
            layout.name,
            [t for part in layout.parts for t in part.read(record)],
        )

    def _match(self, paths: set[str]) -> Layout | None:
        for layout in self._layouts:
            if all(paths.issuperset(part.required_paths()) for part in layout.parts):
                return layout
        return None


def _get_values_at_path(record: object, path: str) -> list:
    values = [record]
    for segment in path.split("."):
        values = [
            value.get(segment.removesuffix(_ARRAY_WILDCARD))
            for value in values
            if isinstance(value, dict)
        ]
        if segment.endswith(_ARRAY_WILDCARD):
            values = [
                element
                for value in values
                if isinstance(value, list)
                for element in value
            ]
    return values


def _extract_text(record: object, *paths: str) -> str:
    """Join the text at `paths` with blank lines, replacing lone surrogates with `?`."""
    values = (value for path in paths for value in _get_values_at_path(record, path))
    texts = (
        json.dumps(value) if isinstance(value, bool) else value for value in values
    )
    joined = "\n\n".join(text for text in texts if text and isinstance(text, str))
    return joined.encode(errors="replace").decode()

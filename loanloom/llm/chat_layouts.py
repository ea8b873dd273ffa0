"""Declarative mappings from the JSON layouts of chat datasets to canonical turns, selected by schema fingerprint.

A field path identifies a value in a record: `messages[].content` is the `content` of every element of `messages`.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import xxhash

from loanloom.llm.chat_template import Turn


@dataclass(frozen=True)
class TurnRule:
    """A rule for extracting turns from a record.

    Attributes:
        text: Field paths that make up a turn's text. Their values are joined by blank lines, and non-string values
            are serialised as JSON. Within a path, `|` separates fallbacks, and the first one present is used.
        role: Fixed role for the turn, used when `role_at` is not set.
        role_at: Field path of the role. A missing role becomes an empty string.
        each: Path of the elements to iterate over, yielding one turn each. The other paths are then relative to
            each element. If unset, the whole record yields one turn.
        aliases: Mapping from layout-specific role names to canonical ones.
        optional: Whether to skip turns with empty text.
    """

    text: tuple[str, ...]
    role: str = ""
    role_at: str | None = None
    each: str = ""
    aliases: Mapping[str, str] = field(default_factory=dict)
    optional: bool = False

    def of(self, record: object) -> Iterator[Turn]:
        for element in _get_path_values(record, self.each):
            role = _text(element, [self.role_at]) if self.role_at else self.role
            if (text := _text(element, self.text)) or not self.optional:
                yield self.aliases.get(role, role), text


@dataclass(frozen=True)
class Layout:
    """A chat layout that matches records with all `required` paths and extracts turns by applying `rules` in order."""

    name: str
    required: tuple[str, ...]
    rules: tuple[TurnRule, ...]

    def turns(self, record: object) -> list[Turn]:
        return [turn for rule in self.rules for turn in rule.of(record)]


_SYSTEM_RULE = TurnRule(("system|system_prompt",), "system", optional=True)
_ROLE_ALIASES = {"human": "user", "gpt": "assistant", "model": "assistant"}

# Layouts that are common in public instruction and chat datasets.
LAYOUTS = (
    Layout(
        "messages",
        ("messages[].role", "messages[].content"),
        (
            _SYSTEM_RULE,
            TurnRule(("content[].text|content",), role_at="role", each="messages[]"),
        ),
    ),
    Layout(
        "speakers",
        ("conversations[].from", "conversations[].value"),
        (
            _SYSTEM_RULE,
            TurnRule(
                ("value",),
                role_at="from",
                each="conversations[]",
                aliases=_ROLE_ALIASES,
            ),
        ),
    ),
    Layout(
        "parts",
        ("contents[].role", "contents[].parts[].text"),
        (
            _SYSTEM_RULE,
            TurnRule(
                ("parts[].text",),
                role_at="role",
                each="contents[]",
                aliases=_ROLE_ALIASES,
            ),
        ),
    ),
    Layout(
        "instruction",
        ("instruction", "output"),
        (
            _SYSTEM_RULE,
            TurnRule(("instruction", "input"), "user"),
            TurnRule(("output",), "assistant"),
        ),
    ),
    Layout(
        "instruction_response",
        ("instruction", "response"),
        (
            _SYSTEM_RULE,
            TurnRule(("instruction", "context"), "user"),
            TurnRule(("response",), "assistant"),
        ),
    ),
    Layout(
        "completion",
        ("prompt", "completion"),
        (
            _SYSTEM_RULE,
            TurnRule(("prompt",), "user"),
            TurnRule(("completion",), "assistant"),
        ),
    ),
    Layout(
        "prompt_response",
        ("prompt", "response"),
        (
            _SYSTEM_RULE,
            TurnRule(("prompt",), "user"),
            TurnRule(("response",), "assistant"),
        ),
    ),
    Layout(
        "question",
        ("question", "answer"),
        (
            _SYSTEM_RULE,
            TurnRule(("context", "question"), "user"),
            TurnRule(("answer",), "assistant"),
        ),
    ),
)


def field_paths(value: object, path: str = "") -> set[str]:
    """Recursively collect all field paths in a record, ignoring field order and list length."""
    if isinstance(value, dict):
        children = [
            (child, f"{path}.{name}" if path else name) for name, child in value.items()
        ]
    else:
        children = (
            [(child, f"{path}[]") for child in value] if isinstance(value, list) else []
        )
    return {
        field_path
        for child, child_path in children
        for field_path in (child_path, *field_paths(child, child_path))
    }


def fingerprint(paths: set[str]) -> str:
    return xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)).encode())


def choose_layout(paths: set[str], layouts: Sequence[Layout]) -> Layout | None:
    """Return the matching layout with the most required paths (the first on a tie), or None if none match."""
    matching_layouts = (
        layout for layout in layouts if paths.issuperset(layout.required)
    )
    return max(matching_layouts, key=lambda layout: len(layout.required), default=None)


def _get_path_values(record: object, path: str) -> list:
    values = [record]
    for segment in filter(None, path.replace("[]", ".[]").split(".")):
        if segment == "[]":
            values = [
                element
                for value in values
                if isinstance(value, list)
                for element in value
            ]
        else:
            values = [
                value[segment]
                for value in values
                if isinstance(value, dict) and value.get(segment) is not None
            ]
    return values


def _text(record: object, paths: Sequence[str]) -> str:
    parts = []
    for path in paths:
        values = next(
            filter(
                None,
                (_get_path_values(record, candidate) for candidate in path.split("|")),
            ),
            [],
        )
        parts += [
            value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
            for value in values
        ]
    # Replace lone surrogates, which JSON allows but UTF-8 can't encode.
    return "\n\n".join(filter(None, parts)).encode(errors="replace").decode()

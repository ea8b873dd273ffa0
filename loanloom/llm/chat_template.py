"""A reversible chat template that renders turns as text with a loss mask and parses them back losslessly."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import quote, unquote

Turn = tuple[str, str]

_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `opening`, role, `separator`, text, `closing`.

    Text is escaped by doubling backslashes and inserting a backslash after the first character of any opening or
    closing delimiter. This prevents a tokenizer from mistaking message content for a real delimiter.
    Roles are percent-encoded. The loss mask selects the text of turns with a role in `trained_roles`.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(delimiter) < 2 or "\\" in delimiter for delimiter in self.marks):
            raise ValueError(
                "A mark needs two or more characters besides white space, and no backslash."
            )
        if any(
            self.closing.startswith(self.closing[start:])
            for start in range(1, len(self.closing))
        ):
            raise ValueError(
                "The closing mark must not end as it begins, or a text's end could be taken for it."
            )
        if quote(self.separator[:1], safe="%") == self.separator[:1]:
            raise ValueError(
                "The separator must begin with a character that an encoded role can't hold."
            )

    @property
    def marks(self) -> tuple[str, str]:
        return self.opening.strip(), self.closing.strip()

    def escape(self, text: str) -> str:
        pattern = "|".join(
            f"{re.escape(delimiter[0])}(?={re.escape(delimiter[1:])})"
            for delimiter in self.marks
        )
        return re.sub(pattern, r"\g<0>\\", text.replace("\\", "\\\\"))

    @staticmethod
    def unescape(text: str) -> str:
        return _ESCAPE_PATTERN.sub(r"\1", text)

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Return the formatted text and its loss spans as zero-based, end-exclusive code point offsets."""
        parts, loss_spans, offset = [], [], 0
        for role, text in turns:
            header = f"{self.opening}{quote(role, safe='')}{self.separator}"
            body = self.escape(text)
            if role in self.trained_roles:
                loss_spans.append(
                    (offset + len(header), offset + len(header) + len(body))
                )
            parts += [header, body, self.closing]
            offset += len(header) + len(body) + len(self.closing)
        return "".join(parts), loss_spans

    def parse(self, formatted: str) -> list[Turn]:
        """Parse text produced by `render` back into the original turns."""
        *rendered_turns, remainder = formatted.split(self.closing)
        if remainder or not all(
            turn.startswith(self.opening) for turn in rendered_turns
        ):
            raise ValueError("The text was not written with this template.")
        fields = (
            turn.removeprefix(self.opening).split(self.separator, 1)
            for turn in rendered_turns
        )
        return [(unquote(role), self.unescape(text)) for role, text in fields]

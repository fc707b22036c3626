"""Chat templates for formatting conversations as delimited text and parsing them back."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.llm.arrays import slices
from leadloom.llm.columns import select_and_cast
from leadloom.llm.slabs import make_table_builder

LOSS_SPANS_TYPE = "array<struct<start: long, end: long>>"

_ESCAPE_PREFIX = "&#"
_ESCAPE_PATTERN = re.compile(r"&#(\d+);")


@dataclass(frozen=True)
class ChatTemplate:
    """A template that formats each turn as `opening`, role, newline, text and `closing`.

    Messages cannot inject either delimiter or any `reserved` control string, because its first
    character is escaped as a numeric character reference, as in `&#60;/s>`. The `&` of any `&#`
    already in the message is escaped the same way, which makes the escaping reversible.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    # Control strings from other common chat formats, which a tokenizer may also recognize.
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )
    trained_role: str = "assistant"

    def __post_init__(self):
        if any(
            not control or re.search(r"^\d|[&#;]", control) for control in self.controls
        ):
            raise ValueError(
                "A control string must not be empty, begin with a digit or have & # ;"
            )
        suffixes = [
            control[i:] for control in self.controls for i in range(1, len(control))
        ]
        pairs = [*product(suffixes, self.controls), (self.opening, self.closing)]
        if any(a.startswith(b) or b.startswith(a) for a, b in pairs):
            raise ValueError("Control strings must not be able to overlap.")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.opening, self.closing, *self.reserved

    def header(self, role: Column) -> Column:
        """Build a turn header from the opening delimiter, the escaped role and a newline."""
        return F.concat(F.lit(self.opening), self.escape(role, "\n"), F.lit("\n"))

    def escape(self, text: Column, *extra_controls: str) -> Column:
        """Escape the template's control strings and any `extra_controls` in `text`."""
        for control in (_ESCAPE_PREFIX, *self.controls, *extra_controls):
            text = F.replace(
                text, F.lit(control), F.lit(f"&#{ord(control[0])};{control[1:]}")
            )
        return text

    def parse(self, formatted: str) -> list[dict[str, str]]:
        """Parse a formatted conversation into the `role` and `text` of each turn."""
        turns = []
        for raw_turn in formatted.split(self.closing)[:-1]:
            role, _, text = raw_turn.removeprefix(self.opening).partition("\n")
            turns.append({"role": unescape(role), "text": unescape(text)})
        return turns


def unescape(text: str) -> str:
    """Undo `ChatTemplate.escape`."""
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1])), text)


def parse_formatted_chats(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Reconstruct conversations using only their formatted `text` and `loss_spans`.

    Each row keeps `conv_id`, `branch`, `n_turns` and `turns_before`, and gains the formatted text
    length `n_chars`, the parsed `turns`, and the `loss_texts` selected by the loss mask. Turns and
    loss texts are unescaped.
    """
    passthrough_types = {
        "conv_id": "long",
        "branch": "long",
        "n_turns": "long",
        "turns_before": "long",
    }
    schema = (
        "conv_id long, branch long, n_turns long, turns_before long, n_chars long, "
        "turns array<struct<role: string, text: string>>, loss_texts array<string>"
    )
    build_table = make_table_builder(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, loss_spans = (
                batch["text"].to_pylist(),
                batch["loss_spans"].to_pylist(),
            )
            columns = {name: batch[name] for name in passthrough_types} | {
                "n_chars": list(map(len, texts)),
                "turns": list(map(template.parse, texts)),
                "loss_texts": [
                    [
                        unescape(text[span["start"] : span["end"]])
                        for span in spans or ()
                    ]
                    for text, spans in zip(texts, loss_spans)
                ],
            }
            yield from build_table(columns).to_batches()

    input_df = select_and_cast(
        formatted_df, **passthrough_types, text="string", loss_spans=LOSS_SPANS_TYPE
    )
    return input_df.mapInArrow(parse_batches, schema)

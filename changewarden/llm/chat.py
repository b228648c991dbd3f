"""Format conversations for supervised fine-tuning, with loss masks aligned by token offsets.

Each conversation is rendered in full and tokenized once, so its ids match what the model will see.
The spans of the target turns are then mapped to token spans by binary search.
"""

import re
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import AddedToken

from changewarden.errors import UsageError
from changewarden.llm.frames import map_slices, sanitize_text
from changewarden.llm.tokenizing import ID_TYPE, Vocabulary
from changewarden.operators.skew import split_by_size

# A turn is ``<turn>role<says>text</turn>``. The markers are added to the vocabulary in this order.
OPEN, SAYS, CLOSE = MARKERS = ("<turn>", "<says>", "</turn>")

_TURN = re.compile(f"{OPEN}(.*?){SAYS}(.*?){CLOSE}", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_UNNUMBERED_TURN = 2**63 - 1


def build_span_mask(spans: np.ndarray, token_spans: np.ndarray) -> np.ndarray:
    """Return a mask of tokens that overlap any span. Both inputs are sorted (start, end) rows."""
    spans = spans[spans[:, 0] < spans[:, 1]]
    starts = token_spans[:, 1].searchsorted(spans[:, 0], side="right")
    ends = token_spans[:, 0].searchsorted(spans[:, 1], side="left")
    mask = np.zeros(len(token_spans), bool)
    for start, end in zip(starts, ends):
        mask[start:end] = True
    return mask


class ChatTemplate:
    """Renders and parses turns, escaping text to prevent marker or special token injection."""

    def __init__(self, vocabulary: Vocabulary):
        self.tokenizer = vocabulary.tokenizer()
        self.tokenizer.add_special_tokens(
            [AddedToken(m, normalized=False) for m in MARKERS]
        )
        reserved = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        patterns = (
            f"{re.escape(text[0])}(?={re.escape(text[1:])})" for text in reserved
        )
        self._hazard = re.compile("|".join([r"\\", *patterns]))

    def escape(self, text: str) -> str:
        """Double each backslash and insert one after the first character of each special token."""
        return self._hazard.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Undo ``escape``."""
        return _ESCAPED.sub(r"\1", text)

    def render(self, turns: Iterable[tuple[str, str]]) -> tuple[str, np.ndarray]:
        """Render (role, text) pairs, returning the formatted text and the span of each turn's body."""
        rendered, spans, length = [], [], 0
        for role, text in turns:
            header = f"{OPEN}{self.escape(role)}{SAYS}"
            body = self.escape(text)
            rendered += [header, body, CLOSE]
            spans.append((length + len(header), length + len(header) + len(body)))
            length += len(header) + len(body) + len(CLOSE)
        return "".join(rendered), np.array(spans).reshape(-1, 2)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse text produced by ``render`` back into (role, text) pairs."""
        return [tuple(map(self.unescape, turn)) for turn in _TURN.findall(formatted)]

    def learned_text(self, ids: bytes, loss_mask: bytes) -> str:
        """Decode and unescape the tokens selected by the loss mask."""
        target_ids = np.frombuffer(ids, ID_TYPE)[np.frombuffer(loss_mask, bool)]
        return self.unescape(
            self.tokenizer.decode(target_ids.tolist(), skip_special_tokens=False)
        )


def _split_long_conversations(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Range-partition oversized conversations, then split each partition by cumulative size."""
    window = Window.partitionBy("conv_id", "stretch").orderBy("turn", "role", "text")
    running_bytes = F.sum("bytes").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        turns.repartitionByRange("conv_id", "turn", "role")
        .withColumn("stretch", F.spark_partition_id().cast("long"))
        .withColumn(
            "part", F.shiftleft("stretch", 32) + F.floor(running_bytes / part_bytes)
        )
        .drop("stretch")
    )


def _group_conversations(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Return the sorted ``turns`` and total ``bytes`` for each conversation and ``part``."""
    size = F.octet_length("role") + F.octet_length("text") + sum(map(len, MARKERS))
    sized_turns = turns.select(
        F.col("conv_id").cast("long"),
        F.coalesce(F.col("turn").cast("long"), F.lit(_UNNUMBERED_TURN)).alias("turn"),
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
        F.lit(0).cast("long").alias("part"),
    ).withColumns({"bytes": size, "key": F.xxhash64("conv_id")})
    small, large = split_by_size(sized_turns, "key", part_bytes, size=F.col("bytes"))
    parts = (
        small
        if large is None
        else small.unionByName(_split_long_conversations(large, part_bytes))
    )
    return parts.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"),
        F.sum("bytes").alias("bytes"),
    )


def format_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    target_roles: Sequence[str] = ("assistant",),
    train_on_end_marker: bool = True,
    part_bytes: int = 1 << 20,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    Returns ``conv_id``, ``part``, the ``formatted`` text, its ``ids``, and a ``loss_mask`` with one
    byte per token: 1 for text from ``target_roles`` and, with ``train_on_end_marker``, for its
    closing marker. A conversation of up to ``part_bytes`` produces one row, with part 0. Larger
    ones are split at turn boundaries into rows of about that size to bound task memory.
    Concatenating them in ``part`` order gives exactly the full conversation's text, ids and mask.

    A null text or role is treated as empty, and long texts are never split. Null turn numbers sort
    last, and ties are broken by role and text. Duplicate rows become repeated turns. Rows with a
    null ``conv_id`` form one conversation. Other columns are ignored. Empty input gives empty output.
    """
    if part_bytes < 1:
        raise UsageError("part_bytes must be at least 1")

    def encode_batches(batches):
        template = ChatTemplate(vocabulary)
        for batch in batches:
            examples = []
            for messages in batch["turns"].to_pylist():
                formatted, spans = template.render(
                    (turn["role"], turn["text"]) for turn in messages
                )
                spans = spans[[turn["role"] in target_roles for turn in messages]]
                spans[:, 1] += len(CLOSE) * train_on_end_marker
                encoding = template.tokenizer.encode(
                    formatted, add_special_tokens=False
                )
                mask = build_span_mask(spans, np.array(encoding.offsets))
                ids = np.array(encoding.ids, ID_TYPE)
                examples.append((formatted, ids.tobytes(), mask.tobytes()))
            yield batch["conv_id"], batch["part"], *zip(*examples)

    schema = "conv_id long, part long, formatted string, ids binary, loss_mask binary"
    return map_slices(
        _group_conversations(turns, part_bytes),
        encode_batches,
        schema,
        sized_by="bytes",
    )

"""Format conversations as training windows and read them back.

A conversation longer than the token budget becomes several windows that end
between turns. Running sums of turn tokens say where: a window repeats the
system turn and some recent history, then adds new turns while they fit. Only
new assistant texts lie under the loss mask, so each is learned once.

Both directions pass over sorted rows and hold one window at a time, whatever
the length of a conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = "</s>"
# strings that models read as control tokens, cut after their first letter
CONTROL = re.compile(r"([<\[])(\\*)(\||/s>|s>|INST\]|/INST\])")
ESCAPED = re.compile(r"([<\[])(\\*)\\(\||/s>|s>|INST\]|/INST\])")
TURN = re.compile(r"<\|(.*?)\|>\n(.*?)</s>", re.DOTALL)
BATCH = 256
WINDOWS = pa.schema([
    ("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("n_repeated", pa.int32()),
    ("loss_starts", pa.list_(pa.int64())), ("loss_ends", pa.list_(pa.int64())),
])
WINDOW_COLUMNS = "conv_id long, window long, text string, n_repeated int, loss_starts array<long>, loss_ends array<long>"
DIGESTS = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
    ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
])


def escape(text: str) -> str:
    """Break control strings by a backslash after their first letter."""
    return CONTROL.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


@dataclass
class Turn:
    role: str
    text: str
    upto: int
    tokens: int


@dataclass
class Windows:
    """Turns of one conversation on their way into windows."""

    conv_id: int | None
    budget: int
    history: int
    system: Turn | None = None
    recent: deque[Turn] = field(default_factory=deque)
    new: list[Turn] = field(default_factory=list)
    repeated: list[Turn] = field(default_factory=list)
    upto: int = 0
    count: int = 0

    def add(self, role: str, text: str) -> Iterator[dict]:
        tokens = len(text.split()) + 2
        self.upto += tokens
        turn = Turn(role, text, self.upto, tokens)
        if self.new and sum(t.tokens for t in self.repeated) + turn.upto - self.new[0].upto + self.new[0].tokens > self.budget:
            yield self.flush()
            room = min(self.history, self.budget - tokens - (self.system.tokens if self.system else 0))
            last = self.upto - tokens
            kept = [t for t in self.recent if last - t.upto + t.tokens <= room and t is not self.system]
            self.repeated = [self.system, *kept] if self.system else kept
        if self.upto == tokens and role == "system":
            self.system = turn
        self.new.append(turn)
        self.recent.append(turn)
        while self.upto - self.recent[0].upto + self.recent[0].tokens > self.history and len(self.recent) > 1:
            self.recent.popleft()

    def flush(self) -> dict:
        parts, starts, ends, size = [], [], [], 0
        for k, turn in enumerate([*self.repeated, *self.new]):
            head, body = f"<|{escape(turn.role)}|>\n", escape(turn.text)
            if turn.role == "assistant" and k >= len(self.repeated):
                starts.append(size + len(head))
                ends.append(size + len(head) + len(body))
            parts += [head, body, END]
            size += len(head) + len(body) + len(END)
        row = (self.conv_id, self.count, "".join(parts), len(self.repeated), starts, ends)
        self.new, self.count = [], self.count + 1
        return dict(zip(WINDOWS.names, row, strict=True))


def format_conversations(turns: DataFrame, budget: int = 2048, history: int = 512) -> DataFrame:
    """Training windows of all conversations (``conv_id, turn, role, text``).

    Tokens are counted as words and two marks per turn. Windows stay within
    ``budget`` unless the system turn and one new turn alone exceed it; at most
    ``history`` tokens of earlier turns repeat. Rows are ordered by ``turn``,
    null first, then role and text; repeated rows are turns of their own. Null
    roles and texts are empty. Rows without ``conv_id`` form one conversation.
    Returns ``conv_id, window, text, n_repeated`` (leading turns seen before),
    ``loss_starts`` and ``loss_ends`` (code points of ``text``).
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rows = None, []
        for batch in batches:
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now is None or now.conv_id != conv_id:
                    rows += [now.flush()] if now else []
                    now = Windows(conv_id, budget, history)
                rows += now.add(role or "", text or "")
                if len(rows) >= BATCH:
                    yield pa.RecordBatch.from_pylist(rows, WINDOWS)
                    rows = []
        rows += [now.flush()] if now else []
        yield pa.RecordBatch.from_pylist(rows, WINDOWS)

    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(write, WINDOW_COLUMNS)


class Digest:
    """Checksums of one conversation, taken window by window."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.turns, self.loss = conv_id, hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted = 0

    def add(self, text: str, n_repeated: int, starts: list[int], ends: list[int]) -> None:
        for role, body in TURN.findall(text)[n_repeated:]:
            self.turns.update(f"{unescape(role)}\n{unescape(body)}\n".encode())
            self.n_turns += 1
        for start, end in zip(starts, ends, strict=True):
            learned = unescape(text[start:end])
            self.loss.update(learned.encode())
            self.loss_chars += len(learned)
        self.formatted += len(text)

    def row(self) -> dict:
        values = (self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted)
        return dict(zip(DIGESTS.names, values, strict=True))


def read_back(windows: DataFrame) -> DataFrame:
    """What each conversation says, and what is learned of it, by its windows."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rows = None, []
        for batch in batches:
            for conv_id, *window in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now is None or now.conv_id != conv_id:
                    rows += [now.row()] if now else []
                    now = Digest(conv_id)
                now.add(*window)
            yield pa.RecordBatch.from_pylist(rows, DIGESTS)
            rows = []
        yield pa.RecordBatch.from_pylist([now.row()] if now else [], DIGESTS)

    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return ordered.select("conv_id", "text", "n_repeated", "loss_starts", "loss_ends").mapInArrow(read, schema)


def conversation_report(turns: DataFrame) -> DataFrame:
    """Format all conversations and return what their windows say."""
    return read_back(format_conversations(turns))

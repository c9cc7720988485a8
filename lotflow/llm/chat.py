"""Format conversations for training: a state machine over roles, driven by a declarative template.

The template says what stands before and after a turn and which roles carry loss. Text that looks
like a control string is escaped and can be restored exactly. Turns pass through in order, one at a
time, so a conversation may be longer than a task's memory.
"""

from __future__ import annotations

import hashlib
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """`{role}` in `before` and `after` stands for the turn's role."""

    before: str = "<|im_start|>{role}\n"
    after: str = "<|im_end|>\n"
    controls: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    loss_roles: frozenset = frozenset({"assistant"})
    # which roles may follow a role; "" is the start and, as a follower, the end
    follows: dict = field(default_factory=lambda: {
        "": {"system", "user"}, "system": {"user"}, "user": {"assistant", ""}, "assistant": {"user", "tool", ""}, "tool": {"assistant"}})

    def escape(self, text: str) -> str:
        r"""Double each backslash and put one behind the first character of each control string."""
        starts = "|".join(re.escape(c) for c in self.controls)
        return re.sub(rf"(?={starts})(.)", r"\1" + r"\\", text.replace("\\", "\\\\"), flags=re.DOTALL)

    def restore(self, text: str) -> str:
        return re.sub(r"\\(\\?)", r"\1", text)


SEGMENTS = "conv_id long, turn_no long, segment string, text string, loss boolean, in_order boolean"


def formatted_segments(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """The text of each conversation in segments: before, text and after each turn, with loss flags.

    Rows are taken by turn, ties by role and text, with null first. A null text is empty and a null
    role is the empty role. `in_order` is false for a turn whose role may not follow the one before
    it. All turns are kept. Rows without a conv_id form one conversation.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, role_before, number = object(), "", 0
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv_id != conversation:
                    conversation, role_before, number = conv_id, "", 0
                valid = role in template.follows.get(role_before, ())
                name = template.escape(role)
                for part, value in (("before", template.before.format(role=name)), ("text", template.escape(text)),
                                    ("after", template.after.format(role=name))):
                    rows.append((conv_id, number, part, value, part == "text" and role in template.loss_roles, valid))
                role_before, number = role, number + 1
            yield _batch(rows, SEGMENTS)

    ordered = (turns.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(run, SEGMENTS)


_TYPES = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, _TYPES[t]) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])


SUMMARY = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean"


def read_back(segments: DataFrame, template: Template = Template()) -> DataFrame:
    """Per conversation, digests of its turns and of the text that carries loss, from the output alone.

    Takes the rows as `formatted_segments` leaves them: together by conversation and in order.
    """
    head, tail = template.before.split("{role}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        names = [f.split()[0] for f in SEGMENTS.split(", ")]
        for batch in batches:
            done = []
            for conv_id, _, part, text, loss, valid in zip(*(batch.column(c).to_pylist() for c in names)):
                if state is None or state[0] != conv_id:
                    if state:
                        done.append(_summary(state))
                    state = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                state[5] += len(text)
                state[6] &= valid
                if part == "before":
                    state[1] += 1
                    state[2].update(f"{template.restore(text[len(head):len(text) - len(tail)])}\n".encode())
                elif part == "text":
                    plain = template.restore(text)
                    state[2].update(f"{plain}\n".encode())
                    if loss:
                        state[3] += len(plain)
                        state[4].update(plain.encode())
            yield _batch(done, SUMMARY)
        if state:
            yield _batch([_summary(state)], SUMMARY)

    return segments.mapInArrow(run, SUMMARY)


def _summary(state: list) -> tuple:
    return tuple(s.hexdigest() if hasattr(s, "hexdigest") else s for s in state)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and read them back."""
    return read_back(formatted_segments(turns))


cloudpickle.register_pickle_by_value(sys.modules[__name__])

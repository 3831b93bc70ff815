"""Chat formatting by prefix and target: every assistant turn becomes an example with all earlier turns as its context.

Only ``target`` is trained on. Each context is written out in full, so examples
grow with the square of a conversation's turns. Conversations are read in turn
order as a stream that holds one conversation's text at a time.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: ``TURN role TEXT text END`` frames a turn.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
#: The first character of strings that this or other chat templates use as controls.
_CONTROL = re.compile(r"<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])")
#: Examples are passed on in batches of about this many characters.
_BATCH_CHARS = 1 << 22
_EXAMPLES = "part long, context string, target string"
_DIGESTS = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    r"""Breaks up control strings: ``\`` becomes ``\e``, and ``\_`` follows a control's first character."""
    return _CONTROL.sub(r"\g<0>\\_", text.replace("\\", "\\e"))


def unescape(text: str) -> str:
    return text.replace("\\_", "").replace("\\e", "\\")


def _streamed(rows: DataFrame, order: list[str], function, added: str, in_order: bool = False) -> DataFrame:
    """Applies ``function`` to the batches of partitions that hold whole conversations in order."""
    kind = rows.schema["conv_id"].dataType.simpleString()
    dealt = rows if in_order else rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)
    return dealt.mapInArrow(function, f"conv_id {kind}, {added}")


def expand_replies(conversations: DataFrame) -> DataFrame:
    """One row per assistant turn: ``conv_id``, ``part``, ``context`` with all earlier turns, and ``target``.

    Turns are taken by ``turn``, ties by role and text. A null role or text is
    empty, and rows without ``conv_id`` form one conversation. What follows the
    last assistant turn makes a last row without target.
    """
    names = ["conv_id", "part", "context", "target"]

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, part, before, held, out, size = None, 0, "", [], [], 0
        types = [pa.int64(), pa.int64(), pa.string(), pa.string()]
        for batch in batches:
            types[0] = batch.schema.field("conv_id").type
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if current != (conv,):
                    if held:
                        out.append((current[0], part, "".join(held), None))
                    current, part, before, held = (conv,), 0, "", []
                text = escape(text or "")
                held.append(f"{TURN}{escape(role or '')}{TEXT}")
                if role == "assistant":
                    before += "".join(held)
                    out.append((conv, part, before, text))
                    size += len(before) + len(text)
                    before, part, held = before + text, part + 1, [END]
                    if size > _BATCH_CHARS:
                        yield _batch(out, names, types)
                        out, size = [], 0
                else:
                    held += [text, END]
            yield _batch(out, names, types)
            out, size = [], 0
        if held:
            yield _batch([(current[0], part, "".join(held), None)], names, types)

    return _streamed(conversations.select("conv_id", "turn", "role", "text"), ["turn", "role", "text"], expand, _EXAMPLES)


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names)


def read_back(examples: DataFrame, in_order: bool = False) -> DataFrame:
    """Reads conversations from their examples: counts and digests of all turns, and of the text that is trained on.

    The last example and what follows it hold all turns. ``turns_sha256`` covers role, line feed,
    text, line feed of each turn; ``loss_sha256`` all targets end to end; both without escapes.
    ``formatted_chars`` is the length of all examples. ``in_order`` says that the rows come straight
    from ``expand_replies``, so that they need not be dealt out and sorted again.
    """
    names = ["conv_id", *(x.split()[0] for x in _DIGESTS.split(", "))]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, out, last, rest, loss = None, [], ("", ""), "", None
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        chars = formatted = 0

        def close() -> None:
            turns, framed = hashlib.sha256(), "".join([*last, rest]).split(TURN)[1:]
            for turn in framed:
                role, _, text = turn.partition(TEXT)
                turns.update(f"{unescape(role)}\n{unescape(text.removesuffix(END))}\n".encode())
            out.append((current[0], len(framed), turns.hexdigest(), chars, loss.hexdigest(), formatted))

        for batch in batches:
            types[0] = batch.schema.field("conv_id").type
            for conv, context, target in zip(*(batch.column(c) for c in ("conv_id", "context", "target")), strict=True):
                conv, context, target = conv.as_py(), context.as_py(), target.as_py()
                if current != (conv,):
                    if current:
                        close()
                    current, last, rest, loss = (conv,), ("", ""), "", hashlib.sha256()
                    chars = formatted = 0
                formatted += len(context) + len(target or "")
                if target is None:
                    rest = context
                else:
                    last = (context, target)
                    trained = unescape(target)
                    chars += len(trained)
                    loss.update(trained.encode())
            yield _batch(out, names, types)
            out = []
        if current:
            close()
            yield _batch(out, names, types)

    return _streamed(examples, ["part"], read, _DIGESTS, in_order)

"""Chat formatting: conversations as token ids with a mask of what a model should learn to say.

The parts of a turn are encoded separately and joined with reserved ids, so no
text can turn into a mark.  Read as text, a turn is

    ### Assistant: <text></turn>

and a mark that occurs inside a text gets a backslash before it (a further one
where backslashes already precede it), which reading takes off again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilelab.llm.batches import map_batches, tokenizer_file
from profilelab.llm.byte_tokens import byte_tokenizer, encode_bytes

#: Roles with a mark of their own.  Other roles are written out between OTHER_ROLE and TEXT_STARTS.
ROLES = ("system", "user", "assistant", "tool")
OTHER_ROLE, TEXT_STARTS, TURN_ENDS = "### Role: ", " ### Text: ", "</turn>\n"
MARKS = (*(f"### {role.capitalize()}: " for role in ROLES), OTHER_ROLE, TEXT_STARTS, TURN_ENDS)
LEARNED_ROLE = "assistant"
#: A mark's text counts as one without its outer white space too.
CONTROL = "|".join(re.escape(mark.strip()) for mark in MARKS)
TO_ESCAPE, ESCAPED = re.compile(rf"(\\*(?:{CONTROL}))"), re.compile(rf"\\(\\*(?:{CONTROL}))")


def escape(text: str) -> str:
    return TO_ESCAPE.sub(r"\\\1", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def loss_masks(starts: np.ndarray, ends: np.ndarray, total: int) -> np.ndarray:
    """True from each start to before its end, by the prefix sum of +1 and -1 at these places."""
    steps = np.zeros(total + 1, dtype=np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1]) > 0


def format_turns(conversations: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """One row per turn: ``ids``, ``loss_mask`` (one value per id) and ``formatted_chars``, the turn's length as text.

    A conversation's training text is its turns' ids in order.  Null roles and
    texts count as empty, repeated turns are formatted each, and columns other
    than conv_id, turn, role and text are ignored.
    """
    shipped = conversations.sparkSession.sparkContext.broadcast(tokenizer_file("byte_bpe_50k.json", tokenizer))

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_tokenizer(shipped.value)
        reserved = {mark: np.array([encoding.max_token_value + 1 + i], dtype=np.uint32) for i, mark in enumerate(MARKS)}
        for batch in batches:
            parts, ends, learned, chars, total = [], [0], [], [], 0
            for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True):
                role, text = role or "", escape(text or "")
                content = encode_bytes(shipped.value, text, special=False)
                if role in ROLES:
                    mark = MARKS[ROLES.index(role)]
                    turn, written = [reserved[mark]], len(mark)
                else:
                    name = escape(role)
                    turn = [reserved[OTHER_ROLE], encode_bytes(shipped.value, name, special=False), reserved[TEXT_STARTS]]
                    written = len(OTHER_ROLE) + len(name) + len(TEXT_STARTS)
                start = total + sum(map(len, turn))
                if role == LEARNED_ROLE:
                    learned.append((start, start + len(content)))
                parts += [*turn, content, reserved[TURN_ENDS]]
                total = start + len(content) + 1
                ends.append(total)
                chars.append(written + len(text) + len(TURN_ENDS))
            ids = np.concatenate([np.zeros(0, np.uint32), *parts]).astype(np.int32)
            starts, stops = np.array(learned, dtype=np.int64).reshape(-1, 2).T
            cuts = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), pa.ListArray.from_arrays(cuts, pa.array(ids)),
                 pa.ListArray.from_arrays(cuts, pa.array(loss_masks(starts, stops, total))), pa.array(chars, pa.int64())],
                names=["conv_id", "turn", "ids", "loss_mask", "formatted_chars"])

    rows = conversations.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), "role", "text")
    return map_batches(rows, assemble, "conv_id bigint, turn bigint, ids array<int>, loss_mask array<boolean>, formatted_chars bigint")


def read_turns(formatted: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Formatted turns back as ``role``, ``text`` and ``learned`` (the text under the loss mask), from their ids alone."""
    shipped = formatted.sparkSession.sparkContext.broadcast(tokenizer_file("byte_bpe_50k.json", tokenizer))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_tokenizer(shipped.value)
        first_mark = encoding.max_token_value + 1
        text_of = lambda ids: unescape(encoding.decode_bytes(ids.tolist()).decode())
        for batch in batches:
            rows = []
            for ids, mask in zip(batch.column("ids"), batch.column("loss_mask"), strict=True):
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
                marks = np.flatnonzero(ids >= first_mark)
                opening = int(ids[marks[0]]) - first_mark
                role = ROLES[opening] if opening < len(ROLES) else text_of(ids[marks[0] + 1:marks[1]])
                rows.append((role, text_of(ids[marks[-2] + 1:marks[-1]]), text_of(ids[mask])))
            columns = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), *(pa.array(column, pa.string()) for column in columns), batch.column("formatted_chars")],
                names=["conv_id", "turn", "role", "text", "learned", "formatted_chars"])

    return map_batches(formatted, read, "conv_id bigint, turn bigint, role string, text string, learned string, formatted_chars bigint")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """One row per conversation: its number of turns, and lengths and digests of all and of the learned text.

    Rows stream through in order and only running digests are held, so a
    conversation may have any number of turns.  Turns of one number follow by
    role and text.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, started, done = None, False, []

        def close():
            if started:
                done.append((current, n_turns, every.hexdigest(), loss_chars, loss.hexdigest(), chars))

        for batch in batches:
            for row in batch.to_pylist():
                if not started or row["conv_id"] != current:
                    close()
                    current, started, n_turns, loss_chars, chars = row["conv_id"], True, 0, 0, 0
                    every, loss = hashlib.sha256(), hashlib.sha256()
                n_turns, loss_chars, chars = n_turns + 1, loss_chars + len(row["learned"]), chars + row["formatted_chars"]
                every.update(f"{row['role']}\n{row['text']}\n".encode())
                loss.update(row["learned"].encode())
            if done:
                yield as_batch(done)
                done = []
        close()
        if done:
            yield as_batch(done)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
                                          names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return map_batches(ordered, digest, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back from the output, and digest what was read."""
    return conversation_digests(read_turns(format_turns(conversations)))

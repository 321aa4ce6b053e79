"""Chat conversations as token sequences for training.

Every turn becomes a mark, the speaker's role, a mark, what is said, and an end
mark.  Marks are token ids of their own, reserved beyond the vocabulary.  Role and
text are encoded separately and the marks spliced in between, so no text can
make one up, and no token spans two turns.  The loss mask follows from sums over
where learned texts begin and end.

Text that looks like a mark is harmless as tokens, but not once tokens are shown
as text or given to other software.  Such strings get an escape character inside
and lose it again when turns are read back.

A turn is one row, so a conversation of any length is spread over rows; it is
its turns in order.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Marks before a role, before a text and after it; their ids follow the vocabulary's.
MARKS = ("<|turn|>", "<|says|>", "<|end|>")
#: Control strings of common templates, which are escaped as well.
FOREIGN = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
ESCAPE = "\\"
#: Characters that are encoded at once; the tokenizer fails on very long runs of white space.
BLOCK = 1 << 16


def _escapes(controls: tuple[str, ...]) -> re.Pattern[str]:
    """The first character of a control string and the escapes after it."""
    ends = "|".join(f"(?<={re.escape(c[0])}){re.escape(ESCAPE)}*(?={re.escape(c[1:])})" for c in controls)
    return re.compile(ends)


def escape(text: str, controls: tuple[str, ...] = MARKS + FOREIGN) -> str:
    """``text`` with one more escape character in every control string, escaped or not."""
    return _pattern(controls).sub(lambda m: m.group() + ESCAPE, text)


def unescape(text: str, controls: tuple[str, ...] = MARKS + FOREIGN) -> str:
    return _pattern(controls).sub(lambda m: m.group()[1:], text)


_pattern = lru_cache(maxsize=8)(_escapes)


@lru_cache(maxsize=2)
def _vocabulary(ranks: bytes) -> tiktoken.Encoding:
    known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=known, special_tokens={})


def _encode(vocabulary: tiktoken.Encoding, text: str) -> list[int]:
    ids: list[int] = []
    for i in range(0, len(text), BLOCK):
        ids += vocabulary.encode_ordinary(text[i : i + BLOCK])
    return ids


def _assemble(vocabulary: tiktoken.Encoding, roles: list[str], texts: list[str], learned: tuple[str, ...]) -> pd.DataFrame:
    """(ids, loss) of each turn."""
    turn, says, end = ([vocabulary.n_vocab + i] for i in range(len(MARKS)))
    pieces = [
        ids for role, text in zip(roles, texts, strict=True)
        for ids in (turn, _encode(vocabulary, escape(role)), says, _encode(vocabulary, escape(text)), end)
    ]
    ends = np.cumsum([len(ids) for ids in pieces]).reshape(-1, 5)
    # Up by one where a learned text begins, down by one where it ends.
    steps = np.zeros(ends[-1, -1] + 1, dtype=np.int64)
    chosen = np.array([role in learned for role in roles])
    np.add.at(steps, ends[chosen, 2], 1)
    np.add.at(steps, ends[chosen, 3], -1)
    ids, loss, cuts = np.concatenate(pieces).astype(np.int32), np.cumsum(steps[:-1]) > 0, ends[:-1, -1]
    return pd.DataFrame({"ids": pd.Series(np.split(ids, cuts), dtype=object), "loss": pd.Series(np.split(loss, cuts), dtype=object)})


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def format_turns(turns: DataFrame, ranks_path: str, learned: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """(conv_id, turn, ids, loss) for every row of ``turns`` (conv_id, turn, role, text).

    ``ranks_path`` names a vocabulary file with a token in base 64 and its rank
    on each line.  ``loss`` is true for the tokens of texts whose role is in
    ``learned``.  NULL roles and texts count as empty.  Repeated rows are turns
    of their own.  Other columns are ignored.
    """
    ranks = _read(ranks_path)

    @F.pandas_udf("ids array<int>, loss array<boolean>")
    def assemble(role: pd.Series, text: pd.Series) -> pd.DataFrame:
        if not len(role):
            return pd.DataFrame({"ids": [], "loss": []}, dtype=object)
        return _assemble(_vocabulary(ranks), role.tolist(), text.tolist(), learned)

    said = assemble(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    return turns.select("conv_id", "turn", said.alias("_turn")).select("conv_id", "turn", "_turn.*")


def read_turns(formatted: DataFrame, ranks_path: str) -> DataFrame:
    """(conv_id, turn, role, text, learned, formatted) read from the tokens of ``format_turns``.

    ``learned`` is the text under the loss mask, NULL if there is none, and
    ``formatted`` shows all tokens as text, with marks and escapes.
    """
    ranks = _read(ranks_path)

    @F.pandas_udf("role string, text string, learned string, formatted string")
    def read(ids: pd.Series, loss: pd.Series) -> pd.DataFrame:
        vocabulary = _vocabulary(ranks)
        rows = []
        for tokens, mask in zip(ids, loss, strict=True):
            says = int(np.argmax(tokens == vocabulary.n_vocab + 1))
            role, text = vocabulary.decode(tokens[1:says]), vocabulary.decode(tokens[says + 1 : -1])
            learned = unescape(vocabulary.decode(tokens[mask])) if mask.any() else None
            rows.append((unescape(role), unescape(text), learned, f"{MARKS[0]}{role}{MARKS[1]}{text}{MARKS[2]}"))
        return pd.DataFrame(rows, columns=["role", "text", "learned", "formatted"], dtype=object)

    return formatted.select("conv_id", "turn", read("ids", "loss").alias("_turn")).select("conv_id", "turn", "_turn.*")


def summarise(read: DataFrame) -> DataFrame:
    """One row for each conversation of ``read_turns``, to compare it with its source.

    ``turns_sha256`` covers role and text of all turns, a line end after each,
    and ``loss_sha256`` the learned texts, joined without anything between.
    Turns come in the order of ``turn``, NULL first, then of their formatted
    text.  Rows without a conv_id form a conversation.

    Digests are carried from batch to batch, so a task never holds a whole
    conversation.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, counts, turns, loss = None, [0, 0, 0], hashlib.sha256(), hashlib.sha256()

        def row() -> tuple:
            return at[1:] or None, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]

        for batch in batches:
            done = []
            for key, role, text, learned, formatted in batch.itertuples(index=False):
                if key != at:
                    if at is not None:
                        done.append(row())
                    at, counts, turns, loss = key, [0, 0, 0], hashlib.sha256(), hashlib.sha256()
                turns.update(f"{role}\n{text}\n".encode())
                loss.update((learned or "").encode())
                counts = [counts[0] + 1, counts[1] + len(learned or ""), counts[2] + len(formatted)]
            yield pd.DataFrame(done, columns=names)
        if at is not None:
            yield pd.DataFrame([row()], columns=names)

    # Ids are text in tasks, since pandas turns integers with NULLs into doubles.
    key = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("="))
    return (
        read.withColumn("_key", key)
        .repartition("_key")
        .sortWithinPartitions("_key", "turn", "formatted")
        .select("_key", "role", "text", "learned", "formatted")
        .mapInPandas(
            digest, "conv_id string, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
        )
        .withColumn("conv_id", F.col("conv_id").cast(read.schema["conv_id"].dataType))
    )

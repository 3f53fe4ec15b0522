"""Formatting conversations so that they can be read back exactly.

A turn is written as ``[INST]role[/INST]text</s>``.  Each rendered turn is
parsed again; where the parser does not return the turn it came from, because
role or text hold control strings, these are escaped and the turn is rendered
anew.  As every turn on its own parses to exactly itself, so does any sequence
of turns.  Turns are therefore formatted row by row, and a conversation of any
length needs no more memory than its longest turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_library
from ..sources.tables import read_table

TURN = re.compile(r"\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)
#: A control string, with any number of backslashes after its first character.
PLAIN = re.compile(r"([\[<]\\*)(/?INST\]|/?s>)")
ESCAPED = re.compile(r"([\[<]\\*)\\(/?INST\]|/?s>)")

FORMATTED = "formatted string, loss_start int, loss_end int"
DIGESTS = (
    "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def escape(text: str) -> str:
    """Break every control string in a text with one more backslash."""
    return PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """Take one backslash out of every control string that has any; undoes :func:`escape`."""
    return ESCAPED.sub(r"\1\2", text)


def parse(formatted: str) -> list[tuple[str, str]] | None:
    """The (role, text) turns of a formatted text, or None if it is not a sequence of turns."""
    turns, at = [], 0
    while at < len(formatted):
        found = TURN.match(formatted, at)
        if not found:
            return None
        turns.append((unescape(found[1]), unescape(found[2])))
        at = found.end()
    return turns


def render(role: str, text: str) -> tuple[str, int]:
    """A formatted turn that parses to (role, text), and where its text begins."""
    head, body = role, text
    for _ in range(2):
        start = f"[INST]{head}[/INST]"
        formatted = f"{start}{body}</s>"
        if parse(formatted) == [(role, text)]:
            return formatted, len(start)
        head, body = escape(head), escape(body)
    raise ValueError(f"turn cannot be read back: {formatted[:200]!r}")


def format_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (columns role and text) with formatted, loss_start and loss_end.

    The formatted turns of a conversation, one after the other, are its
    training text.  ``loss_start`` and ``loss_end`` bound, in code points of
    ``formatted``, the text that the model learns to write; they are equal
    for turns that are not the assistant's.  A NULL role or text counts as
    empty.
    """
    ship_library(turns.sparkSession)

    @F.pandas_udf(FORMATTED)
    def formatted(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for role, text in zip(roles, texts, strict=True):
            line, start = render(role or "", text or "")
            rows.append((line, start, len(line) - len("</s>") if role == "assistant" else start))
        return pd.DataFrame(rows, columns=["formatted", "loss_start", "loss_end"])

    kept = [c for c in turns.columns if c not in ("formatted", "loss_start", "loss_end")]
    return turns.select(*kept, formatted("role", "text").alias("__f")).select(*kept, "__f.*")


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums up runs of rows with the same conv_id, holding one batch at a time."""
    conv, state = None, None

    def result() -> tuple:
        n, turns, chars, loss, length = state
        return conv, n, turns.hexdigest(), chars, loss.hexdigest(), length

    for batch in batches:
        done = []
        for row in batch.itertuples(index=False):
            if state is None or row.conv_id != conv:
                if state is not None:
                    done.append(result())
                conv, state = row.conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text in parse(row.formatted):
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
            learned = unescape(row.formatted[row.loss_start : row.loss_end])
            state[2] += len(learned)
            state[3].update(learned.encode())
            state[4] += len(row.formatted)
        yield pd.DataFrame(done, columns=[c.split()[0] for c in DIGESTS.split(", ")])
    if state is not None:
        yield pd.DataFrame([result()], columns=[c.split()[0] for c in DIGESTS.split(", ")])


def read_back(formatted: DataFrame) -> DataFrame:
    """One row per conversation with what its formatted turns hold, to compare with the source.

    ``turns_sha256`` covers role, line break, text, line break of each turn;
    ``loss_sha256`` and ``loss_chars`` cover the learned texts.  Rows are
    taken by turn; rows of one turn by role, then text.  Rows without an id
    are one conversation.  The rows of a
    conversation are sorted on disk and streamed, never held together.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    # As text, ids stay exact among NULLs in pandas.
    runs = ordered.select(F.col("conv_id").cast("string"), "formatted", "loss_start", "loss_end")
    digests = runs.mapInPandas(_digests, DIGESTS)
    return digests.withColumn("conv_id", F.col("conv_id").cast(formatted.schema["conv_id"].dataType))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format all turns and report per conversation what can be read back."""
    return read_back(format_turns(turns.select("conv_id", "turn", "role", "text")))


def conversation_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The digests of all conversations of a folder, read back from their formatted texts."""
    return format_conversations(read_table(spark, data_dir, "conversations"))

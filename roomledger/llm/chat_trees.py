"""Conversations as token sequences in which shared beginnings stand once.

Conversations are sorted by their turns, so those that begin alike are neighbours, in the order of a
depth-first walk through their prefix tree. Each one adds the tokens of the turns that it does not share with the one
before. Its tokens attend to intervals of earlier tokens, those of the shared turns, and their positions go on
where these end. A shard is a sequence of its own: its first conversation has all of its tokens.

A turn is written as ``<s>``, the role, a line break, the text and ``</s>``. These marks have token ids of their
own; where a role or text contains one, a backslash goes in behind the ``<``, which reading takes out again.
Only the texts of the trained role are under the loss mask, without marks.

Turns go by turn number (rows without one come last), then role and text; repeated rows are turns too. A null role
or text is empty. Rows with a null conversation id form one conversation. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.functions.tasks import ship_with_tasks
from roomledger.llm.byte_bpe import SPLIT_PATTERN
from roomledger.llm.worker import kept_by_worker

BEGIN, END = "<s>", "</s>"
#: Tokens of the rows that a task hands over at a time (a longer conversation goes by itself).
TOKENS_IN_BATCH = 200_000
SPANS = "array<struct<start: long, end: long>>"
SEQUENCES = f"conv_id long, shard int, slot long, start long, position long, token_ids array<int>, attends {SPANS}, loss {SPANS}"


def escape(text: str) -> str:
    """``text`` without marks; :func:`unescape` gives it back."""
    return re.sub(r"<(\\*/?s>)", r"<\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*/?s>)", r"<\1", text)


def escape_role(role: str) -> str:
    """A role without marks and line breaks."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], unescape(role))


class Template:
    """Turns to token ids and back; ``ranks`` is a byte-level vocabulary."""

    def __init__(self, ranks: dict[bytes, int], trained_role: str):
        self.begin, self.end = len(ranks), len(ranks) + 1
        marks = {BEGIN: self.begin, END: self.end}
        self.codec = tiktoken.Encoding("chat", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=marks)
        self.trained_role = trained_role

    def encode(self, role: str, text: str) -> tuple[list[int], tuple[int, int] | None]:
        """A turn's tokens, and where the text lies in them if it is trained on."""
        head = [self.begin, *self.codec.encode_ordinary(escape_role(role) + "\n")]
        body = self.codec.encode_ordinary(escape(text))
        return [*head, *body, self.end], (len(head), len(head) + len(body)) if role == self.trained_role else None

    def decode(self, ids: np.ndarray) -> str:
        return self.codec.decode_bytes(ids.tolist()).decode("utf-8")


def _template(ranks: dict[bytes, int], trained_role: str) -> Template:
    key = hashlib.sha256(repr((sorted(ranks.items()), trained_role)).encode()).hexdigest()
    return kept_by_worker(f"template_{key}", lambda: Template(ranks, trained_role))


def _batches(rows: Iterator[tuple[int, dict]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as batches of bounded size; each row comes with its number of tokens."""
    held, size = [], 0
    for tokens, row in rows:
        held.append(row)
        size += tokens
        if size >= TOKENS_IN_BATCH or len(held) >= 1000:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def sequences(turns: DataFrame, ranks: dict[bytes, int], trained_role: str = "assistant") -> DataFrame:
    """Token sequences of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``): one row a conversation.

    ``token_ids`` are the conversation's own tokens. They stand at ``start`` in the sequence of their ``shard``, and
    the first has position id ``position``. They attend to the tokens in ``attends`` (places in the sequence), and to
    those before them in ``token_ids``. ``loss`` has the parts of ``token_ids`` to train on. Within a shard, rows go by ``slot``.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict]]:
        template, shard = _template(ranks, trained_role), TaskContext.get().partitionId()
        start = slot = 0
        path: list[tuple] = []  # turns of the last conversation: role, text, start and length of its tokens
        for batch in batches:
            for key, given in zip(batch["conv_id"].to_pylist(), batch["turns"].to_pylist()):
                given = [(turn["role"], turn["text"]) for turn in given]
                shared = 0
                while shared < min(len(path), len(given)) and path[shared][:2] == given[shared]:
                    shared += 1
                del path[shared:]
                attends: list[dict] = []
                for _, _, at, length in path:
                    if attends and attends[-1]["end"] == at:
                        attends[-1]["end"] += length
                    else:
                        attends.append({"start": at, "end": at + length})
                ids: list[int] = []
                loss = []
                for role, text in given[shared:]:
                    own, trained = template.encode(role, text)
                    if trained:
                        loss.append({"start": len(ids) + trained[0], "end": len(ids) + trained[1]})
                    path.append((role, text, start + len(ids), len(own)))
                    ids += own
                position = sum(length for *_, length in path) - len(ids)
                row = (key, shard, slot, start, position, ids, attends, loss)
                yield len(ids), dict(zip(_SEQUENCE.names, row))
                start, slot = start + len(ids), slot + 1

    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    whole = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # Each digest has one length, so comparing the joined ones compares turn by turn.
    digest = F.transform("turns", lambda t: F.md5(F.concat(t["role"], F.lit("\n"), t["text"]).cast("binary")))
    keyed = whole.withColumn("path", F.array_join(digest, ""))
    ranged = keyed.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return ranged.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns")).mapInArrow(lambda given: _batches(packed(given), _SEQUENCE), SEQUENCES)


_SPAN = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_SEQUENCE = pa.schema(
    [("conv_id", pa.int64()), ("shard", pa.int32()), *[(name, pa.int64()) for name in ("slot", "start", "position")], ("token_ids", pa.list_(pa.int32())), ("attends", _SPAN), ("loss", _SPAN)]
)


def conversations(packed: DataFrame, ranks: dict[bytes, int], trained_role: str = "assistant") -> DataFrame:
    """Conversations read back from stored :func:`sequences`.

    Returns ``conv_id``, ``formatted`` (the text with its marks), ``turns`` (role and text of each) and ``trained``
    (the text under the loss mask). A conversation sees only the tokens that it attends to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict]]:
        template = _template(ranks, trained_role)
        shard, held = None, []  # tokens that later rows can attend to: start, ids, loss mask
        for batch in batches:
            for row in batch.to_pylist():
                if row["shard"] != shard:
                    shard, held = row["shard"], []
                ids, mask = np.array(row["token_ids"], np.int32), np.zeros(len(row["token_ids"]), bool)
                for span in row["loss"]:
                    mask[span["start"] : span["end"]] = True
                seen = []
                for span in row["attends"]:
                    for at, own, own_mask in held:
                        low, high = max(span["start"], at), min(span["end"], at + len(own))
                        if low < high:
                            seen.append((low, own[low - at : high - at], own_mask[low - at : high - at]))
                held = [*seen, (row["start"], ids, mask)]
                ids, mask = (np.concatenate([part[k] for part in held]) for k in (1, 2))
                formatted = template.decode(ids)
                pieces = [piece.split("\n", 1) for piece in formatted.removeprefix(BEGIN).removesuffix(END).split(END + BEGIN)] if formatted else []
                cuts = np.flatnonzero(np.diff(mask)) + 1  # marks stand between any two texts
                trained = [template.decode(part) for part, kind in zip(np.split(ids, cuts), np.split(mask, cuts)) if kind[:1].any()]
                found = [{"role": unescape_role(role), "text": unescape(text)} for role, text in pieces]
                yield len(ids), {"conv_id": row["conv_id"], "formatted": formatted, "turns": found, "trained": "".join(map(unescape, trained))}

    ordered = packed.repartition("shard").sortWithinPartitions("shard", "slot")
    return ordered.mapInArrow(lambda given: _batches(read(given), _READ), "conv_id long, formatted string, turns array<struct<role: string, text: string>>, trained string")


_READ = pa.schema(
    [("conv_id", pa.int64()), ("formatted", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("trained", pa.string())]
)

ship_with_tasks(__name__)

"""Packing documents into training sequences by vector best-fit.

Every sequence has room for a number of tokens, a number of documents and an amount of
attention work (the sum of squared lengths). Pieces are placed longest first, each into the
open sequence that is best by a weighted rule over all three rooms and exceeds none of them.

Documents are tokenized once, in place; only lengths are shuffled. Pieces are dealt into
groups of about ``group_pieces`` by a hash, each packed by one task, so the work is spread
whatever the corpus looks like and a group costs at most a few half-filled sequences.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sparkfold.llm.columns import ROW, unboxed
from sparkfold.llm.text_batches import text_blocks
from sparkfold.llm.token_ids import IdCache
from sparkfold.session import ensure_checkpoint_dir
from sparkfold.tables import read_table

END_OF_TEXT = 0
PIECE = "array<struct<piece:int,start:long,length:long,ids_crc32:long{ids}>>"


class Room(NamedTuple):
    """What one sequence can hold."""
    tokens: int = 2048
    documents: int = 2048
    attention: float = 2048.0 ** 2


def cut(length: int, max_tokens: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, after a shorter first one if need be."""
    first = length % max_tokens or min(length, max_tokens)
    return [(0, first)] + [(at, max_tokens) for at in range(first, length, max_tokens)]


def best_fit(lengths: np.ndarray, room: Room, weights: Sequence[float] = (1.0, 0.1, 0.1),
             rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, placed in the given order.

    Under the rule ``norm`` a piece goes where the weighted norm of the room left over is
    least, under ``dot`` where the weighted product of its needs and the room is greatest.
    """
    full, weight = np.array(room, float), np.sqrt(np.array(weights, float))
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], 1) / full
    shortest = np.minimum.accumulate(needs[::-1], 0)[::-1]
    left, number, used = np.zeros((len(lengths) + 1, 3)), np.zeros(len(lengths) + 1, np.int64), 0
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    filled, opened = np.zeros(len(lengths) + 1, np.int64), 0
    slack = 1e-9
    for k, need in enumerate(needs):
        if k % 256 == 0:  # forget sequences in which nothing that follows fits
            live = np.flatnonzero((left[:used] + slack >= shortest[k]).all(1))
            left[:len(live)], number[:len(live)], used = left[live], number[live], len(live)
        rest = left[:used] - need
        fits = np.flatnonzero((rest > -slack).all(1))
        if len(fits):
            if rule == "dot":
                at = fits[np.argmax((left[fits] * need) @ weight ** 2)]
            else:
                at = fits[np.argmin(((rest[fits] * weight) ** 2).sum(1))]
        else:
            at, used = used, used + 1
            left[at], number[at] = 1.0, opened
            opened += 1
        left[at] -= need
        sequence[k], offset[k] = number[at], filled[number[at]]
        filled[number[at]] += lengths[k]
    return sequence, offset


def _piece_column(tokenizer_json: str, max_tokens: int, with_ids: bool):
    @F.arrow_udf(PIECE.format(ids=",ids:array<int>" if with_ids else ""))
    def pieces(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = IdCache(tokenizer_json)
        for column in columns:
            counts, rows, ids = [], [], []
            for texts in text_blocks(column):
                tokens, offsets = cache.encode(texts)
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                    own = np.append(tokens[a:b], np.uint32(END_OF_TEXT)).astype("<u4")
                    spans = cut(len(own), max_tokens)
                    counts.append(len(spans))
                    rows += [(i, s, n, zlib.crc32(own[s:s + n])) for i, (s, n) in enumerate(spans)]
                    ids += [own[s:s + n].astype(np.int32) for s, n in spans] if with_ids else []
            table = np.array(rows, np.int64).reshape(-1, 4)
            parts = [pa.array(table[:, 0], pa.int32()), *[pa.array(table[:, i]) for i in (1, 2, 3)]]
            names = ["piece", "start", "length", "ids_crc32"]
            if with_ids:
                parts, names = [*parts, pa.array(ids, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()),
                                           pa.StructArray.from_arrays(parts, names))
    return pieces.asNondeterministic()


def pack_documents(documents: DataFrame, tokenizer_json: str, room: Room = Room(),
                   weights: Sequence[float] = (1.0, 0.1, 0.1), rule: str = "norm", group_pieces: int = 8192,
                   with_ids: bool = False, text: str = "text") -> DataFrame:
    """One row per piece of each document with its place in a training sequence.

    Adds ``piece``, ``start``, ``length``, ``ids_crc32`` (and ``ids`` with ``with_ids``),
    ``sequence_id`` and ``offset`` to the document's other columns; ``text`` itself is left
    out. Each document ends with one end token, so null and empty texts are pieces of one token.
    Only documents longer than a sequence are cut. Repeated rows are packed as often as
    they occur. ``tokenizer_json`` is the content of the tokenizer's file, which workers
    need not be able to read.
    """
    others = [c for c in documents.columns if c.lower() != text.lower()]
    pieces = (documents.select(F.struct(*[F.col(f"`{c}`") for c in others], F.lit(0).alias("_")).alias(ROW),
                               _piece_column(tokenizer_json, room.tokens, with_ids)(F.col(text)).alias("pieces"))
                       .select(ROW, F.inline("pieces")))
    ensure_checkpoint_dir(documents.sparkSession)
    pieces = pieces.checkpoint()
    groups = pieces.count() // group_pieces + 1
    # Row numbers, not contents, decide the group: copies of one text are spread as well.
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("ids_crc32", "ascending"), ("start", "ascending")])
        sequence, offset = best_fit(table["length"].to_numpy(), room, weights, rule)
        sequence += table["group"].to_numpy() << 32
        return table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    schema = StructType([*dealt.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    packed = dealt.groupBy("group").applyInArrow(pack, schema)
    results = ["piece", "start", "length", "ids_crc32", *["ids"] * with_ids, "sequence_id", "offset"]
    return unboxed(packed, others, {name: F.col(name) for name in results})


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and places in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents").select("doc_id", "text"), read_tokenizer())

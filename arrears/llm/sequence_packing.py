"""Pack tokenized documents into training sequences of fixed length.

Each document is tokenized, ended by a separator id and, if longer than a sequence,
cut into whole sequences after a shorter first piece. Pieces are packed by online
best fit: each goes to the fullest open sequence that has room. Open sequences are
found through a bitset keyed by free space, and their number is bounded; when one
too many is open, the fullest closes.

Pieces are spread over partitions by a hash, and each partition is packed by itself
in one pass with bounded memory. A null text counts as empty and yields its
separator alone. Documents can be kept apart by a column, such as their language: then no
sequence mixes its values. Repeated rows and ids are packed one by one. Texts of any length are
tokenized whole, and a table without rows gives no sequences.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from arrears.llm.word_bpe import byte_letters
from arrears.session import read_table

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
OPEN_SEQUENCES = 1024
#: How the vocabulary's own pre-tokenizer cuts texts.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The fast encoder gives up on runs of some more blanks than this; the vocabulary's own one takes texts that have them.
MANY_BLANKS = 100_000
BLANK_RUN = re.compile(rf"\s{{{MANY_BLANKS}}}")


def read_encoding(path: str) -> Encoding:
    """The vocabulary of a byte-level tokenizer file, where a token's id is also its merge rank."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
    specials = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {
        bytes(byte_of[letter] for letter in token): number
        for token, number in spec["model"]["vocab"].items()
        if token not in specials
    }
    return Encoding("corpus", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=specials)


def token_pieces(text: Column, tokenizer_path: str, size: int = SEQUENCE_TOKENS) -> Column:
    """Pieces of a tokenized text: array of ``(start, length, ids)``, in order."""

    def cut(n: int) -> list[tuple[int, int]]:
        edges = [0, *range(n % size or size, n + 1, size)]
        return [(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]

    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = read_encoding(tokenizer_path)
        slower = Tokenizer.from_file(tokenizer_path)
        slower.no_truncation()
        slower.no_padding()

        def encode(text: str) -> np.ndarray | list[int]:
            if len(text) > MANY_BLANKS and BLANK_RUN.search(text):
                return slower.encode(text, add_special_tokens=False).ids
            return encoding.encode_to_numpy(text, allowed_special="all")

        texts = ids = rows = None
        for batch in batches:
            pieces, ends, texts = [], [0], [np.zeros(0, np.int32)]
            for text in batch:
                ids = encode(text.as_py() or "")
                texts.append(np.append(ids, SEPARATOR_ID).astype(np.int32))
                pieces += cut(len(texts[-1]))
                ends.append(len(pieces))
            starts, lengths = np.array(pieces, np.int64).reshape(-1, 2).T
            edges = np.append(0, np.cumsum(lengths)).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(edges), pa.array(np.concatenate(texts)))
            rows = pa.StructArray.from_arrays([pa.array(starts), pa.array(lengths), ids], ["start", "length", "ids"])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)
        del texts, ids, rows
        # a worker stays for later tasks, and would keep this memory while the executor needs it
        pa.default_memory_pool().release_unused()

    kind = "array<struct<start:long,length:long,ids:array<int>>>"
    return F.arrow_udf(tokenize, kind)(text)


class BestFit:
    """Places pieces one after another; ``free`` has a bit for every free space that an open sequence has."""

    def __init__(self, size: int, most_open: int, first_id: int) -> None:
        self.size, self.most_open, self.next_id = size, most_open, first_id
        self.free = 0
        self.open: list[list[int]] = [[] for _ in range(size + 1)]
        self.n_open = 0

    def take(self, room: int) -> int:
        """Remove and return an open sequence with just ``room`` free."""
        sequence = self.open[room].pop()
        if not self.open[room]:
            self.free ^= 1 << room
        self.n_open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset of a piece."""
        fitting = self.free >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self.take(room)
        else:
            room, sequence = self.size, self.next_id
            self.next_id += 1
        left = room - length
        if left:
            self.open[left].append(sequence)
            self.free |= 1 << left
            self.n_open += 1
            if self.n_open > self.most_open:
                self.take((self.free & -self.free).bit_length() - 1)
        return sequence, self.size - room


def checksums(lists: pa.Array) -> pa.Array:
    """CRC-32 of each list of token ids as little-endian 32-bit numbers."""
    numbers, edges = lists.values.to_numpy().astype("<u4"), lists.offsets.to_pylist()
    return pa.array([zlib.crc32(numbers[a:b]) for a, b in zip(edges, edges[1:], strict=False)], pa.int64())


def pack(
    pieces: DataFrame,
    size: int = SEQUENCE_TOKENS,
    most_open: int = OPEN_SEQUENCES,
    summed: bool = False,
    apart: str | None = None,
) -> DataFrame:
    """``pieces`` (with a ``length`` of 1 to ``size``) and each one's ``sequence_id`` and ``offset``.

    If ``summed``, ``ids_crc32`` takes the place of ``ids``. Pieces that differ in the column ``apart`` share no sequence.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 33
        fits: dict[str | None, BestFit] = {}
        for batch in batches:
            if summed:
                batch = batch.set_column(batch.schema.get_field_index("ids"), "ids_crc32", checksums(batch["ids"]))
            groups = batch[apart].to_pylist() if apart else [None] * len(batch)
            places = []
            for group, length in zip(groups, batch["length"].to_pylist(), strict=True):
                fit = fits.get(group) or fits.setdefault(group, BestFit(size, most_open, next_id))
                fit.next_id = next_id
                places.append(fit.place(length))
                next_id = fit.next_id
            placed = np.array(places, np.int64).reshape(-1, 2)
            batch = batch.append_column("sequence_id", pa.array(placed[:, 0]))
            yield batch.append_column("offset", pa.array(placed[:, 1]))
        batch = None
        pa.default_memory_pool().release_unused()

    kinds = [("ids_crc32", "long") if summed and name == "ids" else (name, kind) for name, kind in pieces.dtypes]
    schema = ", ".join(f"`{name}` {kind}" for name, kind in kinds)
    shuffled = F.xxhash64(*pieces.columns)
    # a lost task that runs again has to see its pieces in the same order
    spread = pieces.repartition(shuffled).sortWithinPartitions(shuffled, *pieces.columns)
    return spread.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(
    docs: DataFrame, tokenizer_path: str | None = None, summed: bool = False, apart: str | None = None
) -> DataFrame:
    """One row for each piece of each document: its token ``ids`` and their place in the packed sequences.

    The ``ids`` of a ``sequence_id``, joined in the order of ``offset``, are a training sequence.
    If ``summed``, only a checksum of the ids is returned, as ``ids_crc32``. Documents that differ in the
    column ``apart`` share no sequence; the pieces have that column too.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    kept = [apart] if apart else []
    pieces = docs.select("doc_id", *kept, F.posexplode(token_pieces(docs["text"], path)).alias("piece", "p"))
    return pack(pieces.select("doc_id", "piece", "p.start", "p.length", "p.ids", *kept), summed=summed, apart=apart)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """The whole corpus packed into sequences of 2048 tokens, with a checksum in place of each piece's ids."""
    return pack_documents(read_table(spark, base, "documents"), summed=True)

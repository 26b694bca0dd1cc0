"""Encode texts with a merge-type SentencePiece vocabulary, and decode them again.

Encoding follows the vocabulary's merge rule itself: all neighbouring symbols that join to a known piece wait in an
agenda ordered by the piece's score, and the best, leftmost pair is joined first. Pieces hold spaces only at their
start, so a text falls into chunks that are encoded one by one, and each worker remembers the chunks it has met. The
chunks new to an Arrow batch are compared with what the sentencepiece library makes of them.
"""

from __future__ import annotations

import functools
import heapq
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.words import sliced

SPACE = "▁"
REMEMBERED_CHUNKS = 600_000
NEVER = 1 << 40


class ChunkEncoder:
    """Encodes escaped chunks of text and remembers their ids, each as four little-endian bytes.

    A symbol is the id of a piece, or less than -1 for a character without one. join_order ranks the pairs of symbols
    that join to a piece: the lower, the earlier they are joined; joined holds the piece's id for each rank.
    """

    def __init__(self, model: bytes):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(lib.get_piece_size())
        pieces = {lib.id_to_piece(i): i for i in ids if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i))}
        if any(re.search(f"[^{SPACE}]{SPACE}|.\n|\n.", p) for p in pieces) or any(lib.is_unused(i) for i in ids):
            raise ValueError("this vocabulary has pieces that cross spaces or lines, or unused ones")
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.symbols = -2 - np.arange(0x110000)
        for p, i in pieces.items():
            if len(p) == 1:
                self.symbols[ord(p)] = i
        self.joined = np.array(sorted(pieces.values(), key=lambda i: -lib.get_score(i)))
        rank = {i: r for r, i in enumerate(self.joined.tolist())}
        pairs = {}
        for p, i in pieces.items():
            for k in range(1, len(p)):
                if p[:k] in pieces and p[k:] in pieces:
                    pairs[pieces[p[:k]] << 32 | pieces[p[k:]]] = rank[i]
        self.join_order = pairs
        self.pair_keys = np.array(sorted(pairs))
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()])
        self.space = pieces[SPACE]
        self.known: dict[str, bytes] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = np.where((left < 0) | (right < 0), -1, left << 32 | right)
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def merge_side_by_side(self, chunks: list[str]) -> np.ndarray:
        """Symbols of many short chunks, one row each, filled up with -1: every step joins each row's best pair."""
        lengths = np.array([len(c) for c in chunks])
        columns = np.arange(lengths.max() + 1)
        symbols = np.full((len(chunks), len(columns)), -1)
        symbols[columns < lengths[:, None]] = self.symbols[np.frombuffer("".join(chunks).encode("utf-32-le"), "<u4")]
        agenda = np.full(symbols.shape, NEVER)
        agenda[:, :-1] = self.ranks(symbols[:, :-1], symbols[:, 1:])
        rows = np.arange(len(chunks))
        while len(rows):
            place = agenda[rows].argmin(axis=1)
            best = agenda[rows, place]
            rows, place, best = (x[best < NEVER] for x in (rows, place, best))
            onward = np.minimum(columns + (columns > place[:, None]), columns[-1])
            symbols[rows] = np.take_along_axis(symbols[rows], onward, axis=1)
            symbols[rows, place] = self.joined[best]
            agenda[rows] = np.take_along_axis(agenda[rows], onward, axis=1)
            agenda[rows, place] = self.ranks(symbols[rows, place], symbols[rows, place + 1])
            inner = place > 0
            rows_in, place_in = rows[inner], place[inner]
            agenda[rows_in, place_in - 1] = self.ranks(symbols[rows_in, place_in - 1], symbols[rows_in, place_in])
        return symbols

    def merge_one(self, chunk: str) -> list[int]:
        """Symbols of a chunk of any length, with its pairs in a heap."""
        symbols = [int(self.symbols[ord(c)]) for c in chunk]
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda: list[tuple[int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < n and min(symbols[i], symbols[j]) >= 0:
                rank = self.join_order.get(symbols[i] << 32 | symbols[j])
                if rank is not None:
                    heapq.heappush(agenda, (rank, i, symbols[i], symbols[j]))

        for i in range(n - 1):
            offer(i, i + 1)
        while agenda:
            rank, i, left, right = heapq.heappop(agenda)
            j = after[i]
            if j >= n or (symbols[i], symbols[j]) != (left, right):
                continue  # one of the two has been joined to another symbol meanwhile
            symbols[i], symbols[j] = int(self.joined[rank]), -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
            offer(i, k)
            offer(before[i], i)
        return [s for s in symbols if s != -1]

    def to_ids(self, symbols: list[int]) -> list[int]:
        """Ids of symbols; a character without a piece becomes the pieces of its UTF-8 bytes."""
        return [i for s in symbols for i in ([s] if s >= 0 else [self.bytes[b] for b in chr(-2 - s).encode()])]

    def learn(self, chunks: list[str]) -> None:
        """Encode new chunks, and compare each with the library."""
        chunks = sorted(chunks, key=len)
        short = next((i for i, c in enumerate(chunks) if len(c) > 48), len(chunks))
        found: list[list[int]] = []
        for i in range(0, short, 2048):
            table = self.merge_side_by_side(chunks[i : min(i + 2048, short)])
            found += [r[:n] for r, n in zip(table.tolist(), (table != -1).sum(axis=1).tolist(), strict=True)]
        found += [self.merge_one(c) for c in chunks[short:]]
        # The library puts a space before every text; after a line feed, chunks without one can be given as well.
        given = self.library.encode([c[1:] if c[0] == SPACE else "\n" + c for c in chunks], num_threads=1)
        for chunk, symbols, theirs in zip(chunks, found, given, strict=True):
            ids = symbols if min(symbols) >= 0 else self.to_ids(symbols)
            own = ids if chunk[0] == SPACE else [self.space, self.bytes[10], *ids]
            if own != theirs and chunk != SPACE:
                raise ValueError(f"merging by score and the sentencepiece library disagree on {chunk!r}")
            self.known[chunk] = struct.pack(f"<{len(ids)}I", *ids)

    def chunks(self, text: str) -> list[str]:
        if "  " in text or SPACE in text or text[:1] == " ":
            return re.findall(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+", SPACE + text.replace(" ", SPACE))
        return (SPACE + text.replace(" ", f" {SPACE}").replace("\n", " \n ")).split(" ") if text else []

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, between the ids for begin and end."""
        if len(self.known) > REMEMBERED_CHUNKS:
            self.known.clear()
        cut = [self.chunks(t) for t in texts]
        new = set().union(*cut).difference(self.known, [""])
        if new:
            self.learn(list(new))
        self.known[""] = b""
        begin, end = struct.pack("<I", self.library.bos_id()), struct.pack("<I", self.library.eos_id())
        return [b"".join([begin, *map(self.known.__getitem__, c), end]) for c in cut]

    def decode(self, ids: list[bytes]) -> list[str]:
        return self.library.decode([np.frombuffer(i, "<u4").tolist() for i in ids], num_threads=1)


@functools.lru_cache(maxsize=1)
def encoder_for(model: bytes) -> ChunkEncoder:
    """One encoder for all tasks of a worker process."""
    return ChunkEncoder(model)


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of docs: its id, ``ids`` (binary, unsigned 32-bit little-endian) and ``decoded`` text.

    model is the content of a vocabulary file, which is small and goes to every task. A null text is encoded as an
    empty one: only begin and end. Repeated rows each give a row; other columns are ignored.
    """
    key = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(model)
        for batch in sliced(batches, "text", 1 << 21):
            ids = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            decoded = encoder.decode(ids) if ids else []
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(ids), pa.array(decoded, pa.string())], ["id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"id {key}, ids binary, decoded string").withColumnRenamed("id", id_col)


def read_model(path: str | None = None) -> bytes:
    """A vocabulary file; by default the one with 32,000 merged pieces in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def piece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of ids of every document, with digests of its ids and of the text decoded from them."""
    coded = encode_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_model())
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

"""Byte-level BPE: texts to token ids and back to bytes, with long texts encoded in parts.

Byte-level BPE first splits a text into pre-tokens by a pattern and then merges
the bytes within each. A short text is encoded where it lies. A long one is cut
into overlapping chunks that any task can take:

1. Every chunk is pre-tokenised from its own start, which may lie within a
   pre-token, so its first boundaries can be wrong.
2. From the first boundary on that two neighbouring chunks share in their
   overlap, both go on alike. The text is cut there.
3. The parts between the cuts are encoded, and their ids follow one another.

Where neighbours share no boundary (a run of letters longer than the overlap),
the rest of the text is one part.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.textbytes import joined_bytes
from tessera.session import job_folder
from tessera.sources import warehouse

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 50_000
OVERLAP = 1_000
# The pattern looks so many characters past the end of a match at most.
LOOK_AHEAD = 2
CACHED_PIECES = 200_000
CACHED_LENGTH = 64
# Rows that a task works on and returns together.
ROWS_AT_ONCE = 500


def token_ranks(ranks: bytes) -> dict[bytes, int]:
    """The tokens of a vocabulary file, which has a base64 token and its rank on each line."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


class ByteEncoder(dict):
    """The ids of single pre-tokens as little-endian 32-bit numbers, each worked out once.

    The cache starts anew once it is full, which changes no result.
    """

    _shared: dict[str, ByteEncoder] = {}

    def __init__(self, ranks: bytes, pattern: str):
        super().__init__()
        self.pattern = regex.compile(pattern)
        # The pieces are cut already, so the library takes each string as it is.
        self.library = tiktoken.Encoding(
            "pieces", pat_str=r"(?s:.+)", mergeable_ranks=token_ranks(ranks), special_tokens={}
        )

    @classmethod
    def shared(cls, ranks: bytes, pattern: str) -> ByteEncoder:
        """One encoder for each vocabulary, pattern and worker process."""
        key = hashlib.sha256(ranks).hexdigest() + pattern
        if key not in cls._shared:
            cls._shared[key] = cls(ranks, pattern)
        return cls._shared[key]

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.library.encode_ordinary(piece), "<u4").tobytes()
        if len(piece) <= CACHED_LENGTH:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str, start: int = 0, end: int | None = None) -> bytes:
        """Ids of the text between two boundaries of pre-tokens.

        What follows ``end`` still decides how the text before it is split.
        """
        if end is None:
            return b"".join(map(self.__getitem__, self.pattern.findall(text, start)))
        seen = text[start : end + LOOK_AHEAD]
        pieces, past = self.pattern.findall(seen), start + len(seen)
        while past > end:
            past -= len(pieces.pop())
        return b"".join(map(self.__getitem__, pieces))


def _encode_whole(ranks: bytes, pattern: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder.shared(ranks, pattern)
        for batch in _slices(batches):
            ids = [encoder.encode(text.as_py()) for text in batch["text"]]
            yield pa.record_batch({"id": batch["id"], "ids": pa.array(ids, pa.binary())})

    return run


def _cut(chunk: int, overlap: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number the texts and cut each into chunks that reach ``overlap`` characters into the next one."""
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for i, text in enumerate(batch["text"]):
                text, row = text.as_py(), row + 1
                for n, at in enumerate(range(0, len(text), chunk)):
                    yield pa.record_batch({
                        "id": batch["id"].slice(i, 1), "row": pa.array([row]), "n": pa.array([n]),
                        "last": pa.array([at + chunk >= len(text)]), "text": pa.array([text[at : at + chunk + overlap]]),
                    })

    return run


def _boundaries(pattern: str, chunk: int, overlap: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Where pre-tokens end in the overlap with the chunk before and in that with the next one.

        Positions count from the start of the overlap. Ends so close to the end
        of a chunk that the next characters could move them are left out.
        """
        split = regex.compile(pattern)
        for batch in batches:
            head, tail = [], []
            for text, last in zip(batch["text"].to_pylist(), batch["last"].to_pylist()):
                ends = np.cumsum([0, *map(len, split.findall(text))])
                sure = ends if last else ends[ends <= len(text) - LOOK_AHEAD]
                head.append(sure[sure <= overlap].tolist())
                tail.append((sure[sure >= chunk] - chunk).tolist())
            yield pa.record_batch({
                "row": batch["row"], "n": batch["n"],
                "head": pa.array(head, pa.list_(pa.int64())), "tail": pa.array(tail, pa.list_(pa.int64())),
            })

    return run


def _encode_part(ranks: bytes, pattern: str, chunk: int) -> Callable:
    def run(part: pa.Table) -> pa.Table:
        """Encode the text between two cuts; it lies in one chunk, or in the last several."""
        part = part.sort_by("n")
        *others, last = part["text"].to_pylist()
        text = "".join([t[:chunk] for t in others] + [last])
        start, end = part["start"][0].as_py(), part["end"][0].as_py()
        ids = ByteEncoder.shared(ranks, pattern).encode(text, start, end)
        return part.select(["id", "row", "part"]).slice(0, 1).append_column("ids", pa.array([ids], pa.binary()))

    return run


def _join_parts(parts: pa.Table) -> pa.Table:
    ids = b"".join(parts.sort_by("part")["ids"].to_pylist())
    return pa.table({"id": parts["id"].slice(0, 1), "ids": pa.array([ids], pa.binary())})


def _encode_long(texts: DataFrame, kind: str, ranks: bytes, pattern: str, chunk: int, overlap: int) -> DataFrame:
    stored = job_folder(texts.sparkSession, "text_chunks")
    schema = f"id {kind}, row long, n long, last boolean, text string"
    texts.mapInArrow(_cut(chunk, overlap), schema).write.parquet(stored)
    chunks = texts.sparkSession.read.schema(schema).parquet(stored)

    found = chunks.repartition("row", "n").mapInArrow(
        _boundaries(pattern, chunk, overlap), "row long, n long, head array<long>, tail array<long>"
    )
    # Only positions come together here, a few hundred for each chunk of a text.
    text = Window.partitionBy("row").orderBy("n")
    shared = F.array_min(F.array_intersect("head", F.lag("tail").over(text)))
    cuts = found.withColumn("cut", F.when(F.col("n") == 0, F.lit(0)).otherwise(shared))
    # A chunk's boundaries are proven only if it and all before it met their neighbours.
    cuts = cuts.withColumn("proven", F.min(F.col("cut").isNotNull()).over(text))
    next_cut = F.when(F.lead("proven").over(text), F.lead("cut").over(text) + chunk)
    parts = cuts.select(
        "row", "n", F.max(F.when(F.col("proven"), F.col("n"))).over(text).alias("part"),
        F.col("cut").alias("start"), next_cut.alias("end"),
    )
    encoded = chunks.drop("last").join(parts, ["row", "n"]).groupBy("row", "part").applyInArrow(
        _encode_part(ranks, pattern, chunk), f"id {kind}, row long, part long, ids binary"
    )
    return encoded.groupBy("row").applyInArrow(_join_parts, f"id {kind}, ids binary")


def encode_documents(
    docs: DataFrame, ranks: bytes, *, pattern: str = PATTERN, id_col: str = "doc_id", text_col: str = "text",
    chunk: int = CHUNK, overlap: int = OVERLAP,
) -> DataFrame:
    """``id_col`` and ``ids`` (little-endian 32-bit numbers) of every row's whole text.

    ``ranks`` is the content of a vocabulary file (see ``token_ranks``). Special
    tokens are ordinary text. A null or empty text has no ids. Repeated rows and rows that share an id or have none are
    encoded each for itself; other columns are ignored. Texts of more than
    ``chunk`` characters are cut into chunks, which must be longer than
    ``overlap``.
    """
    if not LOOK_AHEAD < overlap < chunk:
        raise ValueError(f"the overlap must lie between {LOOK_AHEAD} and the chunk's length, not {overlap}")
    kind = dict(docs.dtypes)[id_col]
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    is_long = F.char_length("text") > chunk
    short = texts.where(~is_long).mapInArrow(_encode_whole(ranks, pattern), f"id {kind}, ids binary")
    long = _encode_long(texts.where(is_long), kind, ranks, pattern, chunk, overlap)
    return short.unionByName(long).withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, ranks: bytes, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``: the bytes of the tokens in ``ids_col``, one after another.

    They are raw bytes, because a token can end within a character. Null ids
    give no bytes; an id that the vocabulary lacks is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_rank = {rank: token for token, rank in token_ranks(ranks).items()}
        # The null at the end stands for every id past the last.
        tokens = pa.array([by_rank.get(i) for i in range(max(by_rank, default=-1) + 2)], pa.large_binary())
        for batch in _slices(batches):
            data, edges = joined_bytes(batch[ids_col].fill_null(b""))
            said = tokens.take(pa.array(np.minimum(np.frombuffer(data.tobytes(), "<u4"), len(tokens) - 1)))
            if said.null_count:
                raise ValueError("an id is not in the vocabulary")
            bytes_said, ends = joined_bytes(said)
            ends = ends[edges // 4]
            whole = bytes_said.tobytes()
            decoded = [whole[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield batch.append_column("decoded", pa.array(decoded, pa.binary()))

    columns = ", ".join(f"`{name}` {kind}" for name, kind in encoded.dtypes)
    return encoded.mapInArrow(run, f"{columns}, decoded binary")


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The vocabulary for many languages, from ``tokenizer_dir`` or the folder in TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return f.read()


def byte_token_report(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = read_ranks(tokenizer_dir)
    encoded = encode_documents(warehouse.table(spark, folder, "documents"), ranks)
    return decode_documents(encoded, ranks).select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

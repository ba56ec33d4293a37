"""Byte-pair encoding that reuses the work done for passages shared by documents.

Texts are cut where a rolling hash of the last bytes says so, so a passage that
occurs in many documents gives the same chunks in each. A worker encodes a
chunk once and remembers its tokens. A cut may fall inside a word; the tokens
around it are then wrong. Each joint is repaired: the stretch between the
nearest word starts before and after the cut is encoded again, and stretches
widen until their ends agree with token ends of both neighbouring chunks.

The result equals encoding the whole text at once with the same vocabulary
file, and memory is bounded by the longest text and the size of the reuse table.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.llm.tables import corpus_table, text_bytes
from vitrina.session import ship_package

#: How the vocabulary's byte-level splitter cuts text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: One cut in so many bytes on average.
CHUNK_BYTES = 1024
#: Chunks a worker remembers, and the longest chunk that it remembers.
REMEMBERED, LONGEST = 8192, 16 * CHUNK_BYTES
#: Rows that a worker holds encoded at a time.
ROWS = 128

_GEAR = np.random.default_rng(20240301).integers(0, 2**32, 256, dtype=np.uint32)


def byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for bytes in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def chunk_starts(data: np.ndarray, size: int = CHUNK_BYTES) -> np.ndarray:
    """Cut positions inside ``data``: where the hash of the last 16 bytes has its low bits clear."""
    h = _GEAR[data]
    for step in (1, 2, 4, 8):  # doubles the stretch that the hash covers
        wider = h.copy()
        wider[step:] += (h[:-step] << np.uint32(step)) if len(h) > step else np.zeros(0, np.uint32)
        h = wider
    cuts = np.flatnonzero((h >> np.uint32(16)) % np.uint32(size) == 0) + 1
    cuts = cuts[cuts < len(data)]
    return cuts[(data[cuts] & 0xC0) != 0x80]  # never inside a character


class ChunkedEncoder:
    """Encodes and decodes texts exactly as the vocabulary's own library does."""

    def __init__(self, vocabulary: str):
        import tiktoken

        spec = json.loads(vocabulary)
        if spec.get("normalizer") or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"].get("add_prefix_space"):
            raise ValueError("only byte-level vocabularies without normaliser or added space are supported")
        alphabet = byte_alphabet()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.special = set(special)
        self.codec = tiktoken.Encoding("chunked", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        self.sizes = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.sizes[i] = len(token)
        self.known: dict[bytes, np.ndarray] = {}

    def _plain(self, data: bytes) -> np.ndarray:
        return np.array(self.codec.encode(data.decode("utf-8", "replace"), allowed_special=self.special), np.int32)

    def _chunk(self, data: bytes) -> np.ndarray:
        if len(data) > LONGEST:
            return self._plain(data)
        found = self.known.get(data)
        if found is None:
            if len(self.known) >= REMEMBERED:  # forget the older half
                for old in list(self.known)[:REMEMBERED // 2]:
                    del self.known[old]
            found = self.known[data] = self._plain(data)
        return found

    def encode(self, text: bytes) -> np.ndarray:
        data = np.frombuffer(text, np.uint8)
        cuts = chunk_starts(data)
        if not len(cuts):
            return self._chunk(text) if text else np.zeros(0, np.int32)
        # A blank after a visible ASCII character always starts a new word.
        visible, blank = (data > 32) & (data < 127), (data == 32) | (data == 10)
        starts = np.concatenate(([0], np.flatnonzero(visible[:-1] & blank[1:]) + 1, [len(data)]))
        firsts = [0, *starts[np.searchsorted(starts, cuts, "left")].tolist()]
        lasts = [*starts[np.searchsorted(starts, cuts, "right") - 1].tolist(), len(data)]
        edges = [0, *cuts.tolist(), len(data)]
        out, done = [], 0
        for begin, end, first, last in zip(edges, edges[1:], firsts, lasts):
            if first >= last:  # no whole word in this chunk: the stretch to repair goes on
                continue
            ids = self._chunk(text[begin:end])
            ends = np.concatenate(([0], np.cumsum(self.sizes[ids]))) + begin
            a, b = np.searchsorted(ends, (first, last))
            if ends[a] != first or ends[b] != last:  # no agreement: widen
                continue
            if done < first:
                out.append(self._plain(text[done:first]))
            out.append(ids[a:b])
            done = last
        if done < len(data):
            out.append(self._plain(text[done:]))
        return np.concatenate(out)

    def decode(self, ids) -> str:
        return self.codec.decode(ids, errors="replace")


_ENCODERS: dict[int, ChunkedEncoder] = {}


def _worker_encoder(vocabulary: str) -> ChunkedEncoder:
    """The worker's encoder, kept between tasks so that its remembered chunks are too."""
    key = hash(vocabulary)
    if key not in _ENCODERS:
        _ENCODERS[key] = ChunkedEncoder(vocabulary)
    return _ENCODERS[key]


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's content; the default is the byte-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode_and_decode(spark: SparkSession, docs: DataFrame, vocabulary: str | None = None, text_col: str = "text", decoded: str = "decoded") -> DataFrame:
    """``docs`` with ``token_ids`` (array of int) and the column ``decoded`` (the text those tokens give).

    NULL texts count as empty and get no tokens. Columns of ``docs`` with these
    two names are replaced. The vocabulary (about 2 MB) is broadcast. Rows go through
    the workers ``ROWS`` at a time, whatever the session's batch size.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(vocabulary or read_vocabulary())
    others = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in ("token_ids", decoded)])
    given = docs.select(*[F.col(f"`{c}`") for c in others.columns], text_bytes(text_col).alias("_utf8"))
    result = T.StructType([*others.schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField(decoded, T.StringType())])

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                ids = [encoder.encode(t) for t in rows.column(rows.num_columns - 1).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                back = pa.array([encoder.decode(i.tolist()) for i in ids], pa.string())
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], lists, back], names=result.names)

    return given.mapInArrow(tokens, result)


def run_token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the decoded text."""
    docs = corpus_table(spark, base_dir, "documents")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    texts = docs.select("doc_id", "text")
    return encode_and_decode(spark, texts).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

"""Byte-pair encoding of text columns, and decoding.

White space always ends a token, and so does a full stop or the like after a
letter. Each distinct piece between such places is encoded once and its ids are
copied to wherever it stands. A very long text
without white space is encoded as a tree: its pieces are encoded in parallel,
then neighbours are joined. For a join, a window around the cut is encoded
again, and grows until it shares a token with either side. Byte-pair encoding
is decided by neighbouring tokens alone, so from a shared token on both
encodings go on alike and the joined one equals that of the whole text.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revcycle.llm.text import WHITE, blocks, texts_by_id, utf8, word_bounds

TOKENIZER = "word_bpe_49k.json"
#: Code points of an unsplit text that are encoded in one go.
PIECE = 1 << 14
#: A token never reaches from an ASCII letter into one of these marks.
MARKS = np.zeros(256, bool)
MARKS[list(b".,;:!?#$%&*")] = True
LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123)]] = True
#: Pieces whose ids a task remembers, at most, and how many are encoded in one go.
REMEMBERED, AT_ONCE = 1 << 18, 1 << 12
#: Bytes of text that are encoded together.
BLOCK = 1 << 20

#: ids, and the start and end of each token in the text.
Encoded = tuple[np.ndarray, np.ndarray, np.ndarray]


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder`` (default: the environment variable TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


@lru_cache(maxsize=4)
def load(path: str) -> Tokenizer:
    """A tokenizer that neither truncates nor pads."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encoded(encoding, shift: int) -> Encoded:
    offsets = np.array(encoding.offsets, np.int64).reshape(-1, 2) + shift
    return np.array(encoding.ids, np.int64), offsets[:, 0], offsets[:, 1]


def _shared(a: Encoded, b: Encoded) -> tuple[np.ndarray, np.ndarray]:
    """Where the same token covers the same characters in both. Tokens that are parts of one character don't count."""
    keys = []
    for ids, start, end in (a, b):
        whole = np.ones(len(ids), bool)
        whole[1:] &= start[1:] >= end[:-1]
        whole[:-1] &= end[:-1] <= start[1:]
        keys.append(np.where(whole, start * (1 << 20) + ids, -1 - np.arange(len(ids)) - (1 << 40) * len(keys)))
    _, i, j = np.intersect1d(*keys, assume_unique=True, return_indices=True)
    return i, j


def join(tokenizer: Tokenizer, text: str, left: Encoded, right: Encoded, start: int, cut: int, end: int) -> Encoded:
    """The encoding of ``text[start:end]`` from those of its parts before and after ``cut``."""
    reach = 32
    while True:
        low, high = max(start, cut - reach), min(end, cut + reach)
        window = _encoded(tokenizer.encode(text[low:high], add_special_tokens=False), low)
        i, wi = _shared(left, window)
        j, wj = _shared(right, window)
        from_left = (0, 0) if low == start else (i[0], wi[0]) if len(i) else None
        to_right = (len(right[0]), len(window[0])) if high == end else (j[-1], wj[-1]) if len(j) else None
        if from_left and to_right:
            return tuple(np.concatenate((a[: from_left[0]], w[from_left[1]: to_right[1]], b[to_right[0]:])) for a, w, b in zip(left, window, right))
        reach *= 2


def encode_unsplit(tokenizer: Tokenizer, text: str, piece: int = PIECE) -> np.ndarray:
    """The ids of one long text without white space."""
    cuts = [*range(0, len(text), piece), len(text)]
    parts = [_encoded(e, at) for e, at in zip(tokenizer.encode_batch([text[a:b] for a, b in zip(cuts, cuts[1:])], add_special_tokens=False), cuts)]
    while len(parts) > 1:
        joined = [join(tokenizer, text, parts[k], parts[k + 1], cuts[k], cuts[k + 1], cuts[k + 2]) for k in range(0, len(parts) - 1, 2)]
        parts = joined + parts[len(joined) * 2:]
        cuts = [*cuts[:-1:2], cuts[-1]]
    return parts[0][0]


class Encoder:
    """Encodes columns of texts, and remembers the words it has seen."""

    def __init__(self, path: str, piece: int = PIECE):
        self.tokenizer, self.piece = load(path), piece
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.ids, self.ends = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]

    def _learn(self, words: list[str]) -> None:
        new, sizes = [w for w in words if w not in self.place], []
        for at in range(0, len(new), AT_ONCE):
            part = new[at: at + AT_ONCE]
            short = [w for w in part if len(w) <= self.piece]
            found = dict(zip(short, (e.ids for e in self.tokenizer.encode_batch(short, add_special_tokens=False))))
            ids = [found[w] if w in found else encode_unsplit(self.tokenizer, w, self.piece) for w in part]
            self.place.update(zip(part, range(len(self.place), len(self.place) + len(part))))
            self.ids.append(np.concatenate([np.asarray(x, np.int32) for x in ids]))
            sizes += map(len, ids)
        if new:
            self.ids = [np.concatenate(self.ids)]
            self.ends = [np.concatenate((self.ends[0], self.ends[0][-1] + np.cumsum(sizes)))]

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        if len(self.place) > REMEMBERED:
            self.forget()
        start, _, _ = word_bounds(data, offsets)
        if not len(start):
            return pa.LargeListArray.from_arrays(np.zeros(len(offsets), np.int64), pa.array([], pa.int32()))
        begins = np.zeros(len(data), bool)
        begins[start] = True
        begins[1:] |= MARKS[data[1:]] & LETTERS[data[:-1]]
        start = np.flatnonzero(begins)
        inside = ~WHITE[data]
        if b"<|" not in data.tobytes():  # special tokens are found before upper case is lowered
            data = np.where((data >= 65) & (data <= 90), data | 32, data)
        places = np.append(np.cumsum(inside)[start] - 1, inside.sum())
        words = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(places), pa.py_buffer(data[inside])).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        self._learn(distinct)
        at = np.array([self.place[w] for w in distinct], np.int64)[words.indices.to_numpy()]
        begin, count = self.ends[0][at], self.ends[0][at + 1] - self.ends[0][at]
        ends = np.concatenate(([0], np.cumsum(count)))
        ids = self.ids[0][np.arange(ends[-1]) + np.repeat(begin - ends[:-1], count)]
        return pa.LargeListArray.from_arrays(ends[np.searchsorted(start, offsets)], pa.array(ids))


@lru_cache(maxsize=2)
def encoder(path: str, piece: int) -> Encoder:
    """One encoder for each Python worker, so that its tasks share what it remembers."""
    return Encoder(path, piece)


def share(spark: SparkSession, path: str) -> str:
    """Make the tokenizer's file available to all executors; returns the name they find it by."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


@lru_cache(maxsize=2)
def vocabulary(path: str) -> pa.Array:
    """Every token as the vocabulary writes it, at the place of its id."""
    tokenizer = load(path)
    size = max(tokenizer.get_vocab(with_added_tokens=True).values()) + 1
    return pa.array([tokenizer.id_to_token(i) or "" for i in range(size)], pa.string())


def decoded_text(ids: pa.Array, path: str) -> pa.Array:
    """The text of each list of ids: its tokens parted by spaces."""
    ids = pc.fill_null(ids, [])
    ends = np.concatenate(([0], np.cumsum(pc.list_value_length(ids).to_numpy())))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), vocabulary(path).take(ids.flatten())), " ")


def encode(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text", piece: int = PIECE, decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``ids array<int>``, one row per input row, and with ``decoded`` the
    text that the ids decode to (see ``decode``). A null or empty text, or one of white
    space only, has no ids. Rows are independent: ids may be null or repeated, and other
    columns are ignored. ``path`` is a file of the driver."""
    texts = texts_by_id(docs, id_column, text_column)
    name = share(docs.sparkSession, path)

    def run(batches):
        encode_texts = encoder(SparkFiles.get(name), piece)
        for batch in blocks(batches, size=BLOCK):
            ids = encode_texts(batch.column("text")).cast(pa.list_(pa.int32()))
            columns = {"doc_id": batch.column("doc_id"), "ids": ids}
            if decoded:
                columns["decoded"] = decoded_text(ids, SparkFiles.get(name))
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids array<int>"
    return texts.mapInArrow(run, schema + ", decoded string" * decoded)


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """The columns of ``encoded`` and ``decoded``, the text of ``ids``: the tokens as
    the vocabulary writes them, parted by spaces (this vocabulary has no decoder that
    would put words together). No ids, or null, give the empty text."""
    name = share(encoded.sparkSession, path)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays([*part.columns, decoded_text(part.column("ids"), SparkFiles.get(name))], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(run, schema + ", decoded string")


def tokens_of_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """For each document the number of tokens and SHA-256 digests of its ids (decimal, parted by spaces) and of the text they decode to."""
    path = tokenizer_path(tokenizer_dir)
    return encode(spark.read.parquet(f"{source_dir}/documents.parquet"), path, decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

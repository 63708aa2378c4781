"""Token ids of a corpus in word-aligned binary files.

Documents are encoded, closed by an end id, and written in ascending id order. A
file holds blocks of whole documents. The ids of a block are packed into 64-bit
words: the top four bits of a word select how many ids of which width share the
other sixty, so runs of small ids take few words. An id of over sixty bits is
escaped: its selector says that the next word is the id itself. Block offsets and
document lengths let a reader find any document and unpack all words of a
selector at once.

File, little-endian: the magic ``TOKS8B01``; the blocks, each the uint64 words of
its ids; for each document its int64 id, then for each a uint32 length; for each
block three uint64 (byte offset, words, documents); last two uint64 (blocks,
documents). The smallest int64 stands for a null id.
"""

from __future__ import annotations

import os
import posixpath
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.sources.landing import read_landed
from refinery.sources.workspace import shared_dir

MAGIC = b"TOKS8B01"
#: Ids in a word and their width in bits, by selector; selector 0 escapes.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([64, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
#: Ids after which a block is closed, at the end of a document.
BLOCK_IDS = 1 << 18
#: Stands for a null document id.
NO_ID = -(1 << 63)
#: Closes each document.
END = 1
#: Bytes of text that one file holds, about.
FILE_BYTES = 64 << 20
#: Distinct words whose ids a Python worker remembers, and texts it encodes at once.
REMEMBERED, AT_ONCE = 500_000, 200
#: Latin letters that normalising only lower-cases, which U+0130 is not, and ASCII punctuation other than an apostrophe.
PLAIN = re.compile(r"([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]+)([!-&(-/:-@\[-^`{-~]*)")
#: Byte-level models name each byte by a visible character: itself if it is one in Latin-1, else the next from U+0100 on.
BYTE_NAMES = {b: 256 + k for k, b in enumerate(b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174))}


def pack(ids: np.ndarray) -> np.ndarray:
    """Ids (uint64) as selector-coded words, each taking as many ids as fit."""
    n = len(ids)
    if not n:
        return np.zeros(0, np.uint64)
    choice = np.full(n, 14, np.uint8)
    choice[ids >= np.uint64(1 << 60)] = 0
    largest = int(ids.max())
    for selector in range(13, 0, -1):
        count, width = int(COUNTS[selector]), int(WIDTHS[selector])
        if count > n:
            continue
        fits = np.ones(n, bool) if largest >> width == 0 else ids < np.uint64(1 << width)
        span = 1
        while span < count and len(fits):  # fits[i]: the next `span` ids all fit
            step = min(span, count - span)
            fits = fits[:-step] & fits[step:]
            span += step
        if not fits.any():
            break  # narrower ids never fit where wider ones don't
        choice[:len(fits)][fits] = selector
    steps, at, i = COUNTS[choice].astype(np.uint8).tobytes(), [], 0
    while i < n:
        at.append(i)
        i += steps[i]
    at = np.array(at)
    selectors = choice[at]
    sizes = np.where(selectors == 0, 2, 1)
    place = np.cumsum(sizes) - sizes
    words = np.zeros(int(sizes.sum()), np.uint64)
    words[place] = selectors.astype(np.uint64) << np.uint64(60)
    words[place[selectors == 0] + 1] = ids[at[selectors == 0]]
    for selector in np.unique(selectors[selectors > 0]).tolist():
        own = selectors == selector
        for k in range(int(COUNTS[selector])):
            words[place[own]] |= ids[at[own] + k] << np.uint64(k * int(WIDTHS[selector]))
    return words


def unpack(words: np.ndarray) -> np.ndarray:
    """The ids that ``pack`` coded; all words of a selector at once."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    for i in np.flatnonzero(selectors == 0).tolist():  # an escape's selector, unless it is itself an escaped id
        if not raw[i]:
            raw[i + 1] = True
    counts = np.where(raw, 1, COUNTS[np.minimum(selectors, 14)])
    counts[(selectors == 0) & ~raw] = 0
    place = np.cumsum(counts) - counts
    ids = np.zeros(int(counts.sum()), np.uint64)
    ids[place[raw]] = words[raw]
    for selector in range(1, 15):
        own = (selectors == selector) & ~raw
        if own.any():
            width = int(WIDTHS[selector])
            shifts = np.arange(COUNTS[selector], dtype=np.uint64) * np.uint64(width)
            values = (words[own][:, None] >> shifts) & np.uint64((1 << width) - 1)
            ids[place[own][:, None] + np.arange(COUNTS[selector])] = values
    return ids


class Encoder(dict):
    """Token ids by word, as little-endian unsigned 32-bit integers, encoded when first asked for.

    Texts are cut at spaces and line ends, so the tokenizer must drop white
    space, as word-level BPE files do. Where it also lower-cases letters and
    parts them from punctuation, which a few samples show, words of plain
    letters go to its model directly, since normalising changes nothing but their case;
    everything else takes its full path.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.direct = True
        self.direct = all(self[w] == self.full(w) for w in ("Thebq", "xylo,", "abc&&&", "Éçan", "größe.%%%"))

    def full(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        parts = PLAIN.fullmatch(word) if self.direct else None
        if parts and parts[2]:
            return self[parts[1]] + self[parts[2]]
        if parts:
            word_bytes = word.lower() if word.isascii() else word.lower().encode().decode("latin-1").translate(BYTE_NAMES)
            ids = array("I", [t.id for t in self.model.tokenize(word_bytes)]).tobytes()
        else:
            ids = self.full(word)
        if len(self) < REMEMBERED:
            self[word] = ids
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text."""
        return [b"".join(map(self.__getitem__, t.replace("\n", " ").split(" "))) for t in texts]


@lru_cache(maxsize=1)
def encoder(tokenizer_file: str) -> Encoder:
    """One for all tasks that a Python worker runs."""
    return Encoder(tokenizer_file)


def open_folder(folder: str):
    """The file system of a folder and its path there; the folder's scheme says where it is."""
    from pyarrow import fs

    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    if folder.startswith(("s3a:", "s3n:")):  # Spark's names for what is s3 elsewhere
        folder = "s3:" + folder.partition(":")[2]
    return fs.FileSystem.from_uri(folder)


def write_partition(folder: str, tokenizer_file: str):
    """The task that writes the documents of its partition, sorted by id, as one file."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sink, ids, lengths, names, blocks, documents = None, [], [], [], [], 0
        system, root = open_folder(folder)
        part = TaskContext.get().partitionId()
        path = posixpath.join(root, f"part-{part:06d}-{uuid.uuid4().hex}.tok")  # a repeated task writes a file of its own

        def close_block() -> None:
            words = pack(np.frombuffer(b"".join(ids), "<u4").astype(np.uint64))
            blocks.append((sink.tell(), len(words), documents - sum(b[2] for b in blocks)))
            sink.write(words.astype("<u8").tobytes())
            ids.clear()

        held = 0
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            names.append(batch["doc_id"].to_numpy("<i8"))
            for lo in range(0, len(texts), AT_ONCE):
                for data in encoder(tokenizer_file).encode(texts[lo:lo + AT_ONCE]):
                    if sink is None:
                        sink = system.open_output_stream(path)
                        sink.write(MAGIC)
                    ids.append(data + END.to_bytes(4, "little"))
                    lengths.append(len(ids[-1]) // 4)
                    documents, held = documents + 1, held + lengths[-1]
                    if held >= BLOCK_IDS:
                        close_block()
                        held = 0
        if sink is None:
            return
        if ids:
            close_block()
        sink.write(np.concatenate(names).tobytes() + np.array(lengths, "<u4").tobytes())
        sink.write(np.array([*chain.from_iterable(blocks), len(blocks), documents], "<u8").tobytes())
        sink.close()
        yield pd.DataFrame({"part": [part], "file": [posixpath.basename(path)], "documents": [documents],
                            "ids": [int(np.sum(lengths, dtype=np.int64))]})
    return run


def read_file(source) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Document ids and token ids of an open file, block by block."""
    n_blocks, n_docs = np.frombuffer(source.read_at(16, source.size() - 16), "<u8").tolist()
    at = source.size() - 16 - 24 * n_blocks
    table = np.frombuffer(source.read_at(24 * n_blocks, at), "<u8").reshape(-1, 3).tolist()
    lengths = np.frombuffer(source.read_at(4 * n_docs, at - 4 * n_docs), "<u4").astype(np.int64)
    names = np.frombuffer(source.read_at(8 * n_docs, at - 12 * n_docs), "<i8")
    done = 0
    for offset, words, documents in table:
        own = slice(done, done + documents)
        ids = unpack(np.frombuffer(source.read_at(8 * words, offset), "<u8").astype(np.uint64))
        yield names[own], np.split(ids, np.cumsum(lengths[own])[:-1])
        done += documents


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str) -> DataFrame:
    """Write ``docs`` (``doc_id``, ``text``; others are ignored) to ``folder`` and return its list of files.

    ``part, file, documents, ids, start``: files in order, and how many ids the
    earlier ones hold. Documents go in ascending order of id, null first; rows
    that share an id are ordered by text. A null or empty text is just the end
    id. Files that failed or repeated tasks leave behind are not in the list.
    """
    rows = docs.select("doc_id", "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, size // FILE_BYTES, min(rows.sparkSession.sparkContext.defaultParallelism, size >> 20))
    rows = rows.withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    files = (rows.repartitionByRange(int(parts), "doc_id").sortWithinPartitions("doc_id", "text")
             .mapInPandas(write_partition(folder, tokenizer_file), "part int, file string, documents bigint, ids bigint")
             .checkpoint())
    before = F.coalesce(F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return files.withColumn("start", before)


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in the listed files.

    ``start`` is the number of ids of all documents before it; ``ids`` holds
    them as little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = open_folder(folder)
        for file, start in chain.from_iterable(b[["file", "start"]].itertuples(index=False) for b in batches):
            with system.open_input_file(posixpath.join(root, file)) as source:
                for names, documents in read_file(source):
                    lengths = np.array([len(d) for d in documents])
                    yield pd.DataFrame({"doc_id": names, "start": start + np.cumsum(lengths) - lengths,
                                        "ids": [d.astype("<u4").tobytes() for d in documents]})
                    start += int(lengths.sum())

    listed = files.select("part", "file", "start")
    return (listed.repartition(max(1, listed.count()), "part").mapInPandas(run, "doc_id bigint, start bigint, ids binary")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))))


def new_folder(spark: SparkSession) -> str:
    """A fresh folder for token files under the shared folder of the session."""
    folder = f"{shared_dir(spark).rstrip('/')}/tokens-{uuid.uuid4().hex}"
    system, root = open_folder(folder)
    system.create_dir(root, recursive=True)
    return folder


def tokenized(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write ``docs`` as token files and return, from these, each document's place in the corpus.

    ``doc_id, start, n_tokens, ids_crc32``, the last over the ids as little-endian unsigned 32-bit integers.
    """
    folder = new_folder(docs.sparkSession)
    return (read_token_files(write_token_files(docs, tokenizer_file, folder), folder)
            .select("doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents, summed up by document as read back."""
    return tokenized(read_landed(spark, folder, "documents"), tokenizer_path())


def tokenizer_path() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

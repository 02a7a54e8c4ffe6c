"""Token-id files: whole texts as ids, in key order, in patched frame-of-reference blocks.

Documents are range-partitioned by key and encoded where they land. A task streams through its rows and writes
files of a bounded number of ids, each under a temporary name first, so a task that runs again replaces whole
files only. Where a document starts in the corpus follows from the ids counted in the files before.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagemill.llm.common import staged, table
from pagemill.llm.packed_ids import decode_file, encode_file
from pagemill.llm.word_encoder import WordEncoder
from pagemill.session import run_dir

END_ID = 0
FILE_IDS = 2_000_000
_MANIFEST = "file string, part int, number int, n_ids long"


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", end_id: int = END_ID, file_ids: int = FILE_IDS
) -> DataFrame:
    """Write the ids of every text of ``docs`` to ``folder``; returns the manifest, one row for each file.

    Texts are in ascending order of the integer ``key`` (equal keys: by text), each followed by ``end_id``. A NULL or
    empty text is its end id alone; rows with a NULL key are an error, as they have no place in the order.
    A text longer than ``file_ids`` makes its file larger. The manifest is stored beside the files.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    end = np.array([end_id], "<u4")
    checked = F.coalesce(F.col(key), F.raise_error(F.lit(f"{key} is NULL")).cast("long")).cast("long")
    ranged = docs.select(checked.alias("key"), F.col("text")).repartitionByRange(parts, "key")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = WordEncoder.shared(tokenizer), TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        ids: list[np.ndarray] = []
        keys: list[int] = []
        size = number = 0

        def flush() -> pd.DataFrame:
            name = f"{root}/{part:06d}-{number:06d}.ids"
            with store.open_output_stream(temporary := f"{name}.{uuid.uuid4().hex}") as out:
                out.write(encode_file(np.concatenate(ids), np.array(keys), np.array([len(x) for x in ids])))
            store.move(temporary, name)
            return pd.DataFrame({"file": [os.path.basename(name)], "part": part, "number": number, "n_ids": size})

        for batch in batches:
            for k, text in zip(batch["key"].tolist(), batch["text"].tolist(), strict=True):
                ids.append(np.concatenate((encoder.encode(text), end)))
                keys.append(k)
                size += len(ids[-1])
                if size >= file_ids:
                    yield flush()
                    ids, keys, size, number = [], [], 0, number + 1
        if keys:
            yield flush()

    return staged(ranged.sortWithinPartitions("key", "text").mapInPandas(write, _MANIFEST), "token_manifest")


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """The documents of written files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``."""
    order = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = manifest.select("file", F.coalesce(F.sum("n_ids").over(order), F.lit(0)).alias("file_start"))
    content = manifest.sparkSession.read.format("binaryFile").option("pathGlobFilter", "*.ids").load(folder)
    content = content.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, data in zip(batch["file"], batch["content"], strict=True):
                ids, keys, lengths = decode_file(data)
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[e - n : e].tobytes()) for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                yield pd.DataFrame(
                    {"file": name, "doc_id": keys, "within": ends - lengths, "n_tokens": lengths, "ids_crc32": sums}
                )

    found = content.mapInPandas(read, "file string, doc_id long, within long, n_tokens long, ids_crc32 long")
    return found.join(starts, "file").select(
        "doc_id", (F.col("file_start") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all stored documents, read them back, and return a digest of each document.

    ``tokenizer`` is a tokenizer file, by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    out = f"{run_dir(spark, 'token_files')}/ids"
    return read_token_files(write_token_files(table(spark, folder, "documents"), out, tokenizer), out)

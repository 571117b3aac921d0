"""Token ids of a corpus as flat binary files with 64-bit document offsets.

A token folder holds, for each shard, three flat little-endian files:

- ``NAME.ids``: the token ids of its documents back to back, unsigned 16-bit
  if the vocabulary fits, else unsigned 32-bit;
- ``NAME.offsets``: signed 64-bit, where each document starts in the shard,
  and one last value for the end;
- ``NAME.docs``: signed 64-bit document ids, ``NO_ID`` for documents without one.

Shards follow each other in ascending ``doc_id`` order.  The manifest (one row
per shard) gives the number of tokens before each shard, from prefix sums.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.llm.encoding import encoder
from linkloom.session import scratch_path, write_and_read

SHARD = "shard int, name string, width int, n_docs long, n_tokens long"
_WIDTHS = {2: "<u2", 4: "<u4"}
#: Stands for a null document id in the files.
NO_ID = -(1 << 63)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, names_are_text: bool = False
) -> DataFrame:
    """Encode every whole text into token files under ``folder``; return the manifest.

    Null texts count as empty; each document ends with ``end_id``.  Names of special tokens
    in a text become these tokens, unless ``names_are_text``.  A retried
    task writes files of a new name, and only files named in the manifest count.
    ``folder`` is a URI or path that every executor can reach.
    """

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        shard = TaskContext.get().partitionId()
        name = f"{shard:06d}-{uuid.uuid4().hex}"
        encode = encoder(tokenizer_path, names_are_text)
        width = encode.id_bytes(end_id)
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        n_docs = n_tokens = 0
        end = np.array([end_id], _WIDTHS[width]).tobytes()
        paths = [f"{root}/{name}.{kind}" for kind in ("ids", "offsets", "docs")]
        with (
            store.open_output_stream(paths[0]) as ids,
            store.open_output_stream(paths[1]) as offsets,
            store.open_output_stream(paths[2]) as names,
        ):
            for frame in frames:
                names.write(frame["doc_id"].to_numpy("<i8").tobytes())
                for found in encode.encode(frame["text"]):
                    offsets.write(n_tokens.to_bytes(8, "little"))
                    ids.write(found.astype(_WIDTHS[width]).tobytes() + end)
                    n_tokens += len(found) + 1
                n_docs += len(frame)
            offsets.write(n_tokens.to_bytes(8, "little"))
        if n_docs:
            yield pd.DataFrame(
                [(shard, name, width, n_docs, n_tokens)],
                columns=["shard", "name", "width", "n_docs", "n_tokens"],
            )

    ordered = (
        docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                    F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    # Written once, so that later reads see the files of one attempt for each shard.
    shards = write_and_read(
        ordered.mapInPandas(write, SHARD), scratch_path(docs.sparkSession, "token-shards")
    )
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def open_shard(folder: str, name: str, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, offsets and document ids of one shard, memory-mapped where the store allows it."""
    store, root = fs.FileSystem.from_uri(folder)

    def flat(kind: str, dtype: str) -> np.ndarray:
        path = f"{root}/{name}.{kind}"
        if isinstance(store, fs.LocalFileSystem):
            return np.memmap(path, dtype, "r")
        with store.open_input_file(path) as file:
            return np.frombuffer(file.read_buffer(), dtype)

    return flat("ids", _WIDTHS[width]), flat("offsets", "<i8"), flat("docs", "<i8")


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Per document: doc_id, start (tokens of all documents before it), n_tokens, ids_crc32.

    ``ids_crc32`` is the checksum of its ids as little-endian unsigned 32-bit integers.
    """
    from zlib import crc32

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard in frame.itertuples():
                ids, offsets, names = open_shard(folder, shard.name, shard.width)
                for at in range(0, len(names), 10_000):
                    ends = np.asarray(offsets[at : at + 10_001])
                    sums = [
                        crc32(ids[a:b].astype("<u4").tobytes())
                        for a, b in zip(ends[:-1], ends[1:], strict=True)
                    ]
                    yield pd.DataFrame(
                        {
                            "doc_id": np.asarray(names[at : at + 10_000]),
                            "start": ends[:-1] + shard.base,
                            "n_tokens": np.diff(ends),
                            "ids_crc32": sums,
                        }
                    )

    return manifest.repartition("shard").mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    ).withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))

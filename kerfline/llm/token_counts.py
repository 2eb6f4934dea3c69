"""Find document boundaries in flat, unindexed token files.

Each file is an array of token ids with a separator id after every document. Files are split into
blocks that tasks scan independently. A prefix scan over one summary row per block then gives each
block the number of preceding documents and the end offset of the last one.
"""

from collections.abc import Iterator
from functools import cache
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline.llm.common.staging import staged_job
from kerfline.operators.ordering import with_running_aggregates
from kerfline.workspace import stage

BLOCK_TOKENS = 1024 * 1024

_BLOCK_KEY = ["file", "first"]


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    token_type: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count tokens per document in the files at ``path``, read as NumPy dtype ``token_type``.

    Returns one row per document with ``file``, ``doc_no`` and the token offset ``start`` (both
    zero-based within the file), ``n_tokens`` (excluding the separator) and ``terminated`` (whether
    the document ends with a separator).

    Consecutive separators produce a document with 0 tokens. Tokens after a file's last separator
    form an unterminated document. A document may span any number of blocks. Empty files produce no
    rows, and trailing bytes that do not form a whole token are ignored. Tasks read their byte
    ranges with PyArrow, so the filesystem must also be accessible to PyArrow.
    """
    bytes_per_token = np.dtype(token_type).itemsize
    files = spark.read.format("binaryFile").load(path)
    files = files.selectExpr(
        "_metadata.file_path AS file", f"length DIV {bytes_per_token} AS tokens"
    )
    return _documents(
        files.filter("tokens > 0"), separator, np.dtype(token_type), block_tokens
    )


@staged_job
def _documents(
    files: DataFrame, separator: int, dtype: np.dtype, block_tokens: int
) -> DataFrame:
    blocks = stage(
        _find_document_ends(files, separator, dtype, block_tokens), "separators"
    )
    # Sort each summary just after its block's start, so it only contributes to later blocks.
    summaries = blocks.selectExpr(
        "file",
        "first + 1 AS first",
        "bigint(size(ends)) AS count",
        "array_max(ends) AS last",
    )
    scan_rows = summaries.unionByName(
        blocks.select(*_BLOCK_KEY), allowMissingColumns=True
    )
    sort_keys = ["first", F.isnull("count")]
    offsets = with_running_aggregates(
        scan_rows, ["file"], sort_keys, before=(F.sum, "count"), edge=(F.max, "last")
    )
    offsets = offsets.filter("count IS NULL").fillna({"before": 0, "edge": -1})

    previous_ends = F.concat(F.array("edge"), F.slice("ends", 1, F.size("ends") - 1))
    return (
        blocks.join(offsets, _BLOCK_KEY)
        .withColumn("earlier", previous_ends)
        .select(
            "file", "tokens", "before", F.posexplode(F.arrays_zip("earlier", "ends"))
        )
        .selectExpr(
            "file",
            "before + pos AS doc_no",
            "col.earlier + 1 AS start",
            "col.ends - col.earlier - 1 AS n_tokens",
            "col.ends < tokens AS terminated",
        )
    )


def _find_document_ends(
    files: DataFrame, separator: int, dtype: np.dtype, block_tokens: int
) -> DataFrame:
    """Return blocks containing a document end, with the file-level token offsets in ``ends``."""

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolve_cached = cache(_resolve_filesystem)
        for block in (row for batch in batches for row in batch.to_pylist()):
            start = block["first"]
            stop = min(start + block_tokens, block["tokens"])
            filesystem, path = resolve_cached(block["file"])
            with filesystem.open_input_file(path) as file:
                data = file.read_at(
                    (stop - start) * dtype.itemsize, start * dtype.itemsize
                )
            tokens = np.frombuffer(data, dtype)
            ends = start + np.flatnonzero(tokens == separator)
            if stop == block["tokens"] and tokens[-1] != separator:
                ends = np.append(ends, stop)
            if len(ends):
                yield pa.RecordBatch.from_pylist([{**block, "ends": ends}])

    num_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_starts = F.sequence(F.lit(0), F.col("tokens") - 1, F.lit(block_tokens))
    return (
        files.withColumn("first", F.explode(block_starts))
        .repartition(num_partitions, *_BLOCK_KEY)
        .mapInArrow(
            scan_blocks, "file string, tokens long, first long, ends array<long>"
        )
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    parts = urlsplit(uri)
    return FileSystem.from_uri(
        unquote(parts.path) if parts.scheme == "file" else _normalize_s3_uri(uri)
    )


def _normalize_s3_uri(uri: str) -> str:
    return "s3" + uri.removeprefix("s3a") if uri.startswith("s3a:") else uri

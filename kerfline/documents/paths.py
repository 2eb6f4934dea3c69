"""Profile the nested schema of JSON documents to any depth."""

import json
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerfline.functions.json_text import is_object, mask_values, mask_simple_values
from kerfline.operators.evaluation import with_column_once

# Matches a key and its colon, a character identifying a value's type, or a closing bracket.
_TOKEN = re.compile(r'("(?:[^"\\]|\\.)*")\s*:|(")"|([\[\]{}0tfn])')
_JSON_TYPES = {
    "{": "object",
    "[": "array",
    '"': "string",
    "0": "number",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_PATHS_SCHEMA = pa.schema(
    {
        "path": "string",
        "json_type": "string",
        "occurrences": "int64",
        "document_count": "int64",
    }
)


def profile_json_paths(documents: DataFrame) -> DataFrame:
    """Compute ``occurrences`` and ``document_count`` for each ``path`` and ``json_type``.

    Identical rows count as one document, and rows whose ``doc_text`` is not a JSON object are
    skipped. Values are masked first, so only distinct document structures are parsed.
    """
    masked_counts = (
        documents.withColumn("doc_text", mask_simple_values("doc_text"))
        .distinct()
        .groupBy("doc_text")
        .agg(F.count("*").alias("documents"))
    )
    structure_counts = (
        with_column_once(masked_counts, "usable", is_object("doc_text"))
        .filter("usable")
        .groupBy(mask_values("doc_text").alias("outline"))
        .agg(F.sum("documents").alias("documents"))
    )
    aggregations = [
        F.sum(name).alias(name) for name in ("occurrences", "document_count")
    ]
    return (
        _extract_paths(structure_counts).groupBy("path", "json_type").agg(*aggregations)
    )


def _extract_paths(structure_counts: DataFrame) -> DataFrame:
    """Traverse each structure with a stack, which no built-in expression can do in linear time."""

    def parse_tree(text: str) -> dict:
        """Parse masked JSON into nested dicts of (path segment, array index) -> (type, children)."""
        root: dict = {}
        stack, key = [root], None
        for quoted_key, string_token, token in _TOKEN.findall(text):
            if quoted_key:
                key = json.loads(quoted_key).encode(errors="replace").decode()
            elif token in ("}", "]"):
                stack.pop()
            else:
                node_key = ("[]", len(stack[-1])) if key is None else (f".{key}", 0)
                key, children = None, {}
                stack[-1][node_key] = (_JSON_TYPES[string_token or token], children)
                if token in ("{", "["):
                    stack.append(children)
        return root["[]", 0][1]

    def iter_typed_paths(text: str) -> Iterator[tuple[str, str]]:
        stack = [("$", parse_tree(text))]
        while stack:
            path, children = stack.pop()
            for (segment, _), (json_type, subtree) in children.items():
                yield path + segment, json_type
                stack.append((path + segment, subtree))

    def count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            occurrences = Counter()
            document_counts = Counter()
            for text, num_documents in zip(*batch.to_pydict().values()):
                for typed_path, count in Counter(iter_typed_paths(text)).items():
                    occurrences[typed_path] += count * num_documents
                    document_counts[typed_path] += num_documents
            if document_counts:
                columns = [
                    *zip(*document_counts),
                    occurrences.values(),
                    document_counts.values(),
                ]
                yield pa.record_batch(list(map(list, columns)), schema=_PATHS_SCHEMA)

    return structure_counts.mapInArrow(
        count_paths,
        "path string, json_type string, occurrences long, document_count long",
    )

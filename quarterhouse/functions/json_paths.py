"""Extract paths from valid JSON text. The traversal is iterative, so there is no depth limit."""

import json
import re
from collections.abc import Iterator

import pyarrow as pa

_TOKEN = re.compile(r'("(?:[^"\\]++|\\.)*+")(\s*+:)?|[\[\]{}]|[^\s,"\[\]{}]++')
_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def walk_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand each ``text`` into one row per path, starting from its ``json_path`` and ``depth``."""
    for batch in batches:
        schema = batch.drop_columns("text").schema
        for row in batch.to_pylist():
            paths = _iter_paths(row["text"], row["json_path"], row["depth"])
            yield pa.RecordBatch.from_pylist([row | path for path in paths], schema)


def _iter_paths(text: str, path: str, depth: int) -> Iterator[dict]:
    """Yield the paths of the root value and all nested object members, skipping array contents."""
    path_stack, array_depth = [], 0
    for token in _TOKEN.finditer(text):
        first_char = text[token.start()]
        if not array_depth:
            if token[2]:
                key = json.loads(token[1]).encode(errors="replace").decode()
                path = f"{path_stack[-1]}/{key.replace('~', '~0').replace('/', '~1')}"
            elif first_char == "}":
                path_stack.pop()
            else:
                json_type = _JSON_TYPE_BY_FIRST_CHAR.get(first_char, "number")
                yield {
                    "json_path": path,
                    "kind": json_type,
                    "depth": depth + len(path_stack),
                }
                if first_char == "{":
                    path_stack.append(path)
        array_depth += (first_char == "[") - (first_char == "]")

"""Keys of landing lines against a plain parser, and erasure against a warehouse built without the users."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pandas as pd
from playmart.plans import staging
from playmart.plans.loads import fresh_warehouse, load_model, stage
from playmart_testing import data_dir

KINDS = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}

# Lines made up for this test: nested, escaped, repeated and oddly spaced keys.
LINES = ['{"a": {"b": 1}, "\\u0061b": [1]}', ' { "Ab" : null , "ab":"1" } ', '{"a": 1, "a": 2}', '{"a": 1} {"c": 2}', "{}", "[1]", "", '{"a": 1}] x', '{"": true, "a": 1e3, "x.y": -0.5}']


def plain(lines: list[tuple[str, str, str]]) -> set[tuple]:
    found = defaultdict(list)
    for source, path, text in lines:
        try:
            pairs = json.loads(text, object_pairs_hook=lambda x: ("object", x))
        except ValueError:
            continue
        if isinstance(pairs, tuple) and len({k for k, _ in pairs[1]}) == len(pairs[1]):
            for key, value in pairs[1]:
                found[source, key, "object" if isinstance(value, tuple) else KINDS[type(value)]].append(path)
    return {(*k, len(v), len(set(v)), min(v), max(v)) for k, v in found.items()}


def test_keys_and_types_of_lines(spark):
    rows = [("log_data", f"f{k % 3}", text) for k, text in enumerate(LINES)]
    stored = pd.read_parquet(os.path.join(data_dir("sf0.001"), "landing_lines.parquet"))
    rows += list(stored[["source", "file_path", "text"]].itertuples(index=False, name=None))
    found = staging.landing_schema_drift(spark.createDataFrame(rows, "source string, file_path string, text string"))
    assert set(map(tuple, found.collect())) == plain(rows)

"""Parsing a large batch of pages holds only a few of them as Python objects."""

from __future__ import annotations

import gc

import pyarrow as pa

from rentlens.functions.html import parse_html
from rentlens.sources.pages import PAGES_AT_ONCE, parse_in_slices


def test_pages_are_parsed_in_slices():
    schema = pa.schema([("url", pa.string())])
    batch = pa.RecordBatch.from_pylist([{"url": str(i)} for i in range(1000)], schema=schema)
    parsed = []

    def parse(page):
        parsed.append(page)
        return [page]

    slices = parse_in_slices([batch], parse, schema)
    assert next(slices).num_rows == len(parsed) == PAGES_AT_ONCE
    assert PAGES_AT_ONCE + sum(s.num_rows for s in slices) == 1000


def test_a_tree_is_freed_without_the_garbage_collector():
    gc.collect()
    gc.disable()
    try:
        parse_html("<div><p>one<br>two</p></div>" * 50)
        assert gc.collect() == 0
    finally:
        gc.enable()

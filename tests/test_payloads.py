"""Payload flattening jobs against reference SQL, and leaf flattening on made-up values."""

from __future__ import annotations

from datetime import datetime

import pytest

from touchline.functions.flatten import flatten_json_text


def test_flatten_leaves():
    value = '{"all": {"count": 9, "percentage": 52.90}, "empty": {}, "tags": ["a", 2], "nested": [{"x": 1}], "k": "v"}'
    assert flatten_json_text(value, "code") == [
        ("code_all_count", "9"), ("code_all_percentage", "52.90"), ("code_tags", "a, 2"),
        ("code_nested", '[{"x": 1}]'), ("code_k", "v")]
    assert flatten_json_text("480", "attacks") == [("attacks", "480")]
    assert flatten_json_text('{"a": 1, "a": 2}', "c") == [("c_a", "1"), ("c_a", "2")]
    assert flatten_json_text("not json", "c") == []

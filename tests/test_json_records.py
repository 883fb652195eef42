"""JSON files of records and of keyed entries, cut into many splits, against Python's own reader."""

import json
import random
from pathlib import Path

import pytest

from vulntrail.sources import catalog, json_records
from vulntrail.sources.exports import scan_sightings

SCHEMA = "hash string, msg string, branches array<string>, author_timezone int"


def _records(count):
    """Records made up for the test, with texts that look like the borders between records."""
    draw = random.Random(8)
    bits = ['}', '},{', '"', '\\', '{"', '", "hash": "x"', "]", ", ", "\n", "{", "é", "word ", '\\"', '}\n{"hash":"y"}', "[{"]
    text = lambda: "".join(draw.choices(bits, k=draw.randint(0, 9))) if draw.random() < 0.4 else "plain text " * draw.randint(0, 9)
    return [{"hash": str(i), "msg": text(), "branches": [text() for _ in range(draw.randint(0, 2))], "author_timezone": i} for i in range(count)]


@pytest.mark.parametrize("split,stretch", [(700, 5), (10**8, 10_000)])
def test_records_of_arrays_and_lines(spark, scratch, monkeypatch, split, stretch):
    monkeypatch.setattr(json_records, "_STRETCH", stretch)
    records = _records(900)
    forms = [
        json.dumps(records[:300]), json.dumps(records[300:500], indent=2, ensure_ascii=False), json.dumps(records[500:600], separators=(",", ":")),
        "\n".join(map(json.dumps, records[600:])) + "\n", "[]", "", "[\n{}\n]",
    ]
    for i, text in enumerate(forms):
        Path(scratch, f"vul_sightings_{i}.json").write_text(text)
    Path(scratch, "other.json").write_text(forms[0])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split))
    try:
        rows = scan_sightings(spark, scratch, schema=SCHEMA).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = sorted((r.asDict() for r in rows), key=lambda r: r["author_timezone"])
    assert got == records


@pytest.mark.parametrize("split,stretch", [(700, 5), (10**8, 10_000)])
def test_entries_of_catalogues(spark, scratch, monkeypatch, split, stretch):
    monkeypatch.setattr(json_records, "_STRETCH", stretch)
    # Entries made up for the test: they hold objects, empty ones too, beside texts that look like borders.
    entries = {}
    for r in _records(600):
        notes = {"a": {"b": {"c": r["msg"]}}, "d": {}, r["msg"]: {"name": "inner"}}
        entries[f"{r['msg']} {r['hash']}"] = {"name": r["hash"], "notes": notes, "description": r["msg"], "references": r["branches"]}
    items, lone = list(entries.items()), {"empty": {}}
    forms = [json.dumps(dict(items[:300])), json.dumps(dict(items[300:500]), indent=2), json.dumps(dict(items[500:]), ensure_ascii=False) + "\n", json.dumps(lone), "{}", ""]
    for i, text in enumerate(forms):
        Path(scratch, f"{i}.json").write_text(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split))
    try:
        rows = catalog.scan_module_metadata(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = sorted(((r.name, r.description, r.references) for r in rows if r.name), key=lambda r: int(r[0]))
    assert got == [(e["name"], e["description"], e["references"]) for e in entries.values()]
    assert [tuple(r) for r in rows if not r.name] == [(None,) * 7]

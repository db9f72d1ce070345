"""Whole records and the links in them, against a parser that reads each file from its start.  All lines are made up for the tests."""

import random

from line_helpers import LINE_SCHEMA
from trendrank.plans.full_records import full_trending_records, record_texts
from trendrank.plans.links import description_link_sites

START = 'abcdefghij{},24.02.01,{},chan,1,2024-01-01T00:00:00.000Z,"a""|""b",5,1,1,1,t,False,False,False,{}'


def parsed(text):
    """Records of a CSV text, character by character: the first line of each, its lines and its fields."""
    records, fields, field, quoted, began, line, at = [], [], "", False, 1, 1, 0
    while at < len(text):
        char = text[at]
        line += char == "\n"
        if quoted:
            if text[at:at + 2] == '""':
                field, at = field + '"', at + 1
            elif char == '"':
                quoted = False
            else:
                field += char
        elif char == '"' and not field and text[at - 1:at] in ("", ",", "\n"):
            quoted = True
        elif char in ",\n":
            fields, field = [*fields, field], ""
            if char == "\n":
                records.append((began, line - began, fields))
                fields, began = [], line
        else:
            field += char
        at += 1
    if quoted:
        records.append((began, line - began, [*fields, field]))
    return records


def rows(lines):
    return [(name, i, text) for name, texts in lines.items() for i, text in enumerate(texts, 1)]


def test_equal_to_a_sequential_parser(spark):
    make = random.Random(5)
    files = {}
    for name in range(60):
        texts = []
        for i in range(40):
            piece = "".join(make.choice(['"', '""', ",", "x", "yz", " "]) for _ in range(make.randint(0, 6)))
            texts.append(START.format(make.randint(0, 9), "t" if make.random() < 0.8 else piece, make.choice(["d", piece, f'"{piece}'])) if make.random() < 0.6 else piece)
        files[str(name)] = texts
    table = spark.createDataFrame(rows(files), LINE_SCHEMA)
    expected = sorted(
        (name, first, count, fields[2].strip(), fields[15].strip()) for name, texts in files.items()
        for first, count, fields in parsed("\n".join(texts) + "\n") if len(fields) == 16 and fields[0][:10] == "abcdefghij" and len(fields[0]) == 11 and fields[1] == "24.02.01")
    assert len(expected) > 500 and max(e[2] for e in expected) > 3
    for chunk in (2, 10_000):  # a record runs over several chunks, or a file is one chunk
        found = full_trending_records(table, chunk_lines=chunk)
        assert sorted(tuple(r) for r in found.select("export_file", "line_no", "line_count", "title", "description").collect()) == expected


def test_line_ends_marks_copies_and_other_files(spark):
    lines = ["\ufeff" + START.format(1, "t", '"one\r'), 'two ""x"" http://A.b./\r', '"\r', START.format(2, '5" disc', "d") + "\r"]
    table = spark.createDataFrame(rows({"a": lines}) * 2 + rows({"b": ['"never closed', "x"]}), LINE_SCHEMA)
    found = full_trending_records(table).orderBy("line_no").collect()
    assert [(r.line_no, r.line_count, r.title, r.tags, r.description) for r in found] == [(1, 3, "t", ["a", "b"], 'one\ntwo "x" http://A.b./'), (4, 1, '5" disc', ["a", "b"], "d")]
    assert record_texts(table.where("false")).count() == 0


def test_one_file_is_read_by_many_tasks(spark):
    lines = [START.format(i % 10, "t", '"a') if i % 2 else 'b"' for i in range(2001)]
    table = spark.createDataFrame(rows({"a": lines}), LINE_SCHEMA)
    found = full_trending_records(table, chunk_lines=100)
    assert found.count() == 1000
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    texts = [line for line in plan.splitlines() if "Window" in line and "text" in line]
    assert all("chunk" in line or "start" in line for line in texts)


def test_links_within_links_and_on_later_lines(spark):
    texts = ["see http://One.com/?u=HTTPS://two.org.:80 and http:// and\nhttp://http://a-b.c", None, "https://one.com https://one.com", "http://x.y\nz"]
    table = spark.createDataFrame([(f"v{i}", ["", "c"][i % 2], text) for i, text in enumerate(texts)], "video_id string, channel_title string, description string")
    assert sorted(map(tuple, description_link_sites(table).collect())) == [("a-b.c", 1, 1), ("http", 1, 1), ("one.com", 2, 1), ("two.org", 1, 1), ("x.y", 1, 1)]

import gzip
import json
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from stargauge.errors import BadLineError, StargaugeError
from stargauge.jobs.ingest import ingest_lines
from stargauge.operators.lines import first_records, profile_schema
from stargauge.session import default_settings
from stargauge.sources.jsonl import (
    infer_schema,
    parse_lines,
    parse_records,
    read_json,
    read_lines,
)
from stargauge.sources.versioned import VersionedFolder
from tests import brute_force, made_up

# Synthetic malformed and edge-case JSON lines.
EDGE_CASE_LINES = [
    *[
        "",
        " \t\r",
        " ",
        "\x0c",
        "{}",
        " {} ",
        "{}{}",
        "{},{}",
        "{},",
        "{}]",
        "{}]}",
        "{} x",
        "[{}]",
    ],
    *[
        '{},null],"x":[1',
        '{"a":1}],"b":[{}',
        "null",
        '""',
        "1",
        '"{}"',
        "﻿{}",
        "{a:1}",
        "{'a':1}",
    ],
    *[
        '{"a":NaN}',
        '{"a":-Infinity}',
        '{"a":01}',
        '{"a":1.}',
        '{"a":+1}',
        '{"a":1,}',
        '{"a":[1,]}',
    ],
    *[
        '{"a":1}//c',
        '{"a":"\t"}',
        '{"a":"\\q"}',
        '{"stars":"a\\q,"x":1}',
        '{"stars":tru}',
        '{"a":1e999}',
    ],
    *[
        '{"stars":1,"stars":2}',
        '{"stars":{"a":1,"a":2}}',
        '{"review_id":"x"}',
        '{"review_id":1e40}',
    ],
    *['{"stars":5},{"__end":""}]} junk', '{}],"__items":[{"stars":5}'],
]


def make_lines_df(spark, texts, **kwargs):
    return made_up.table(spark, "review_lines", made_up.lines(texts, **kwargs))


def make_corrupted_lines(count: int) -> list[str]:
    """Generate synthetic lines by randomly inserting and deleting characters in a valid JSON record."""
    rng = random.Random(5)
    record = '{"stars": 4, "review_body": "a\\n\\"b\\u00e9", "tags": [1.5e3, {"k": null}], "ok": true}'
    corrupted_lines = []
    for _ in range(count):
        start = rng.randrange(len(record) + 1)
        noise = "".join(rng.choices('{}[]",:\\ 0e-', k=rng.randrange(3)))
        corrupted_lines.append(
            record[:start] + noise + record[start + rng.randrange(3) :]
        )
    return corrupted_lines


def test_line_classification_matches_standard_json_parser(spark):
    texts = EDGE_CASE_LINES + make_corrupted_lines(4000)
    lines_df = make_lines_df(spark, texts)
    expected = {line: brute_force.line_kind(line) for line in texts}
    for fields in ((), ("review_id", "stars", "review_body")):
        actual = parse_lines(lines_df, fields).select("line", "kind").collect()
        assert [row for row in actual if row.kind != expected[row.line]] == []
    n_records = sum(expected[line] == "record" for line in texts)
    stars_profile = profile_schema(lines_df).filter("field = 'stars'").collect()
    assert (
        sum(row.n_records for row in stars_profile) + stars_profile[0].n_missing
        == n_records
    )


def test_parse_records_casts_fields_and_keeps_rows_with_type_mismatches(spark):
    texts = [
        '{"stars": 4, "review_id": -9223372036854775808, "review_body": " \\ud83d\\ude42 "}',
        '{"stars": "4", "review_id": 1.5, "Review_Body": "x", "extra": {"review_body": "y"}}',
        '{"stars": null, "review_id": 9223372036854775808, "review_body": 12}',
    ]
    fields = ["stars", "review_id", "review_body"]
    rows = (
        parse_records(make_lines_df(spark, texts), fields)
        .orderBy("line_no")
        .select(fields)
        .collect()
    )
    assert list(map(tuple, rows)) == [
        ("4", -(2**63), " 🙂 "),
        ("4", None, None),
        (None, None, "12"),
    ]


def test_large_deeply_nested_record_is_not_malformed(spark):
    length = 21_000_000
    prefix = (
        '{"deep": '
        + "[" * 2000
        + "]" * 2000
        + ', "long": '
        + "7" * 2000
        + ', "review_body": "'
    )
    line = F.concat(
        F.lit(prefix), F.repeat(F.lit("x"), F.col("id").cast("int")), F.lit('"}')
    )
    records_df = parse_records(
        spark.range(length, length + 1).select(line.alias("line")), ["review_body"]
    )
    assert records_df.select(F.length("review_body")).collect() == [(length,)]


def test_json_types_are_inferred_from_literal_syntax(spark):
    expected_types = {
        "1" + "0" * 40: "integer",
        "-0": "integer",
        "1.0": "float",
        "1e2": "float",
        "1e999": "float",
        '"1"': "string",
        '""': "string",
        '"' + '\\"x' * 20_000 + '"': "string",
        "false": "boolean",
        "null": "null",
        '["a"]': "array",
        '{"a": 1, "a": 2}': "object",
    }
    line = (
        "{"
        + ", ".join(f'"k{k:02}": {value}' for k, value in enumerate(expected_types))
        + ', "k00": 5}'
    )
    rows = profile_schema(make_lines_df(spark, [line])).orderBy("field").collect()
    assert [(row.json_type, row.n_records) for row in rows] == [
        (kind, 1) for kind in expected_types.values()
    ]


def test_first_records_skips_any_number_of_invalid_lines(spark):
    late = made_up.lines([""] * 20 + ["{}"] * 5, file_name="late.json")
    short = made_up.lines(["{}", "x"], first_id=100, file_name="short.json")
    full = made_up.lines(["{}"] * 30, first_id=200, file_name="full.json")
    offset = [
        {**row, "line_no": row["line_no"] + 500}
        for row in made_up.lines(["{}"] * 4, first_id=300)
    ]
    head_df = first_records(
        made_up.table(spark, "review_lines", late + short + full + offset), 3, ()
    )
    actual = [
        (row.line_no, row.record_no)
        for row in head_df.orderBy("file_name", "record_no").collect()
    ]
    assert actual == [
        (501, 1),
        (502, 2),
        (503, 3),
        (1, 1),
        (2, 2),
        (3, 3),
        (21, 1),
        (22, 2),
        (23, 3),
        (1, 1),
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    texts = ["" if k % 7 == 0 else json.dumps({"review_id": k}) for k in range(1, 900)]
    (tmp_path / "train").mkdir()
    (tmp_path / "train" / "big.json").write_text("\n".join(texts) + "\n")
    (tmp_path / "train" / "small.json.gz").write_bytes(gzip.compress(b"{}\r\nlast"))
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        rows = read_lines(spark, str(tmp_path)).orderBy("line_id").collect()
    assert [(row.line_no, row.line) for row in rows] == [
        *enumerate(texts, 1),
        (1, "{}"),
        (2, "last"),
    ]
    assert [row.line_id for row in rows] == list(range(1, len(rows) + 1))
    assert {row.folder for row in rows} == {"train"}


def test_line_numbers_are_stable_when_splits_change_and_session_config_is_unchanged(
    spark, tmp_path
):
    (tmp_path / "a.json").write_text("".join(f"{n}\n" for n in range(1, 5001)))
    original_conf = spark.conf.getAll
    lines_df = read_lines(spark, str(tmp_path))
    assert spark.conf.getAll == original_conf
    parallel_conf = {
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.leafNodeDefaultParallelism": "50",
    }
    with default_settings(spark, parallel_conf):
        assert lines_df.filter("line = string(line_no)").count() == 5000


def test_ingest_loads_arbitrary_json_with_inferred_schema(spark, tmp_path):
    texts = [
        '{"review_id": "x", "stars": 4, "tags": ["a"], "a.b`c": {"n": 1}}',
        '{"cut',
        '{"review_id": 7, "stars": 4.5, "ok": true}',
        "",
    ]
    (tmp_path / "a.json").write_text("\n".join(texts) + "\n")
    lines_df = read_lines(spark, str(tmp_path / "a.json"))
    output_path = str(tmp_path / "out")
    schema = infer_schema(lines_df)
    result = ingest_lines(lines_df, output_path, schema=schema)
    assert [
        row.asDict(True)
        for row in result.accepted.drop("folder").orderBy("line_id").collect()
    ] == [
        {
            "line_id": 1,
            "review_id": "x",
            "stars": 4.0,
            "tags": ["a"],
            "a.b`c": {"n": 1},
            "ok": None,
        },
        {
            "line_id": 3,
            "review_id": "7",
            "stars": 4.5,
            "tags": None,
            "a.b`c": None,
            "ok": True,
        },
    ]
    assert dict(result.quarantined.select("line_no", "reason").collect()) == {
        2: "malformed",
        4: "blank",
    }
    with pytest.raises(BadLineError, match="line 2"):
        ingest_lines(lines_df, output_path, strict=True, schema=schema)
    with pytest.raises(StargaugeError, match="line_no"):
        ingest_lines(lines_df, output_path, schema=schema.add("line_no", "string"))


def test_read_json_infers_schema_and_raises_on_malformed_line(spark, tmp_path):
    (tmp_path / "good.json").write_text('{"stars": 4, "ok": true}\n\n{"stars": "5"}\n')
    assert [row.stars for row in read_json(spark, str(tmp_path)).collect()] == [
        "4",
        "5",
    ]
    (tmp_path / "bad.json").write_text("{'stars': 4}\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_json(spark, str(tmp_path), "stars string").collect()


def test_ingest_quarantines_bad_lines_overwrites_output_and_supports_strict_mode(
    spark, tmp_path
):
    output_path = str(tmp_path)
    lines_df = make_lines_df(spark, ['{"stars": 4}', "", '{"cut', '{"stars": 4}'])
    result = ingest_lines(lines_df, output_path)
    assert [row.stars for row in result.accepted.collect()] == ["4", "4"]
    assert sorted(
        result.quarantined.select("file_name", "line_no", "reason", "line").collect()
    ) == [
        ("train/a.json", 2, "blank", ""),
        ("train/a.json", 3, "malformed", '{"cut'),
    ]
    ingest_lines(
        make_lines_df(spark, ['{"stars": 1}'], folder="test"), output_path, strict=True
    )
    with pytest.raises(BadLineError, match="train/a.json, line 2: blank"):
        ingest_lines(lines_df, output_path, strict=True)
    assert VersionedFolder(spark, output_path).current().select(
        "split", "stars"
    ).collect() == [("test", "1")]

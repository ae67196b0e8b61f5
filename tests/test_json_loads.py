"""Test JSON loading against Python's parser, using synthetic people and malformed records."""

import json
import re
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from gristline.plans.uploads import jobs
from gristline.sources.json_records import (
    UPLOAD_SCHEMA,
    Layout,
    select_accepted,
    parse_records,
)
from tests.support import assert_same_rows, read_table, records, values, write_table

PERSON = {"id": int, "first_name": str, "last_name": str, "dob": date}
ADDRESS_FIELD_TYPES = {
    "status": str,
    "address": str,
    "city": str,
    "state": str,
    "zip": int,
    "numberOfYears": int,
}

EDGE_CASE_LINES = [
    "{}",
    " \t",
    '{"id": "007", "dob": "2024-02-29", "addresses": null, "extra": [1]}\r',
    '{"id": 1, "x": 1, "x": 2}',
    '{"id": 1} trailing',
    '{"id": 1}{"id": 2}',
    '{"id": 1}]',
    '{"id": 1}, 5',
    "{'id': 1}",
    '[{"id": 1}]',
    '"{}"',
    "null",
    '{"ID": "other field"}',
    '{"id": -9223372036854775808}',
    '{"id": 9223372036854775808}',
    '{"id": 1.0}',
    '{"id": true}',
    '{"id": " 1"}',
    '{"id": ""}',
    '{"first_name": 5}',
    '{"first_name": {"a": [1]}}',
    '{"first_name": " \\u00e9\\"5\\\\ ", "last_name": ""}',
    '{"dob": "2023-02-29"}',
    '{"dob": "2023-2-9"}',
    '{"id": 3, "addresses": "[{}]", "last_name": "after"}',
    '{"addresses": {"zip": 1}, "id": 4}',
    '{"addresses": "", "id": 5}',
    '{"addresses": []}',
    '{"addresses": [{}, {"zip": "12", "city": null}]}',
    '{"addresses": [{"zip": "1-2"}]}',
    '{"addresses": [5, {"city": "x"}, null, [{"city": "y"}], "{\\"city\\": \\"z\\"}"]}',
]


def cast_value(value, target_type):
    """Cast a value to its declared type. Raise ValueError if it is incompatible."""
    if value is None or (target_type is str and isinstance(value, str)):
        return value
    is_digits = isinstance(value, str) and re.fullmatch("[0-9]+", value)
    if target_type is int and (type(value) is int or is_digits):
        if -(2**63) <= int(value) < 2**63:
            return int(value)
    if (
        target_type is date
        and isinstance(value, str)
        and re.fullmatch(r"\d{4}-\d\d-\d\d", value)
    ):
        return date.fromisoformat(value)
    if isinstance(target_type, dict) and isinstance(value, dict):
        return {
            name: cast_value(value.get(name), dtype)
            for name, dtype in target_type.items()
        }
    raise ValueError(value)


def cast_person(record):
    addresses = [] if record.get("addresses") is None else record["addresses"]
    try:
        if isinstance(addresses, list) and None not in addresses:
            return {
                **cast_value(record, PERSON),
                "addresses": [cast_value(a, ADDRESS_FIELD_TYPES) for a in addresses],
            }
    except ValueError:
        pass
    return None


def parsed(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


def as_text(value):
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, date):
        return value.isoformat()
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def get_upload_files(uploads, table_no):
    matching = [
        u for u in uploads if re.match(f"table[_-]{table_no}(?![0-9])", u["file_name"])
    ]
    return {upload["upload_id"]: upload["content"] for upload in matching}.items()


def iter_upload_lines(uploads, table_no):
    for upload_id, content in get_upload_files(uploads, table_no):
        for line_no, line in enumerate(re.split("\r?\n", content), start=1):
            if line.strip():
                yield upload_id, line_no, line


def parse_upload_objects(uploads, table_no):
    if table_no == 2:
        arrays = [
            (upload_id, parsed(content))
            for upload_id, content in get_upload_files(uploads, 2)
        ]
        entries = [
            (i, pos, r)
            for i, a in arrays
            if isinstance(a, list)
            for pos, r in enumerate(a, 1)
        ]
    else:
        entries = [
            (i, pos, parsed(line))
            for i, pos, line in iter_upload_lines(uploads, table_no)
        ]
    return [entry for entry in entries if isinstance(entry[2], dict)]


@pytest.fixture
def uploads(data_dir, tmp_path):
    contents = {
        f"table_{n}.json": "\n".join(EDGE_CASE_LINES) for n in (1, 3, 4, 5, 6, 10)
    }
    valid = [line for line in EDGE_CASE_LINES if parsed(line) is not None]
    for i, content in enumerate(
        [f"[null,{','.join(valid)}]", "[]", "", "{}", "[{}] x", "[{}"]
    ):
        contents[f"table-2.{i}"] = content
    edge_case_uploads = [
        {"upload_id": -i, "file_name": name, "content": content}
        for i, (name, content) in enumerate(contents.items(), start=1)
    ]
    rows = (
        read_table(data_dir, "upload_files").to_dict("records") + edge_case_uploads * 2
    )
    write_table(tmp_path / "tables/upload_files.parquet", rows, UPLOAD_SCHEMA)
    return rows


def test_ingests_files_exactly_once_across_restarts(spark, uploads, tmp_path, out):
    for batch in range(2):
        write_table(
            tmp_path / f"landing/{batch}.parquet", uploads[batch::2], UPLOAD_SCHEMA
        )
        write_table(
            tmp_path / f"landing/again{batch}.parquet", uploads[:20], UPLOAD_SCHEMA
        )
        result = jobs.json_ingest_on_arrival(spark, str(tmp_path / "landing"), out)
    people = [
        (i, pos, cast_person(record))
        for i, pos, record in parse_upload_objects(uploads, 1)
    ]
    expected = [
        {"upload_id": i, "line_no": pos, **person}
        for i, pos, person in people
        if person
    ]
    assert_same_rows(result, expected)
    n_rejected = spark.read.parquet(f"{out}/table_1_rejected").count()
    assert n_rejected == len(list(iter_upload_lines(uploads, 1))) - len(expected)


def test_loads_each_layout_into_target_table_idempotently(
    spark, uploads, tmp_path, out
):
    fields = [*PERSON, "addresses"]
    entries = [
        (3, i, pos, {"src": line}) for i, pos, line in iter_upload_lines(uploads, 3)
    ]
    entries += [
        (n, i, pos, cast_person(r))
        for n in (2, 4)
        for i, pos, r in parse_upload_objects(uploads, n)
    ]
    entries += [
        (5, i, pos, dict.fromkeys(fields) | r)
        for i, pos, r in parse_upload_objects(uploads, 5)
    ]
    expected = [
        {"upload_id": i, "record_no": pos, "target_table": f"table_{n}"}
        | {name: as_text(record.get(name)) for name in ["src", *fields]}
        for n, i, pos, record in entries
        if record
    ]
    for _ in range(2):
        assert_same_rows(
            jobs.json_layouts_load(spark, str(tmp_path / "tables"), out), expected
        )
    rejected_files_df = spark.read.parquet(f"{out}/warehouse/table_2_rejected").filter(
        "record_no = 0"
    )
    assert values(
        rejected_files_df.filter("upload_id < 0"), "rejected_text", "upload_id"
    ) == (["[{}", "[{}] x", "{}", ""])


@pytest.mark.parametrize(
    "declared", jobs.DEFAULT_TABLES[:2], ids=lambda spec: spec.layout
)
def test_large_file_is_parsed_by_multiple_tasks(table, declared):
    people = [json.dumps({"id": i}) for i in range(500)]
    is_array = declared.layout is Layout.OUTER_ARRAY
    content = f"[{','.join(people)}]" if is_array else "\n".join(people)
    accepted_df = select_accepted(
        parse_records(table(UPLOAD_SCHEMA, [(1, "", content)] * 2), declared)
    )
    assert values(accepted_df, "id", "record_no") == list(range(500))
    assert (
        len(
            set(
                values(
                    accepted_df.withColumn("task", spark_partition_id()), "task", "id"
                )
            )
        )
        > 1
    )


def test_addresses_are_flattened_as_text(spark, uploads, tmp_path):
    expected = []
    for upload_id, line_no, record in parse_upload_objects(uploads, 6):
        addresses = (
            record.get("addresses") if isinstance(record.get("addresses"), list) else []
        )
        for address_no, address in list(enumerate(addresses, start=1)) or [(0, {})]:
            address = address if isinstance(address, dict) else {}
            expected.append(
                {"upload_id": upload_id, "line_no": line_no, "address_no": address_no}
                | {name: as_text(record.get(name)) for name in PERSON}
                | {
                    f"addresses_{name}": as_text(address.get(name))
                    for name in ADDRESS_FIELD_TYPES
                }
            )
    assert_same_rows(
        jobs.json_flatten_addresses(spark, str(tmp_path / "tables")), expected
    )


def test_declared_layout_controls_number_formatting(spark, tmp_path):
    content = '{"price": 1.50, "sold": true, "size": {"depth": 1E+2, "tags": ["a"]}}'
    uploads = [
        {"upload_id": i, "file_name": name, "content": content}
        for i, name in enumerate(["typed-goods.json", "text_goods.json"])
    ]
    write_table(tmp_path / "upload_files.parquet", uploads, UPLOAD_SCHEMA)
    schema = (
        "price double, sold boolean, size struct<depth: double, tags: array<string>>"
    )
    config_path = tmp_path / "tables.json"
    layouts = {"typed_goods": "object_string", "text_goods": "all_string"}
    config_path.write_text(
        json.dumps(
            [{"name": n, "layout": layouts[n], "schema": schema} for n in layouts]
        )
    )
    loaded_df = jobs.json_layouts_load(
        spark, str(tmp_path), declaration=str(config_path)
    )
    assert [
        tuple(row.values())[3:] for row in records(loaded_df.orderBy("upload_id"))
    ] == [
        ("1.5", "true", '{"depth":100.0,"tags":["a"]}'),
        ("1.50", "true", '{"depth":1E+2,"tags":["a"]}'),
    ]


def test_very_large_array_loads_fully_and_rejects_only_invalid_elements(spark):
    element_sql = """concat('{"id": 1, "padding": "', repeat('x', 1000000), '"},')"""
    content_sql = f"""concat('[', repeat({element_sql}, int(140 + id)), '{{"id": 1e999}}, "{{}}"]')"""
    files_df = spark.range(1).selectExpr("id AS upload_id", f"{content_sql} AS content")
    rows = parse_records(files_df, jobs.DEFAULT_TABLES[1]).collect()
    rejects = {
        row["record_no"]: row["rejected_text"] for row in rows if not row["record"]
    }
    assert len(rows) == 142 and rejects == {141: '{"id":1e999}', 142: '"{}"'}

"""Test CSV ingestion against a line-by-line reference parser built on Python's csv module."""

import csv
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

from tests.support import assert_same_rows, sql_rows, write_tables
from touchledger import analytics, loading
from touchledger.__main__ import main
from touchledger.loading.csv_loads import OUTCOMES, create_tables, load_files
from touchledger.schemas import (
    ATTRIBUTION,
    COSTS,
    INPUTS,
    PHASE_FLAGS,
    REPORT,
    SESSIONS,
    WEIGHTS,
)
from touchledger.sources.deliveries import read_delivery_folder
from touchledger.sources.files import WEIGHTS_HEADER
from touchledger.sources.stores import FolderStore

INTEGER = re.compile(r"[+-]?\d+", re.ASCII)
NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?", re.ASCII | re.IGNORECASE)


def parse_csv_line(line: str) -> list[str] | None:
    try:
        return next(csv.reader([line], strict=True))
    except csv.Error:
        return None


def parse_file(
    text: str,
) -> tuple[list[str] | None, list[tuple[int, list[str] | None]]]:
    header, *lines = re.split(r"\r?\n", text.removeprefix("\ufeff"))
    return parse_csv_line(header), [
        (line_no, parse_csv_line(line)) for line_no, line in enumerate(lines, 2) if line
    ]


def cast_fields(fields: list[str] | None, table) -> list | None:
    """Cast a line's fields to the table's column types, or return None if it is malformed."""
    if fields is None or len(fields) != len(table.columns):
        return None
    values = []
    for field, dtype in zip(fields, table.types.values()):
        if field == "" or dtype == "string":
            values.append(field or None)
        elif dtype == "int":
            if not (INTEGER.fullmatch(field) and -(2**31) <= int(field) < 2**31):
                return None
            values.append(int(field))
        else:
            if not NUMBER.fullmatch(field):
                return None
            values.append(Decimal(field).quantize(Decimal("0.0001"), ROUND_HALF_UP))
            if len(values[-1].as_tuple().digits) > int(re.search(r"\d+", dtype)[0]):
                return None
    return values


def iter_parsed_files(shop: str):
    for file_id, target, text in sorted(sql_rows(shop, "SELECT * FROM csv_files")):
        yield file_id, target, *parse_file(text)


def valid_weight_files(shop: str) -> dict[int, dict[str, list]]:
    valid_files = {}
    for version, text in sql_rows(shop, "SELECT * FROM weight_files"):
        header, lines = parse_file(text)
        rows = [cast_fields(fields, WEIGHTS) for _, fields in lines]
        weights = {row[0]: row[1:] for row in rows if row and None not in row}
        if header == WEIGHTS_HEADER and len(weights) == len(rows):
            valid_files[version] = weights
    return valid_files


def test_reads_valid_sessions_and_quarantines_invalid_lines(spark, shop, tmp_path):
    rows, rejected = [], []
    for file_id, target, header, lines in iter_parsed_files(shop):
        if target == SESSIONS.name and header != SESSIONS.columns:
            rejected += [(file_id, line_no) for line_no in (1, *dict(lines))]
        elif target == SESSIONS.name:
            parsed = {
                line_no: cast_fields(fields, SESSIONS) for line_no, fields in lines
            }
            rows += [
                (file_id, line_no, *values)
                for line_no, values in parsed.items()
                if values
            ]
            rejected += [
                (file_id, line_no) for line_no, values in parsed.items() if not values
            ]

    assert_same_rows(loading.sessions_csv_read(spark, shop, str(tmp_path)), rows)
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine/session_lines"))
    assert_same_rows(quarantined_df.select("file_id", "line_no"), rejected)


def test_column_types_are_inferred(spark, shop):
    expected = []
    for file_id, _, header, lines in iter_parsed_files(shop):
        for index, name in enumerate(header or []):
            column = [
                fields[index]
                for _, fields in lines
                if fields and len(fields) == len(header)
            ]
            non_empty = [field for field in column if field]
            type_matches = {
                "empty": not non_empty,
                "integer": all(map(INTEGER.fullmatch, non_empty)),
                "double": all(map(NUMBER.fullmatch, non_empty)),
                "string": True,
            }
            dtype = next(dtype for dtype in type_matches if type_matches[dtype])
            expected.append(
                (file_id, index + 1, name, dtype, len(non_empty), column.count(""))
            )
    assert_same_rows(loading.csv_schema_inference(spark, shop), expected)


def test_file_with_empty_first_line_has_no_header(spark, tmp_path):
    source = write_tables(
        tmp_path, csv_files=[(1, COSTS.name, "\nsession_id,cost\nabc\n")]
    )
    assert loading.csv_schema_inference(spark, source).collect() == []


def test_cli_loads_csv_folders(spark, shop, tmp_path):
    tables = {table.name: table for table in INPUTS}
    existing = {
        name: {r[0]: r for r in sql_rows(shop, f"SELECT * FROM {name}")}
        for name in tables
    }
    loaded, expected = defaultdict(dict), []
    for file_id, target, text in sql_rows(shop, "SELECT * FROM csv_files"):
        (tmp_path / target).mkdir(exist_ok=True)
        (tmp_path / target / f"{file_id}.csv").write_bytes(text.encode())
    for file_id, target, header, lines in iter_parsed_files(shop):
        for line_no, fields in lines if (table := tables.get(target)) else []:
            values = header == table.columns and cast_fields(fields, table)
            if not values or None in values[: len(table.required)]:
                outcome = "incomplete" if values else "malformed", None
            elif values[0] in existing[target]:
                outcome = "stored", values[0]
            else:
                outcome = (
                    "duplicate" if values[0] in loaded[target] else "loaded"
                ), values[0]
                loaded[target].setdefault(values[0], values)
            expected.append((file_id, line_no, target, *outcome))

    folders = dict(
        zip(("sessions", "costs", "conversions"), map(tmp_path.joinpath, tables))
    )
    options = {"source": shop, "output": tmp_path / "out"} | folders
    for run in ("first", "second"):
        run_options = options | {"save": tmp_path / run}
        main(
            [
                "load_csv_folders",
                *[f"--{name}={value}" for name, value in run_options.items()],
            ]
        )
    assert_same_rows(spark.read.parquet(str(tmp_path / "first")), expected)
    for name, table in tables.items():
        actual_df = FolderStore(spark, str(tmp_path / "out")).read_checked(table)
        assert_same_rows(actual_df, [*existing[name].values(), *loaded[name].values()])


def test_warehouse_load_is_idempotent(spark, shop, tmp_path):
    tables = {table.name: table for table in INPUTS}
    loaded, counts = defaultdict(dict), []
    for file_id, target, header, lines in iter_parsed_files(shop):
        table, outcomes = tables.get(target), Counter()
        for _, fields in lines:
            values = table and header == table.columns and cast_fields(fields, table)
            if not values:
                outcomes["malformed"] += 1
            elif None in values[: len(table.required)]:
                outcomes["incomplete"] += 1
            else:
                outcomes["duplicate" if values[0] in loaded[target] else "loaded"] += 1
                loaded[target].setdefault(values[0], values)
        counts.append((file_id, target, *[outcomes[outcome] for outcome in OUTCOMES]))

    warehouse = FolderStore(spark, str(tmp_path))
    for _ in range(2):
        assert_same_rows(
            loading.warehouse_setup_load(spark, shop, str(tmp_path)), counts
        )
    for table in (*INPUTS, ATTRIBUTION, REPORT):
        assert_same_rows(warehouse.read_checked(table), loaded[table.name].values())
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine/csv_lines"))
    assert quarantined_df.count() == sum(sum(row[3:]) for row in counts)


def test_folder_load_does_not_overwrite_existing_rows(spark, tmp_path):
    warehouse = FolderStore(spark, str(tmp_path))
    create_tables(warehouse)
    warehouse.append(COSTS, spark.sql("SELECT 'a' AS session_id, 1 AS cost"))
    (tmp_path / "costs.csv").write_text("session_id,cost\na,2\nb,\n")
    files_df = read_delivery_folder(spark, str(tmp_path / "costs.csv"), COSTS)
    (counts,) = load_files(files_df, warehouse, str(tmp_path)).collect()
    assert (counts.loaded, counts.duplicate) == (1, 1)
    assert sorted(warehouse.read(COSTS).collect()) == [("a", 1), ("b", None)]


def test_only_valid_weight_files_are_accepted(spark, shop, tmp_path):
    valid_files = valid_weight_files(shop)
    rows = [
        (v, channel, *weights)
        for v, file in valid_files.items()
        for channel, weights in file.items()
    ]
    assert_same_rows(loading.weights_csv_read(spark, shop, str(tmp_path)), rows)
    reasons = dict(
        spark.read.parquet(str(tmp_path / "quarantine/weight_files")).collect()
    )
    versions = [
        version for (version,) in sql_rows(shop, "SELECT version_id FROM weight_files")
    ]
    assert sorted([*reasons, *valid_files]) == sorted(versions)
    assert any("repeated channel" in reason for reason in reasons.values())


def test_what_if_scores_every_journey_with_each_valid_weight_file(spark, shop):
    journeys = sql_rows(
        shop,
        f"""SELECT revenue::DOUBLE, list(channel_name), list([{", ".join(PHASE_FLAGS.values())}])
            FROM touches GROUP BY conv_id, revenue""",
    )
    credit, attributed_revenue = Counter(), Counter()
    for version, weights in valid_weight_files(shop).items():
        for revenue, channels, phase_flags in journeys:
            scores = [
                sum(
                    flag * weight
                    for flag, weight in zip(touch_flags, weights.get(channel, ()))
                )
                for channel, touch_flags in zip(channels, phase_flags)
            ]
            for channel, score in zip(channels, scores):
                share = float(score / sum(scores)) if sum(scores) else 1 / len(scores)
                credit[version, channel] += share
                attributed_revenue[version, channel] += share * revenue
    expected = [(*key, credit[key], attributed_revenue[key]) for key in credit]
    assert_same_rows(analytics.weights_what_if(spark, shop), expected)

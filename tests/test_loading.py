"""Tests for raw file ingestion. The files built here, including corrupt ones, are synthetic."""

import csv
import io
import re

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from hearthstat.plans import loading
from hearthstat.sources.csv_files import scan_csv
from hearthstat.sources.tables import read_table
from tests.support import create_input_table, assert_tables_equal, list_data_files, rows

COLUMN_MAPPING = {
    "hhid": "hh",
    "q1": "code",
    "itm": "code",
    "q2": "unit",
    "unt": "unit",
}
COLUMN_MAPPING |= {
    "q3": "purch_quant",
    "qty": "purch_quant",
    "q4": "purch_value",
    "paid": "purch_value",
}
COLUMN_MAPPING |= {
    "q5": "own_value",
    "own": "own_value",
    "q6": "gift_value",
    "gift": "gift_value",
}
NULL_VALUES = ("", "NA", "nan", "inf", "-inf")
WHOLE, DECIMAL = r"-?\d+(\.0+)?", r"-?\d+(\.\d+)?"


def delivered(fmt, *payloads):
    return [
        {
            "file_id": i,
            "file_path": f"food_{i}.{fmt}",
            "file_format": fmt,
            "payload": payload,
        }
        for i, payload in enumerate(payloads, 1)
    ]


def to_stata_bytes(columns, **options):
    buffer = io.BytesIO()
    pd.DataFrame(columns).to_stata(buffer, write_index=False, version=114, **options)
    return buffer.getvalue()


def get_latest_files(inputs, file_format):
    files = inputs.pandas("raw_files").sort_values("file_id")
    return (
        files[files["file_format"] == file_format]
        .groupby("file_path")
        .tail(1)
        .itertuples()
    )


def read_csv_reference(inputs):
    records = []
    for file in get_latest_files(inputs, "csv"):
        lines = list(csv.reader(file.payload.decode("utf-8-sig").splitlines()))
        for line_no, fields in enumerate(lines[1:], 2):
            pairs = zip(map(str.lower, lines[0]), map(str.strip, fields))
            mapped = {
                COLUMN_MAPPING[k]: v
                for k, v in pairs
                if k in COLUMN_MAPPING and v not in NULL_VALUES
            }
            hh = mapped.pop("hh", None)
            is_parseable = all(
                re.fullmatch(WHOLE if name in ("code", "unit") else DECIMAL, text)
                for name, text in mapped.items()
            )
            if len(fields) == len(lines[0]) and hh and is_parseable:
                keys = {
                    "file_id": file.file_id,
                    "line_no": line_no,
                    "wave": file.wave,
                    "hh": hh,
                }
                records.append(
                    keys | {name: float(value) for name, value in mapped.items()}
                )
    return pd.DataFrame(records)


def test_csv_ingestion_matches_reference_reader(inputs):
    actual = inputs.run(loading.ingest_csv_files)
    assert_tables_equal(actual, read_csv_reference(inputs)[actual.columns])


def test_stata_ingestion_matches_reference_reader(inputs):
    frames, corrupt_file_ids = [], []
    for file in get_latest_files(inputs, "dta"):
        try:
            with pd.read_stata(io.BytesIO(file.payload), iterator=True) as reader:
                pdf = reader.read(convert_categoricals=False).rename(columns=str.lower)
                pdf["unit_label"] = pdf["q2"].map(reader.value_labels()["units"])
        except Exception:
            corrupt_file_ids.append((file.file_id,))
            continue
        pdf["hhid"] = pd.to_numeric(pdf["hhid"], errors="coerce")
        frames.append(
            pdf.assign(file_id=file.file_id, obs_no=pdf.index + 1, wave=file.wave)
        )
    actual = inputs.run(loading.ingest_stata_files)
    assert_tables_equal(
        actual, pd.concat(frames).rename(columns=COLUMN_MAPPING)[actual.columns]
    )
    assert rows(inputs.stored("stata_revisits_quarantine"), "file_id") == sorted(
        corrupt_file_ids
    )


def test_incremental_load_reads_only_new_files_and_drops_superseded_ones(
    spark, tmp_path
):
    def load(*files):
        pq.write_table(
            create_input_table("raw_files", files), tmp_path / "raw_files.parquet"
        )
        loaded = loading.ingest_csv_files(spark, str(tmp_path), str(tmp_path / "out"))
        quarantine = spark.read.parquet(str(tmp_path / "out/csv_revisits_quarantine"))
        return rows(loaded, "file_id", "line_no"), rows(
            quarantine, "file_id", "line_no", "problem"
        )

    first, second, third = delivered(
        "csv", b"hhid,q1\nA,1\nA,1\nB,two", b"hhid\nC", b"hhid\nNA"
    )
    second |= {"wave": 2013}
    third |= {"wave": 2015, "file_path": first["file_path"]}
    assert load(first) == load(first) == ([(1, 2), (1, 3)], [(1, 4, "unreadable code")])
    already_loaded = {**first, "payload": b""}
    assert load(already_loaded, second) == (
        [(1, 2), (1, 3), (2, 2)],
        [(1, 4, "unreadable code")],
    )
    files_before = list_data_files(tmp_path / "out/csv_revisits/wave=2013")
    assert load(first, second, third) == ([(2, 2)], [(3, 2, "no hh")])
    assert list_data_files(tmp_path / "out/csv_revisits/wave=2013") == files_before


def test_merge_upserts_revisits_without_rewriting_other_partitions(inputs):
    merge_keys = ["wave", "hh", "code"]
    updates = read_csv_reference(inputs).dropna(subset="code")
    updates = updates[
        updates["file_id"] == updates.groupby(merge_keys)["file_id"].transform("max")
    ]
    food = inputs.pandas("consumption").query("basket == 'food'")
    food = food.merge(
        updates[merge_keys].drop_duplicates(), how="left", indicator="match"
    )
    retained = food[food["match"] == "left_only"]
    retained = retained.assign(origin="survey", source_id=retained["row_id"], line_no=0)
    expected = pd.concat(
        [retained, updates.assign(origin="revisit", source_id=updates["file_id"])]
    )

    merged = inputs.run(loading.merge_food_revisits)
    assert_tables_equal(merged, expected[merged.columns])
    files_before = list_data_files(f"{inputs.output_dir}/food/wave=2009")
    assert_tables_equal(
        inputs.run(loading.merge_food_revisits), expected[merged.columns]
    )
    assert (
        files_before
        and list_data_files(f"{inputs.output_dir}/food/wave=2009") == files_before
    )


@pytest.mark.parametrize("wave", [2009, 2013])
def test_merge_reverts_updates_from_superseded_file(spark, tmp_path, wave):
    food = create_input_table(
        "consumption", [{"code": 1}, {"code": 2}], basket="food", purch_value=5
    )
    pq.write_table(food, tmp_path / "consumption.parquet")
    first = {**delivered("csv", b"hhid,q1,q4\n1,1,70\n")[0], "wave": wave}
    second = {**first, "file_id": 2, "wave": 2009, "payload": b"hhid,q1,q4\n1,2,80\n"}
    for files in ([first], [first, second]):
        pq.write_table(
            create_input_table("raw_files", files), tmp_path / "raw_files.parquet"
        )
        merged = loading.merge_food_revisits(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert rows(merged, "wave", "code", "purch_value") == [(2009, 1, 5), (2009, 2, 80)]


def test_merge_writes_only_affected_partitions_and_leaves_no_staging_files(
    spark, tmp_path
):
    food = create_input_table(
        "consumption", [{"wave": 2013}, {"wave": 2015}], basket="food", code=1
    )
    pq.write_table(food, tmp_path / "consumption.parquet")
    files = delivered(
        "csv", *(b"hhid,q1,q4\n1,1,%d\n" % amount for amount in (70, 80, 90))
    )
    files = [{**file, "wave": wave} for file, wave in zip(files, (2013, 2015, 2015))]

    def run_merge(raw_files):
        pq.write_table(
            create_input_table("raw_files", raw_files), tmp_path / "raw_files.parquet"
        )
        merged = loading.merge_food_revisits(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return rows(merged, "wave", "purch_value"), set(
            list_data_files(tmp_path / "out")
        )

    first_run = run_merge(files[:2])
    assert run_merge(files[:2]) == first_run
    merged, data_files = run_merge(files)
    assert merged == [(2013, 70), (2015, 90)]
    written = {
        str(file.parent.relative_to(tmp_path / "out"))
        for file in data_files - first_run[1]
    }
    assert written == {
        "food/wave=2015",
        "csv_revisits/wave=2015",
        "food_files",
        "csv_revisits_files",
    }


def test_scan_csv_matches_columns_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'X,extra,name\n1.5,0,"a, ""b"""\nNA,0,nan\n 12.0 ,0,c\n'
    )
    schema = StructType.fromDDL("name string, x double, absent int")
    actual = rows(scan_csv(spark, str(tmp_path), schema))
    assert actual == [(None, None, None), ('a, "b"', 1.5, None), ("c", 12, None)]
    renamed = scan_csv(
        spark, str(tmp_path), schema, {"absent": "q9 extra", "name": "#1"}
    )
    assert rows(renamed, "name", "absent") == [(None, 0), ("1.5", 0), ("12.0", 0)]

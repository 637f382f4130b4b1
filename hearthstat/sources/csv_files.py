"""Parse CSV text into typed records, matching columns by name. Parsing runs entirely in the JVM."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegralType, StructField, StructType

from hearthstat.functions.arithmetic import finite
from hearthstat.functions.expressions import with_columns, literal, alias_columns, is_in

NULL_TOKENS = ("", "NA", "nan", "inf", "-inf")
PLAIN_DECIMAL = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
# Lines from files larger than this are rebalanced across tasks.
TASK_BYTES = 4_000_000

_QUOTED = r' *+"(?:[^"]++|"")*+" *+'
_FIELD_PATTERN = literal(rf"({_QUOTED}|[^,]*+),")
_IS_QUOTED_PATTERN = literal(rf"\A{_QUOTED}\z")
_DECIMAL_PATTERN = literal(rf"\A{PLAIN_DECIMAL}\z")
_INTEGER_PATTERN = literal(r"\A([+-]?[0-9]+)(?:\.0*)?\z")
_BYTE_ORDER_MARK = literal(r"\A\x{FEFF}")
_LINE_END = literal(r"\r?\n|\r\z")


def read_as(text: str, field: StructField) -> str:
    """Return a SQL expression that casts `text` to the field's data type.

    Numbers must be in plain decimal notation and fit the target type; otherwise the result is null.
    """
    sql_type = field.dataType.simpleString()
    if isinstance(field.dataType, IntegralType):
        return f"try_cast(regexp_extract({text}, {_INTEGER_PATTERN}, 1) AS {sql_type})"
    if isinstance(field.dataType, DoubleType):
        return f"if({text} RLIKE {_DECIMAL_PATTERN}, {finite(f'try_cast({text} AS double)')}, NULL)"
    return f"try_cast({text} AS {sql_type})"


def _clean_field_expr(text: str, null_tokens: Sequence[str]) -> str:
    return f"if({is_in(f'trim({text})', null_tokens)}, NULL, trim({text}))"


def scan_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType,
    questions: Mapping[str, str] | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Read CSV files that share a header. Missing columns and null tokens become null.

    `questions` maps schema fields to their source header names, as in a `Layout`. Spark splits the
    files across tasks, so they can be any size. For differing headers, see `parse_csv_files`.
    """
    raw_df = spark.read.csv(paths, header=True, escape='"', enforceSchema=False)
    source_cols = {name.lower(): name for name in raw_df.columns}
    source_cols |= {
        f"#{position}": name for position, name in enumerate(raw_df.columns, start=1)
    }

    def build_column_expr(field: StructField) -> str:
        aliases = (questions or {}).get(field.name, field.name.lower()).split()
        source = next(
            (f"`{source_cols[name]}`" for name in aliases if name in source_cols),
            "string(NULL)",
        )
        return read_as(_clean_field_expr(source, null_tokens), field)

    return raw_df.select(
        *alias_columns(**{field.name: build_column_expr(field) for field in schema})
    )


def _split_fields_expr(line: str) -> str:
    """Return a SQL expression that splits a CSV line into fields and strips enclosing quotes."""
    unescaped_expr = (
        """replace(substring(trim(field), 2, length(trim(field)) - 2), '""', '"')"""
    )
    unquote_lambda = (
        f"field -> if(field RLIKE {_IS_QUOTED_PATTERN}, {unescaped_expr}, field)"
    )
    quoted_split_expr = f"transform(regexp_extract_all({line} || ',', {_FIELD_PATTERN}, 1), {unquote_lambda})"
    return f"""if(contains({line}, '"'), {quoted_split_expr}, split({line}, ','))"""


def _extract_data_lines(files: DataFrame, kept: Sequence[str]) -> DataFrame:
    """Return one row per non-empty data `_line`, with its header's `_width` and `_positions`."""
    text = f"regexp_replace(make_valid_utf8(string(payload)), {_BYTE_ORDER_MARK}, '')"
    split_df = with_columns(files, _lines=f"split({text}, {_LINE_END})")
    with_header_df = with_columns(
        split_df,
        _header=f"transform({_split_fields_expr('_lines[0]')}, name -> lower(trim(name)))",
    )
    position_expr = "if(name LIKE '#%', int(substring(name, 2)), int(array_position(_header, name)))"
    first_match_expr = (
        f"get(array_remove(transform(names, name -> {position_expr}), 0), 0)"
    )
    # With a non-outer explode, Spark would split each file an extra time to check it has lines.
    lines_df = with_columns(
        with_header_df,
        _width="size(_header)",
        _positions=f"transform(sources, names -> {first_match_expr})",
    ).selectExpr(
        *kept, "_width", "_positions", "posexplode_outer(_lines) AS (_index, _line)"
    )
    return lines_df.filter("_index > 0 AND _line <> ''")


def parse_csv_files(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse each file's `payload` into one row per non-empty line after the header.

    `files.sources` lists the lowercase header aliases for each field in `schema`, or a position
    such as `#3` for the third column. Other columns in `files` are passed through. The result has
    `record_no` (the line number), the schema fields, and `problem`, which is null for valid rows.
    """
    passthrough_cols = [
        name for name in files.columns if name not in ("payload", "sources")
    ]
    # Each file is a single value, so one task must split it into lines. Parsing can be distributed,
    # but shuffled lines use far more disk than the source file, so only rebalance large files.
    is_large = f"length(payload) > {TASK_BYTES}"
    lines_df = _extract_data_lines(files.filter(f"NOT {is_large}"), passthrough_cols)
    if not files.filter(is_large).isEmpty():
        lines_df = lines_df.unionByName(
            _extract_data_lines(files.filter(is_large), passthrough_cols).hint(
                "rebalance"
            )
        )
    text_cols = {field: f"_text{i}" for i, field in enumerate(schema)}
    cleaned_df = with_columns(
        with_columns(lines_df, _fields=_split_fields_expr("_line")),
        **{
            name: _clean_field_expr(f"get(_fields, _positions[{i}] - 1)", NULL_TOKENS)
            for i, name in enumerate(text_cols.values())
        },
    )
    typed_df = with_columns(
        cleaned_df,
        **{field.name: read_as(name, field) for field, name in text_cols.items()},
    )
    checks = {"size(_fields) <> _width": "wrong number of fields"}
    for field, name in text_cols.items():
        if not field.nullable:
            checks[f"{name} IS NULL"] = f"no {field.name}"
        checks[f"{name} IS NOT NULL AND `{field.name}` IS NULL"] = (
            f"unreadable {field.name}"
        )
    when_clauses = " ".join(
        f"WHEN {check} THEN {literal(reason)}" for check, reason in checks.items()
    )
    return typed_df.selectExpr(
        *passthrough_cols,
        "_index + 1 AS record_no",
        *schema.names,
        f"CASE {when_clauses} END AS problem",
    )

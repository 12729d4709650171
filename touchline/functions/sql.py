"""Expression builders for the ``sql`` modules, which define each job's expected result in plain DuckDB SQL.

These are reference queries, written for clarity rather than scale. No job runs them; the
tests compare every job's output with its reference query.
"""


def valid_json(text: str) -> str:
    """Build SQL that returns the text if it is valid JSON, otherwise null."""
    return f"(CASE WHEN json_valid({text}) THEN {text} END)"


def json_text(path: str, document: str = "raw_json") -> str:
    """Build SQL that extracts the value at a JSON path as a string."""
    return f"json_extract_string({valid_json(document)}, '$.{path}')"


def json_number(path: str, document: str = "raw_json") -> str:
    """Build SQL that extracts the finite number at a JSON path, quoted or not."""
    text = json_text(path, document)
    number = f"TRY_CAST({text} AS DOUBLE)"
    is_numeric = rf"regexp_full_match({text}, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')"
    return f"(CASE WHEN {is_numeric} AND isfinite({number}) THEN {number} END)"


def json_integer(
    path: str, document: str = "raw_json", data_type: str = "BIGINT"
) -> str:
    """Build SQL that extracts the integer at a JSON path, quoted or not; null if it overflows ``data_type``."""
    text = json_text(path, document)
    return f"(CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN TRY_CAST({text} AS {data_type}) END)"


def json_kind(duckdb_type: str) -> str:
    """Build SQL that maps DuckDB's type name for a JSON value to the standard JSON type name."""
    is_numeric = f"{duckdb_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_numeric} THEN 'number' ELSE replace(lower({duckdb_type}), 'varchar', 'string') END"


def round_half_up(value: str, digits: int) -> str:
    """Build SQL that rounds a double half away from zero using decimal arithmetic."""
    return f"round(({value})::DECIMAL(30, 9), {digits})::DOUBLE"


def scaled_ratio(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL for the ratio of two counts, multiplied by ``scale`` and rounded half up to an integer."""
    return f"((2 * {scale} * ({numerator}) + {denominator}) // (2 * {denominator}))::BIGINT"


def last_word(name: str) -> str:
    """Build SQL that extracts the last word of a name; null if there is none."""
    return rf"nullif(regexp_extract({name}, '([^\s\pZ]+)[\s\pZ]*$', 1), '')"

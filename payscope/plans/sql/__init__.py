"""Reference DuckDB SQL for the named jobs, run against views named after the input tables.

These queries are not tuned for scale and share no code with the jobs, so they serve as the
specification the jobs are tested against. Each file may reference the subqueries in `shared/` and
other jobs as `$name`, and may call the single-argument macros below as `@name(argument)`.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent

# DuckDB's interpolation and round() can introduce floating-point error in large doubles, putting a
# group of equal salaries outside its own outlier fence. Clamp and round with printf to avoid this.
_P05, _P95 = (
    f"least(greatest(quantile_cont(?, {p}), min(?)), max(?))" for p in (0.05, 0.95)
)

_MACROS = {
    "written": (
        "CASE WHEN ? NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', "
        "'1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') "
        "THEN ? END"
    ),
    "cleaned": (
        r"lower(regexp_replace(?, '^[\t-\r\x1c-\x1f\x{85}\pZ]+|[\t-\r\x1c-\x1f\x{85}\pZ]+$', "
        "'', 'g'))"
    ),
    "number": (
        r"CASE WHEN regexp_full_match(?, '[\t-\r ]*[+-]{0,1}(inf|infinity)[\t-\r ]*', 'i') "
        r"OR regexp_full_match(?, '[\t-\r ]*[+-]{0,1}(\d+|\d+\.\d*|\.\d+)(e[+-]{0,1}\d+){0,1}"
        r"[\t-\r ]*', 'i') AND isfinite(TRY_CAST(? AS DOUBLE)) THEN TRY_CAST(? AS DOUBLE) END"
    ),
    "year": "CASE WHEN ? = floor(?) THEN TRY_CAST(? AS BIGINT) END",
    "lower_bound": f"printf('%.6f', {_P05} - 1.5 * ({_P95} - {_P05}))::DOUBLE",
    "upper_bound": f"printf('%.6f', {_P95} + 1.5 * ({_P95} - {_P05}))::DOUBLE",
    "exact_mean": (
        "CAST(sum(CAST(? * 1000000000::HUGEINT AS HUGEINT)) // count(?) AS DECIMAL(28, 0)) "
        "* 0.000000001"
    ),
    "cents": "CAST(CAST(round(?, 9) AS VARCHAR) AS DECIMAL(10, 2))",
    "day": "CAST(make_timestamp(epoch_us(?)) AS DATE)",
}
_MACRO_CALL = re.compile(r"@(\w+)\(")
_SUBQUERY = re.compile(r"\$([a-z_]+)")


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def render_sql(name: str) -> str:
    """Render the SQL for a job or shared subquery, with all macros and subqueries expanded."""
    (path,) = _SQL_DIR.rglob(f"{name}.sql")
    sql = _expand_macros(path.read_text(encoding="utf-8"))
    return _SUBQUERY.sub(lambda match: f"(\n{render_sql(match[1])})", sql)


def _expand_macros(sql: str) -> str:
    for call in reversed(list(_MACRO_CALL.finditer(sql))):
        end, depth = call.end(), 1
        while depth:
            depth += {"(": 1, ")": -1}.get(sql[end], 0)
            end += 1
        body = _MACROS[call[1]].replace("?", f"({sql[call.end() : end - 1]})")
        sql = f"{sql[: call.start()]}({body}){sql[end:]}"
    return sql

"""Plain SQL definitions of the queries' results, in DuckDB's dialect, to check the jobs against.

They are written for clarity and not for scale, over views named like the tables. In a file,
``{{name}}`` stands for the result of ``name.sql``, and the shorthands below may be used.
"""

from __future__ import annotations

import re
from pathlib import Path

from baitwise.functions.text import MISSING_TOKENS

_STRIP = r"regexp_replace({0}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"
_DOUBLE = f"try_cast({_STRIP} AS DOUBLE)"
_IS_NUMERAL = (
    rf"regexp_full_match({_STRIP}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
)

SQL_MACROS = {
    "STRIP": _STRIP,
    "NUMBER": f"(CASE WHEN {_IS_NUMERAL} AND isfinite({_DOUBLE}) THEN {_DOUBLE} END)",
    "PRESENT": f"(CASE WHEN {{0}} NOT IN {MISSING_TOKENS} THEN {{0}} END)",
    "TOKENS": "coalesce(string_split({0}, ';'), [NULL])",
    "IS_HIT": "({0} >= 0.75 AND NOT isnan({0}))",
}


def definition(name: str) -> str:
    """The self-contained statement for the file ``<name>.sql``."""
    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    text = re.sub(
        rf"\b({'|'.join(SQL_MACROS)})\(([\w.\[\]]+)\)",
        lambda call: SQL_MACROS[call[1]].format(call[2]),
        path.read_text(encoding="utf-8"),
    )
    return re.sub(r"\{\{(\w+)\}\}", lambda other: f"(\n{definition(other[1])})", text)

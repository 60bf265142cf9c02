"""Reference implementations of the queries in DuckDB SQL.

They are written for clarity, follow the rules step by step and share no code with the Spark
implementation, so tests can use them as an independent oracle. Each lives in the ``sql``
directory of its query's package and may use the CTEs in ``definitions.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files

# Expansion of the WORDS_OF(text) macro: split on whitespace, normalize tokens, drop short ones.
WORDS_OF_SQL = r"""list_filter(
  list_transform(
    regexp_split_to_array(coalesce({text}, ''), '[ \t\n\r\f]'),
    lambda token: lower(regexp_replace(token, '[^A-Za-z]', '', 'g'))),
  lambda letters: length(letters) >= 4)"""

# Expansion of the UTF16_LENGTH(text) macro.
UTF16_LENGTH_SQL = (
    r"length(regexp_replace({text}, '[\x{{10000}}-\x{{10FFFF}}]', '..', 'g'))"
)

_SQL_MACROS = {"WORDS_OF": WORDS_OF_SQL, "UTF16_LENGTH": UTF16_LENGTH_SQL}


def load_sql_definition(package: str, name: str) -> str:
    """Load ``sql/<name>.sql`` from ``package``, prepend the shared CTEs and expand macros."""
    shared_ctes = files("quotemill").joinpath("definitions.sql").read_text()
    query_sql = files(package).joinpath("sql", f"{name}.sql").read_text()
    return re.sub(
        rf"({'|'.join(_SQL_MACROS)})\((\w+)\)",
        lambda match: _SQL_MACROS[match[1]].format(text=match[2]),
        f"{shared_ctes}SELECT * FROM (\n{query_sql})",
    )

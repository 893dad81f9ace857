"""What each query returns with its default arguments, stated in plain DuckDB SQL.

These definitions are written for clarity, not for scale, and share no code with the queries, which
the tests hold to them. ``${name}`` stands for another file of this folder or of ``parts``.
"""

import re
from importlib import resources


def has_sql_definition(name: str) -> bool:
    """Whether the query's result is fixed. That of an estimate or a model is not."""
    return (resources.files(__name__) / f"{name}.sql").is_file()


def get_sql_definition(name: str) -> str:
    """One SQL statement over views named like the source tables."""
    folder = resources.files(__name__)
    file = (folder if has_sql_definition(name) else folder / "parts") / f"{name}.sql"
    text = file.read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda included: f"(\n{get_sql_definition(included[1])})", text
    )

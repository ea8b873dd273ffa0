"""Load the DuckDB reference queries that compute each job's expected output from the source tables.

Each package stores these queries in its `sql` folder, and the tests compare job output against them. A file
can reference another as a table, `{{ ref(silver_loans) }}`, or as a macro with a `$value` parameter, as in
`{{ cleaned_text(customer_id) }}`. `{{ subquery(silver_loans) }}` inlines the full query, so source table
names resolve in the enclosing scope. `{{ all_years(silver_loans) }}` does the same, but covers the
snapshots of every year instead of the default months.
"""

import re
from copy import copy
from pathlib import Path

import loanloom

_PLACEHOLDER = re.compile(r"\{\{ (\w+)\((.*?)\) \}\}")


class SqlCatalog:
    """Catalog of the SQL files in the library and any additional folders, keyed by file stem."""

    def __init__(self, *folders: Path):
        roots = (Path(loanloom.__file__).parent, *folders)
        self._files = {
            path.stem: path for root in roots for path in root.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def statement(self, name: str) -> str:
        """Render the named query as a self-contained SELECT, with its dependencies as CTEs."""
        ctes: dict[str, str] = {}
        result_alias = self._define(name, ctes)
        definitions = ",\n".join(
            f"{alias} AS (\n{body}\n)" for alias, body in ctes.items()
        )
        return f"WITH {definitions}\nSELECT * FROM {result_alias}"

    def _define(self, name: str, ctes: dict[str, str]) -> str:
        alias = f"{name}_rows"
        if alias not in ctes:
            ctes[alias] = self._expand(self._text(name), ctes)
        return alias

    def _expand(self, template: str, ctes: dict[str, str]) -> str:
        def render_placeholder(placeholder: re.Match) -> str:
            name, argument = placeholder.groups()
            if name == "ref":
                return self._define(argument, ctes)
            if name == "subquery":
                return f"({self.statement(argument)})"
            if name == "all_years":
                all_years_catalog = copy(self)
                all_years_catalog._files = self._files | {
                    "is_snapshot": self._files["is_month_start"]
                }
                return f"({all_years_catalog.statement(argument)})"
            return self._expand(self._text(name).replace("$value", argument), ctes)

        return _PLACEHOLDER.sub(render_placeholder, template)

    def _text(self, name: str) -> str:
        lines = self._files[name].read_text(encoding="utf-8").splitlines()
        return "\n".join(line for line in lines if not line.startswith("--"))

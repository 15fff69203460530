"""Reference SQL for the queries, in DuckDB's dialect, used to verify the output of the Spark jobs.

Each file defines the relation it is named after and may select from the input tables or from other definitions.
"""

import re
from collections.abc import Mapping
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def load_definitions(*folders: Path) -> dict[str, str]:
    """Return the contents of each ``.sql`` file in ``folders``, keyed by relation name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for folder in folders
        for path in sorted(folder.glob("*.sql"))
    }


def build_standalone_sql(name: str, definitions: Mapping[str, str]) -> str:
    """Build a single SQL statement for the relation ``name``, with its dependencies included as CTEs."""
    ordered_ctes: dict[str, str] = {}

    def add_with_dependencies(relation: str) -> None:
        if relation in definitions and relation not in ordered_ctes:
            for dependency in re.findall(
                r"\b(?:FROM|JOIN) (\w+)", definitions[relation]
            ):
                add_with_dependencies(dependency)
            ordered_ctes[relation] = definitions[relation]

    add_with_dependencies(name)
    cte_sql = ",\n".join(
        f"{relation} AS MATERIALIZED (\n{sql})"
        for relation, sql in ordered_ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"

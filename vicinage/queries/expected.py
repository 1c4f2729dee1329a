"""DuckDB SQL reference implementations of the exact queries, used by the tests.

The statements use brute-force pairwise comparison and share no code with the Spark jobs.
A `$name` placeholder expands to the shared SQL fragment in `sql/_name.sql`.
"""

import re
from importlib.resources import files


def expected_sql(package: str = __package__) -> dict[str, str]:
    """Return the expanded SQL for each query in a package. It reads views named after the tables."""
    templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for file in (files(package) / "sql").iterdir()
    }

    def expand_fragments(template: str) -> str:
        return re.sub(
            r"\$(\w+)",
            lambda match: expand_fragments(templates[f"_{match[1]}"]),
            template,
        )

    return {
        name: expand_fragments(templates[name])
        for name in sorted(templates)
        if not name.startswith("_")
    }

"""Reference DuckDB SQL queries that the tests use to validate jobs with exact results.

The statements live in the `sql` directories next to the jobs, read the input tables through views of the same
names, and reference one another with `$name` placeholders.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def statement_names() -> list[str]:
    """Return the names of all statements, including those used only as subqueries."""
    return list(_SQL_FILES)


def load_statement(name: str) -> str:
    """Load the named statement, recursively expanding its `$name` placeholders into subqueries."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.substitute(
        {
            placeholder: f"(\n{load_statement(placeholder)})"
            for placeholder in template.get_identifiers()
        }
    )

"""Reference DuckDB SQL for the queries, used to validate their results against a second engine.

Each statement is stored in the `sql` directory of its query's package. A `$name` placeholder expands to
the statement with that name, so that shared definitions such as `clean_rides` are written once.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Return the fully expanded SQL for `name`. It reads from views named after the input tables."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.substitute(
        {
            placeholder: statement(placeholder)
            for placeholder in template.get_identifiers()
        }
    )

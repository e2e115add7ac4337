"""Reference SQL for each job's expected output, written independently of the job's code.

The statements live in a `sql` directory next to the jobs, use the DuckDB dialect, and refer to
input tables by name. Jobs never run them: they are for validating results on a single machine.
"""

import re
import textwrap
from importlib.resources import files

_PACKAGES = ("wardline.plans", "wardline.streaming")


def load_statement(name: str) -> str:
    """Load `<name>.sql`, expanding each `{{other}}` placeholder into the named subquery."""
    for package in _PACKAGES:
        path = files(package) / "sql" / f"{name}.sql"
        if path.is_file():
            return re.sub(r"\{\{(\w+)\}\}", _expand_subquery, path.read_text("utf-8"))
    raise LookupError(f"There is no statement named {name}")


def _expand_subquery(placeholder: re.Match) -> str:
    return f"(\n{textwrap.indent(load_statement(placeholder[1]), '    ')})"

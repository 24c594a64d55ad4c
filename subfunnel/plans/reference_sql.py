"""Reference SQL for the jobs, written independently of the DataFrame code.

Each file states what one job returns, in plain SQL over the input tables
registered as views under their own names (DuckDB dialect).  Tests run the SQL
and the job over the same tables and compare the results.  Parameters are
written ``$name`` and filled in by :func:`load`.
"""

from __future__ import annotations

import datetime as dt
from importlib import resources
from string import Template


def _text(value) -> str:
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()
    return str(value)


def _exists(name: str) -> bool:
    return resources.files("subfunnel.plans").joinpath(f"{name}.sql").is_file()


def load(name: str, **params) -> str:
    """The SQL file ``name``.sql with its ``$parameters`` filled in.

    A placeholder naming another SQL file is replaced by that file's query
    (with the same parameters), so a report can start from the table it reads.
    """
    template = Template(resources.files("subfunnel.plans").joinpath(f"{name}.sql").read_text())
    values = {k: _text(v) for k, v in params.items()}
    for ident in template.get_identifiers():
        if ident not in values and _exists(ident):
            values[ident] = "\n".join(
                line for line in load(ident, **params).splitlines() if not line.lstrip().startswith("--")
            )
    return template.substitute(values)

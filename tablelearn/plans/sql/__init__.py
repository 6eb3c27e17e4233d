"""Reference SQL (DuckDB dialect) that states exactly what some jobs return.

Each file computes one result table from the raw line tables, registered as views under their
table names. The test suite runs the matching Spark job and compares the two results.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load(name: str) -> str:
    """Text of ``<name>.sql``, with every ``{{other}}`` replaced by the text of ``other.sql``."""
    text = files(__package__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: load(m.group(1)), text)

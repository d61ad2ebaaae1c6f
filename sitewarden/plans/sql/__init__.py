"""Some of the queries stated once more in DuckDB SQL, over views named like the input tables.

They say plainly what a query returns, with none of the work that makes it scale, and the tests
compare the two. A file's ``-- uses:`` line names other files that it reads as tables. With ``file AS table``,
one stands in for an input table in all that follow.
"""

from __future__ import annotations

import re
from pathlib import Path


def load_statement(name: str) -> str:
    """The complete statement in ``<name>.sql``, with the files that it uses put in front."""
    text = Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
    uses = re.search(r"^-- uses: (.+)$", text, re.MULTILINE)
    if not uses:
        return text
    used = [entry.split(" AS ") for entry in uses[1].split(", ")]
    tables = ",\n".join(
        f"{names[-1]} AS (\n{load_statement(names[0])})" for names in used
    )
    return f"WITH {tables}\nSELECT * FROM (\n{text})\n"

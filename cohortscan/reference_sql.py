"""Reference SQL for DuckDB that states what several queries return, used to test them.

Each ``.sql`` file beside a module is named after the query it states. A file whose first line
is ``-- with: a, b`` is run after the shared definitions named there, each a ``*_ctes.sql``
file of common table expressions: ``codesets`` parses ``codeset_files`` into
``codesets(codeset, code, label)``, ``extracts`` splits ``extract_files`` into lines and
cells, ``consultation`` derives consultation days and trailing counts, ``low_hb`` the low
haemoglobin hits, ``reports`` the three rule reports and ``backfill`` the monthly report
dates with their periods; other files are complete queries. Tables are referred to by their own names.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent
_FOLDERS = ("sources", "operators", "plans")
_SHARED = {
    "codesets": "sources/codeset_ctes.sql",
    "extracts": "sources/extract_ctes.sql",
    "consultation": "operators/consultation_ctes.sql",
    "low_hb": "operators/low_hb_ctes.sql",
    "reports": "plans/reports_ctes.sql",
    "backfill": "plans/backfill_ctes.sql",
}


def _compose(text: str) -> str:
    first, _, rest = text.partition("\n")
    if not first.startswith("-- with:"):
        return text
    parts = [(_ROOT / _SHARED[name.strip()]).read_text().strip() for name in first[8:].split(",")]
    body = rest.lstrip()
    if body.upper().startswith("WITH "):
        return "WITH " + ",\n".join(parts) + ",\n" + body[5:]
    return "WITH " + ",\n".join(parts) + "\n" + body


def sql_in(folder: Path) -> dict[str, str]:
    """Query name -> composed SQL for every ``.sql`` file of ``folder`` (shared parts excluded)."""
    return {
        path.stem: _compose(path.read_text())
        for path in sorted(folder.glob("*.sql"))
        if not path.name.endswith("_ctes.sql")
    }


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL over views named after the input tables."""
    out: dict[str, str] = {}
    for folder in _FOLDERS:
        out.update(sql_in(_ROOT / folder))
    return out

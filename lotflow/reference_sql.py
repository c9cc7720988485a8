"""Reference SQL for DuckDB, kept beside each operator as `<query>.sql`.

Each file states in plain SQL what one query returns, over the raw tables registered as views
under their own names. Files continue the conformed-stage WITH list in
`sources/conformed_stages.sql` (they begin with `, name AS (...)` or a final `SELECT`). A line
`-- include: NAME` pulls in the shared fragment `_NAME.sql` from the same folder. The tests
run every file and compare its rows with the Spark query of the same name.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent
_FOLDERS = [_ROOT / "sources", _ROOT / "operators", _ROOT / "streaming"]
_PREFIX = _ROOT / "sources" / "conformed_stages.sql"


def _expand(text: str, folder: Path) -> str:
    lines = []
    for line in text.splitlines():
        s = line.strip()
        if s.startswith("-- include:"):
            lines.append(_expand((folder / f"_{s.split(':', 1)[1].strip()}.sql").read_text(), folder))
        else:
            lines.append(line)
    return "\n".join(lines)


def reference_sql() -> dict[str, str]:
    prefix = _PREFIX.read_text()
    out = {}
    for folder in _FOLDERS:
        for f in sorted(folder.glob("*.sql")):
            if not f.name.startswith("_") and f.resolve() != _PREFIX.resolve():
                out[f.stem] = prefix + _expand(f.read_text(), folder) + "\n"
    return out

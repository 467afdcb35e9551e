"""DuckDB reference queries that define the expected results of the analyses."""

from pathlib import Path

_PLANS_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _PLANS_DIR / "shared"
_USES_PREFIX = "-- uses:"


def _split(path: Path) -> tuple[list[str], str]:
    """Split a SQL file into the shared CTE names in its optional `-- uses:` header and its body."""
    text = path.read_text(encoding="utf-8")
    if not text.startswith(_USES_PREFIX):
        return [], text
    header, _, body = text.partition("\n")
    return header.removeprefix(_USES_PREFIX).split(), body


def _resolve_shared_definitions(names: list[str]) -> dict[str, str]:
    definitions: dict[str, str] = {}
    for name in names:
        dependencies, body = _split(_SHARED_SQL_DIR / f"{name}.sql")
        definitions |= _resolve_shared_definitions(dependencies) | {name: body}
    return definitions


def with_shared_ctes(dependencies: list[str], body: str) -> str:
    """Prepend the shared CTEs that a statement depends on, including transitive dependencies."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})"
        for name, sql in _resolve_shared_definitions(dependencies).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})" if ctes else body


def load_sql_statements() -> dict[str, str]:
    """Load a self-contained query over the dataset's tables for each analysis that has one."""
    paths = sorted(
        path for path in _PLANS_DIR.glob("*/*.sql") if path.parent != _SHARED_SQL_DIR
    )
    return {path.stem: with_shared_ctes(*_split(path)) for path in paths}

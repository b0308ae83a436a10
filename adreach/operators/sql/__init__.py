"""DuckDB statements of what several reports return.

Each ``<name>.sql`` file is an independent statement of one report over the
raw tables, registered as views under their table names; the test suite
compares the Spark job with it. A file whose first line is
``-- uses: campaign_raw`` reads the enriched fact table, which is supplied
as a common table expression from ``campaign_raw.sql``.
"""

from __future__ import annotations

from importlib import resources

USES = "-- uses: "


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    if first.startswith(USES):
        deps = [d.strip() for d in first[len(USES) :].split(",") if d.strip()]
        ctes = ",\n".join(f"{d} AS (\n{load(d)}\n)" for d in deps)
        text = f"WITH {ctes}\n" + "\n".join(text.splitlines()[1:])
    return text.strip().rstrip(";")


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
